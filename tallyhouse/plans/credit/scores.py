"""Credit score jobs: latest values, distributions and changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import epoch_seconds, month_start
from tallyhouse.operators.dedupe import descending, first_per_key, last_per_key
from tallyhouse.operators.distributions import chunk_ranges, fixed_width_counts
from tallyhouse.operators.sequences import with_previous_row
from tallyhouse.plans.credit.documents import read_reports

RANGE_WIDTH = 50
REPORTS_PER_CHUNK = 50

REPORT_COLUMNS = (
    "account_id",
    "doc_id",
    "pulled_at",
    "score",
    "active_accounts",
    "outstanding_balance",
)


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return each account's most recently pulled report. Ties go to the first report loaded."""
    dated_reports = reports.select(*REPORT_COLUMNS).dropna(
        subset=["account_id", "pulled_at"]
    )
    return last_per_key(
        dated_reports, ["account_id"], ["pulled_at", descending("doc_id")]
    )


def summarize_scores(reports: DataFrame) -> DataFrame:
    """Return one row with the total and scored report counts and the mean and maximum score."""
    return reports.agg(
        F.count("*").alias("report_count"),
        F.count("score").alias("scored_count"),
        F.avg("score").alias("average_score"),
        F.max("score").alias("max_score"),
    )


def count_by_score_range(latest_df: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Count accounts by latest score in fixed-width ranges, from 0 up to the maximum score.

    ``below_top`` flags the ranges that end below the maximum. The CSV report includes only those.
    """
    range_start = F.col("range_start")
    return fixed_width_counts(latest_df, "score", width).select(
        range_start,
        F.format_string("%d - %d", range_start, range_start + width).alias(
            "score_range"
        ),
        F.col("count").alias("account_count"),
        (range_start + width < F.col("greatest")).alias("below_top"),
    )


def _filter_scored_reports(reports: DataFrame) -> DataFrame:
    return reports.select("account_id", "pulled_at", "score", "doc_id").dropna()


def build_score_history(reports: DataFrame) -> DataFrame:
    """Deduplicate scored reports by account and pull time, keeping the first one loaded."""
    return first_per_key(
        _filter_scored_reports(reports), ["account_id", "pulled_at"], ["doc_id"]
    ).drop("doc_id")


def latest_report_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest credit report, without filling nulls from older reports."""
    return latest_reports(read_reports(spark, data_dir))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts and pull times with conflicting reports, where load order breaks the tie.

    Reports conflict if their score or a bank total differs, with null treated as a distinct value.
    ``kept_doc_id`` is the first report loaded, the only one eligible to be the account's latest.
    """
    return (
        read_reports(spark, data_dir)
        .dropna(subset=["account_id", "pulled_at"])
        .groupBy(*(column for column in REPORT_COLUMNS if column != "doc_id"))
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
        .groupBy("account_id", "pulled_at")
        .agg(
            F.sum("copies").alias("report_count"),
            F.count("*").alias("version_count"),
            F.min("doc_id").alias("kept_doc_id"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .filter(F.col("version_count") > 1)
    )


def mean_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the credit score over all reports, not just each account's latest."""
    return summarize_scores(read_reports(spark, data_dir))


def score_range_counts(
    spark: SparkSession, data_dir: str, width: int = RANGE_WIDTH
) -> DataFrame:
    """Count accounts per 50-point range of their latest score, including empty and top ranges."""
    return count_by_score_range(latest_reports(read_reports(spark, data_dir)), width)


def score_chunk_ranges(
    spark: SparkSession, data_dir: str, chunk_size: int = REPORTS_PER_CHUNK
) -> DataFrame:
    """Sort all reports by first score, split them into chunks, and return each chunk's range."""
    chunks = chunk_ranges(read_reports(spark, data_dir), "first_score", chunk_size)
    return chunks.toDF("chunk_no", "report_count", "min_score", "max_score")


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each account's score between consecutive reports."""
    history = build_score_history(read_reports(spark, data_dir))
    pull_date = F.col("pulled_at").cast("date")
    lagged = with_previous_row(
        history, ["account_id"], "pulled_at", pull_date, ["score", "pulled_at"]
    )
    previous = F.col("previous")
    return lagged.select(
        *history.columns,
        previous["score"].alias("previous_score"),
        (F.col("score") - previous["score"]).alias("score_change"),
        F.date_diff(pull_date, previous["pulled_at"].cast("date")).alias("days_since"),
    )


def score_band_migration(
    spark: SparkSession, data_dir: str, width: int = RANGE_WIDTH
) -> DataFrame:
    """Count accounts by score band transition between their first and last reports."""
    pulled_at_seconds = epoch_seconds(F.col("pulled_at"))

    def to_band(score_col: str) -> Column:
        return floor_div(F.col(score_col), width) * width

    return (
        _filter_scored_reports(read_reports(spark, data_dir))
        .groupBy("account_id")
        .agg(
            F.min_by("score", F.struct(pulled_at_seconds, "doc_id")).alias("first"),
            F.min_by("score", F.struct(-pulled_at_seconds, "doc_id")).alias("last"),
            (F.min(pulled_at_seconds) < F.max(pulled_at_seconds)).alias("has_history"),
        )
        .filter("has_history")
        .groupBy(to_band("first").alias("from_band"), to_band("last").alias("to_band"))
        .agg(
            F.count("*").alias("account_count"),
            F.avg(F.col("last") - F.col("first")).alias("mean_change"),
        )
    )


def month_end_scores(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2022, 7, 1),
    last_month: date = date(2023, 6, 1),
) -> DataFrame:
    """Return each account's month-end scores, forward-filling months without a report."""
    start_month, end_month = (
        F.lit(month.replace(day=1)) for month in (first_month, last_month)
    )
    pull_month = F.col("pulled_in")
    history = (
        build_score_history(read_reports(spark, data_dir))
        .withColumn("pulled_in", month_start(F.col("pulled_at")))
        .filter(pull_month <= end_month)
    )
    account_month_key = ["account_id", "pulled_in"]
    monthly_scores = last_per_key(
        history, account_month_key, ["pulled_at"], reports=F.count("*")
    )

    # With at most one row per account and month, each score is valid until the account's next row.
    next_month = F.lead(pull_month).over(
        Window.partitionBy("account_id").orderBy(pull_month)
    )
    reports_in_month = F.when(
        F.col("month_start") == pull_month, F.col("reports")
    ).otherwise(0)
    covered_months = F.sequence(
        F.greatest(pull_month, start_month), "holds_until", F.expr("interval 1 month")
    )
    return (
        monthly_scores.withColumn(
            "holds_until", F.coalesce(F.add_months(next_month, -1), end_month)
        )
        .filter(F.col("holds_until") >= start_month)
        .withColumn("month_start", F.explode(covered_months))
        .select(
            "account_id",
            "month_start",
            "score",
            "pulled_at",
            reports_in_month.alias("reports_in_month"),
        )
    )
