"""Account jobs: enrichment, credit report coverage, bank exposure and incremental upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_start
from tallyhouse.operators.dedupe import descending, last_per_key
from tallyhouse.operators.distributions import value_counts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import VALUE_COUNT, quantile, value_ranks
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.credit.documents import (
    parse_accounts,
    read_accounts,
    read_reports,
    filter_valid,
)
from tallyhouse.plans.credit.scores import latest_reports
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.arrivals import IngestionLog
from tallyhouse.sources.batch_tables import MergeTable
from tallyhouse.sources.inputs import InputSource
from tallyhouse.sources.outputs import Outputs

ACCOUNT_COLUMNS = ("doc_id", "account_id", "user_id", "employment_status", "bank_name")

# CSV headers for the enriched bank data. Despite its name, "user-uuid" holds the account id.
ENRICHED_HEADERS = {
    "account_id": "user-uuid",
    "employment_status": "employment_status",
    "bank_name": "bank_name",
    "active_accounts": "no. active bank accounts",
    "outstanding_balance": "total outstanding balance",
}

# A sketch of 2 ** 14 hashes is exact up to that many accounts, with about 1% error above that.
_SKETCH_BITS = 14


def enrich_accounts(accounts: DataFrame, latest_user_reports: DataFrame) -> DataFrame:
    """Join each account document to its user's latest report, dropping unmatched documents."""
    reports = latest_user_reports.drop("doc_id").withColumnRenamed(
        "account_id", "user_id"
    )
    return lookup_join(accounts.select(*ACCOUNT_COLUMNS), reports, ["user_id"]).drop(
        "user_id"
    )


def count_by_employment_status(accounts: DataFrame) -> DataFrame:
    """Return the ``account_count`` and rank (``position``) of each raw employment status value."""
    return value_counts(accounts, "employment_status", "account_count")


def _read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    # A salted join reads the accounts twice, so checkpoint them to parse the JSON only once.
    accounts = checkpoint(read_accounts(spark, data_dir).select(*ACCOUNT_COLUMNS))
    return enrich_accounts(accounts, latest_reports(read_reports(spark, data_dir)))


def enrich_bank_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's employment status, bank name and bank totals from its latest report.

    Also writes the result to the CSV report ``enriched_bank_data``.
    """
    enriched = checkpoint(
        _read_enriched(spark, data_dir).select("doc_id", *ENRICHED_HEADERS)
    )
    Outputs(spark, output_dir).replace_csv(
        "enriched_bank_data", enriched, ENRICHED_HEADERS
    )
    return enriched


def employment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account documents by employment status, most frequent first."""
    return count_by_employment_status(read_accounts(spark, data_dir))


def account_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and reports per account to show which records the enrichment join drops."""
    join_sides = {
        "document": read_accounts(spark, data_dir).select(
            F.col("user_id").alias("account_id")
        ),
        "report": read_reports(spark, data_dir).select("account_id"),
    }
    status = (
        F.when(F.col("report_count") == 0, "no_report")
        .when(F.col("document_count") == 0, "no_account")
        .otherwise("matched")
    )
    return (
        union_with_label("side", join_sides)
        .dropna()
        .groupBy("account_id")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_count")
                for side in join_sides
            )
        )
        .withColumn("status", status)
    )


def bank_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise balances and scores by bank and employment status, by bank, and in total."""
    group_cols = ["bank_name", "employment_status"]
    balance_col = "outstanding_balance"
    enriched = checkpoint(
        _read_enriched(spark, data_dir).select(
            "doc_id", "score", balance_col, *group_cols
        )
    )
    # Add an all-null row so the grand total is still emitted when no account has a report.
    overall = enriched.drop(*group_cols).unionByName(
        spark.range(1).select(), allowMissingColumns=True
    )
    rollup_levels = {
        "detail": enriched,
        "bank": enriched.drop("employment_status"),
        "total": overall,
    }
    partial_aggs = (
        F.count("doc_id").alias("accounts"),
        F.count("score").alias("scores"),
        F.sum(F.col("score").cast("double")).alias("score_sum"),
    )
    total_balance = F.sum(F.col(balance_col).cast("decimal(18,0)") * F.col(VALUE_COUNT))
    return (
        value_ranks(
            union_with_label("level", rollup_levels),
            ["level", *group_cols],
            balance_col,
            *partial_aggs,
        )
        .groupBy("level", *group_cols)
        .agg(
            F.sum("accounts").alias("account_count"),
            total_balance.try_cast("long").alias("total_balance"),
            quantile(balance_col, 0.5).alias("median_balance"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct accounts that pulled a report.

    Each month is aggregated into a theta sketch, so account ids are never shuffled. A sketch union
    retains only the lowest hashes, so the estimates are independent of row order and duplicates.
    """
    monthly_sketches = (
        read_reports(spark, data_dir)
        .dropna(subset=["account_id", "pulled_at"])
        .groupBy(month_start(F.col("pulled_at")).alias("month_start"))
        .agg(
            F.count("*").alias("report_count"),
            F.theta_sketch_agg("account_id", _SKETCH_BITS).alias("sketch"),
        )
    )

    # There is only one row per calendar month, so an unpartitioned window is safe at any scale.
    def estimate_distinct_accounts(frame_start: int) -> Column:
        window = Window.orderBy("month_start").rowsBetween(
            frame_start, Window.currentRow
        )
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_BITS).over(window)
        )

    return monthly_sketches.select(
        "month_start",
        "report_count",
        estimate_distinct_accounts(Window.currentRow).alias("month_accounts"),
        estimate_distinct_accounts(Window.unboundedPreceding).alias("accounts_to_date"),
    )


def _get_latest_version(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["account_id"], ["version", descending("doc_id")])


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accounts from successive exports, handling late-arriving versions and deletions.

    Merges documents received since the last run into ``current_accounts``. Deleted accounts are
    retained as tombstones so that a late-arriving older version cannot restore them.
    """
    outputs = Outputs(spark, output_dir)
    table = MergeTable(
        spark,
        outputs.path("current_accounts"),
        """account_id bigint, doc_id bigint, updated_at timestamp_ntz, employment_status string,
        bank_name string, version bigint, is_deleted boolean""",
        _get_latest_version,
    )
    ingestion_log = IngestionLog(outputs)
    ingestion_log.receive_in_order(InputSource(data_dir, "account_docs"), "landed_at")
    for batch_id, batch in ingestion_log.batches(table):
        table.merge(
            batch_id,
            filter_valid(parse_accounts(batch)).dropna(
                subset=["account_id", "version"]
            ),
        )
    return table.read().filter(~F.col("is_deleted")).drop("version", "is_deleted")
