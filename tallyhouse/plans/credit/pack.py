"""Build the credit report pack: four CSV reports from a single pass over the raw JSON files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.credit.accounts import (
    ACCOUNT_COLUMNS,
    ENRICHED_HEADERS,
    count_by_employment_status,
    enrich_accounts,
)
from tallyhouse.plans.credit.documents import (
    parse_accounts,
    parse_reports,
    quarantine_invalid,
)
from tallyhouse.plans.credit.scores import (
    REPORT_COLUMNS,
    latest_reports,
    count_by_score_range,
    summarize_scores,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)


def credit_report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write four CSV reports from the raw account and report files, and return their union.

    The reports are ``average_credit_score``, ``employment_status_counts``,
    ``score_range_counts`` and ``enriched_bank_data``. Also writes both quarantine tables and
    ``score_warnings``, which counts the reports without exactly one score block.
    """
    outputs = Outputs(spark, output_dir)
    parsed_accounts = parse_accounts(read_input(spark, data_dir, "account_docs"))
    parsed_reports = parse_reports(read_input(spark, data_dir, "report_docs"))
    report_columns = (*REPORT_COLUMNS, "score_warning")
    accounts, reports = run_concurrently(
        spark,
        lambda: quarantine_invalid(
            parsed_accounts, ACCOUNT_COLUMNS, outputs, "quarantined_accounts"
        ),
        lambda: quarantine_invalid(
            parsed_reports, report_columns, outputs, "quarantined_reports"
        ),
    )
    latest_df = checkpoint(latest_reports(reports))
    mean_score, employment_counts, range_counts, enriched, _ = run_concurrently(
        spark,
        lambda: _write_mean_score(reports, outputs),
        lambda: _write_employment(accounts, outputs),
        lambda: _write_score_ranges(latest_df, outputs),
        lambda: _write_enriched(accounts, latest_df, outputs),
        lambda: _report_score_warnings(reports, outputs),
    )
    sections = {
        "employment": employment_counts,
        "mean_score": mean_score,
        "score_range": range_counts,
        "enriched": enriched,
    }
    return union_with_label("section", sections)


def _write_mean_score(reports: DataFrame, outputs: Outputs) -> DataFrame:
    summary = summarize_scores(reports)
    outputs.replace_csv(
        "average_credit_score", summary, {"average_score": "Average Credit Score"}
    )
    return summary.select(F.col("average_score").alias("value"))


def _write_employment(accounts: DataFrame, outputs: Outputs) -> DataFrame:
    counts = count_by_employment_status(accounts)
    headers = {"employment_status": "Employment Status", "account_count": "Count"}
    outputs.replace_csv("employment_status_counts", counts, headers, order=["position"])
    return counts.select(*headers).toDF("label", "value")


def _write_score_ranges(latest_df: DataFrame, outputs: Outputs) -> DataFrame:
    range_counts = count_by_score_range(latest_df).filter("below_top")
    headers = {"score_range": "Score Range", "account_count": "Count"}
    outputs.replace_csv(
        "score_range_counts", range_counts, headers, order=["range_start"]
    )
    return range_counts.select(*headers).toDF("label", "value")


def _write_enriched(
    accounts: DataFrame, latest_df: DataFrame, outputs: Outputs
) -> DataFrame:
    enriched = enrich_accounts(accounts, latest_df).select(*ENRICHED_HEADERS)
    outputs.replace_csv("enriched_bank_data", enriched, ENRICHED_HEADERS)
    return enriched.withColumnRenamed("employment_status", "label")


def _report_score_warnings(reports: DataFrame, outputs: Outputs) -> None:
    counts = reports.agg(
        F.count_if("score_warning").alias("warning_count"),
        F.count("*").alias("report_count"),
    )
    counts_row = outputs.replace_table("score_warnings", counts).first()
    log.info("%d of %d reports lack exactly one score block", *counts_row)
