"""Streaming enrichment of accounts from incoming credit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.credit.accounts import ACCOUNT_COLUMNS, enrich_accounts
from tallyhouse.plans.credit.documents import (
    filter_invalid,
    parse_accounts,
    parse_reports,
    quarantine_invalid,
    filter_valid,
)
from tallyhouse.plans.credit.scores import latest_reports
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.batch_tables import AppendTable, MergeTable
from tallyhouse.sources.inputs import SCHEMAS, InputSource, read_input
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.replay import replay


class EnrichedAccountStream:
    """Upserts an account into the ``account_standings`` table when a newer report arrives.

    The table holds each account's latest score and bank totals. It is joined with the account
    documents at read time, so a document that arrives after its report is still enriched. Reports
    that are not valid JSON objects are written to ``quarantined_report_batches``.
    """

    def __init__(self, outputs: Outputs, accounts: DataFrame) -> None:
        self.accounts = accounts
        self.standings = MergeTable(
            outputs.spark,
            outputs.path("account_standings"),
            """account_id bigint, doc_id bigint, pulled_at timestamp_ntz, score bigint,
            active_accounts bigint, outstanding_balance bigint""",
            latest_reports,
        )
        self.quarantine = AppendTable(
            outputs.spark,
            outputs.path("quarantined_report_batches"),
            SCHEMAS["report_docs"],
        )

    def writer(self, report_docs: DataFrame) -> DataStreamWriter:
        """Build the stream writer that loads report documents into the tables."""
        return parse_reports(report_docs).writeStream.foreachBatch(self._process)

    def current(self) -> DataFrame:
        """Return the enriched accounts as of the latest batch."""
        return enrich_accounts(self.accounts, self.standings.read())

    def _process(self, parsed_reports: DataFrame, batch_id: int) -> None:
        parsed_reports = checkpoint(parsed_reports)
        run_concurrently(
            parsed_reports.sparkSession,
            lambda: self.standings.merge(batch_id, filter_valid(parsed_reports)),
            lambda: self.quarantine.append(batch_id, filter_invalid(parsed_reports)),
        )


def stream_enriched_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the credit reports, keeping each account's bank data and score up to date.

    Maintains the ``account_standings`` table and returns the enriched accounts. Invalid documents
    are written to ``quarantined_accounts`` and ``quarantined_report_batches``.
    """
    outputs = Outputs(spark, output_dir)
    parsed_accounts = parse_accounts(read_input(spark, data_dir, "account_docs"))
    accounts = quarantine_invalid(
        parsed_accounts, ACCOUNT_COLUMNS, outputs, "quarantined_accounts"
    )
    job = EnrichedAccountStream(outputs, accounts)
    report_source = InputSource(data_dir, "report_docs")
    replay(report_source, SCHEMAS["report_docs"], "landed_at", job.writer, outputs)
    return job.current()
