"""Flatten documents into wide tables, with a typed column per field path found in any document."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_integer
from tallyhouse.operators.census import (
    column_statistics,
    collect_columns,
    deduplicate_column_names,
)
from tallyhouse.operators.json_trees import (
    drop_children,
    with_json_fields,
    promote_child,
    get_nested_value,
)
from tallyhouse.operators.reshape import create_small_table
from tallyhouse.plans.credit.shapes import (
    UNUSED_SECTIONS,
    read_account_files,
    read_report_files,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)

_SCORE_BLOCKS_PATH = ("report", "ScoreBlock", "Delphi")
_COLUMN_METADATA_SCHEMA = (
    "table_name string, position int, column_name string, kind string"
)


def _flatten_documents(
    docs: DataFrame,
    preprocess: Callable[[dict], None],
    outputs: Outputs,
    quarantine_table: str,
) -> DataFrame:
    flat_docs = checkpoint(with_json_fields(docs, "doc", preprocess))
    outputs.set_aside(
        quarantine_table, flat_docs.filter("kinds IS NULL").select(*docs.columns)
    )
    return flat_docs.filter("kinds IS NOT NULL").select("kinds", "values")


def _write_wide_table(
    flat_docs: DataFrame, outputs: Outputs, table_name: str
) -> tuple[list[Row], DataFrame]:
    """Infer the schema and write the table. Return the column metadata and the stored table."""
    kind = F.nullif(F.col("kind"), F.lit("null"))
    fields = flat_docs.select(
        F.inline(
            F.arrays_zip(
                F.map_keys("kinds"), F.map_values("kinds"), F.map_values("values")
            )
        )
    )
    distinct_kinds = F.collect_set(kind)
    columns = collect_columns(
        fields.toDF("path", "kind", "value")
        .groupBy("path")
        .agg(
            F.when(F.size(distinct_kinds) == 1, F.get(distinct_kinds, 0))
            .otherwise("string")
            .alias("kind"),
            F.bool_and(F.when(kind == "number", is_integer(F.col("value")))).alias(
                "is_whole"
            ),
        )
    )
    names = deduplicate_column_names(column.path for column in columns)
    # Parquet requires at least one column, so fall back to a placeholder.
    projection = [*map(Column.alias, map(_cast_to_inferred_type, columns), names)] or [
        F.lit(True).alias("no_fields")
    ]
    return columns, outputs.replace_table(table_name, flat_docs.select(*projection))


def _cast_to_inferred_type(column: Row) -> Column:
    raw_value = F.col("values")[F.lit(column.path)]
    if column.kind == "array":
        return F.from_json(raw_value, "array<string>")
    if column.kind == "number":
        return raw_value.cast("bigint" if column.is_whole else "double")
    return raw_value.cast(column.kind)


def _count_score_warnings(reports: DataFrame, outputs: Outputs) -> None:
    path = F.lit(".".join(_SCORE_BLOCKS_PATH))
    block_count = F.when(
        F.col("kinds")[path] == "array", F.json_array_length(F.col("values")[path])
    )
    counts = reports.agg(
        F.count("*").alias("report_count"),
        F.count_if(~block_count.eqNullSafe(1)).alias("warning_count"),
    )
    report_count, warning_count = outputs.replace_table(
        "score_warnings", counts
    ).first()
    log.info(
        "%d of %d reports lack exactly one score block", warning_count, report_count
    )


def build_wide_document_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accounts and credit reports with one column per field path, and profile the columns.

    In ``wide_accounts``, ``account`` is replaced with its ``user``. In ``wide_reports``, unused
    sections are dropped and, if a report has exactly one score block, it is copied to ``Delphi``;
    the ``score_warnings`` table counts the other reports. Files that are not JSON objects go to
    ``quarantined_accounts`` and ``quarantined_reports``.

    A column is numeric, boolean or array if all its non-null values have that type, and string
    otherwise. Arrays are not flattened, and their elements are stored as strings.
    """
    outputs = Outputs(spark, output_dir)

    def preprocess_account(account: dict) -> None:
        promote_child(account, "account", "user")

    def preprocess_report(report: dict) -> None:
        drop_children(report, "report", UNUSED_SECTIONS)
        score_blocks = get_nested_value(report, *_SCORE_BLOCKS_PATH)
        if isinstance(score_blocks, list) and len(score_blocks) == 1:
            report["Delphi"] = score_blocks[0]

    accounts = read_account_files(spark, data_dir)
    reports = read_report_files(spark, data_dir)
    flat_accounts, flat_reports = run_concurrently(
        spark,
        lambda: _flatten_documents(
            accounts, preprocess_account, outputs, "quarantined_accounts"
        ),
        lambda: _flatten_documents(
            reports, preprocess_report, outputs, "quarantined_reports"
        ),
    )
    *write_results, _ = run_concurrently(
        spark,
        lambda: _write_wide_table(flat_accounts, outputs, "wide_accounts"),
        lambda: _write_wide_table(flat_reports, outputs, "wide_reports"),
        lambda: _count_score_warnings(flat_reports, outputs),
    )
    metadata_rows, tables = [], {}
    for source, (columns, table) in zip(("accounts", "reports"), write_results):
        metadata_rows += [
            (source, position, col.path, col.kind)
            for position, col in enumerate(columns, start=1)
        ]
        tables[source] = table
    kind = F.col("kind")
    return column_statistics(
        create_small_table(spark, _COLUMN_METADATA_SCHEMA, metadata_rows), tables
    ).select(
        F.col("table_name").alias("source"),
        "column_name",
        kind,
        "row_count",
        "null_count",
        F.when(kind != "array", F.col("distinct_count")).alias("distinct_count"),
        F.when(kind == "number", F.col("mean")).alias("mean"),
    )
