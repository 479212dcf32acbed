"""Load generic CSV files into tables with inferred schemas."""

from __future__ import annotations

from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import first_matching_reason, evaluate_once
from tallyhouse.functions.fields import split_quoted
from tallyhouse.operators.census import (
    column_statistics,
    collect_columns,
    deduplicate_column_names,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_with_label, repartition_small_scan
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import LAYOUTS
from tallyhouse.sources.headed_csv import infer_narrowest_type
from tallyhouse.sources.inputs import has_input, read_input
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.text_files import read_lines

_FILE_KEY = ["source", "file_id"]


def load_csv_lines(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Write one table per distinct header and return column statistics.

    Each file is identified by ``source`` and ``file_id``.
    """
    line = F.col("line")
    headers = checkpoint(
        lines.filter("line_no = 1").select(
            *_FILE_KEY,
            F.concat(F.lit("csv_"), F.substring(F.sha2(line, 256), 1, 16)).alias(
                "table_name"
            ),
            line.alias("header"),
            split_quoted(line).alias("names"),
        )
    )
    field_counts = headers.select(
        *_FILE_KEY, "table_name", F.array_size("names").alias("width")
    )
    reject_reason = first_matching_reason(
        no_header=F.col("width").isNull(),
        open_quote=F.col("fields").isNull(),
        field_count=F.size("fields") != F.col("width"),
    )
    validated_lines = (
        lookup_join(
            lines.filter((F.col("line_no") > 1) & (line != "")),
            field_counts,
            _FILE_KEY,
            "left",
        )
        .withColumn("fields", evaluate_once(split_quoted(line)))
        .withColumns(
            {"reason": reject_reason, "line": F.when(reject_reason.isNotNull(), line)}
        )
    )
    # Partition by table so that the per-table writes add up to one scan, whatever the table count.
    staged_lines = Outputs(outputs.spark).replace_table(
        "split_lines", validated_lines, ["table_name"]
    )
    records = staged_lines.filter("reason IS NULL")
    rejected = staged_lines.filter("reason IS NOT NULL")
    column_metadata = checkpoint(_infer_columns(headers, records))

    def write_table(table_name: str, fields: list[Row]) -> DataFrame:
        raw_values = (
            F.nullif(F.col("fields")[field.position - 1], F.lit("")) for field in fields
        )
        typed_values = (
            value.cast(field.data_type) for value, field in zip(raw_values, fields)
        )
        typed_records = records.filter(F.col("table_name") == table_name).select(
            *typed_values
        )
        column_names = deduplicate_column_names(field.column_name for field in fields)
        return outputs.replace_table(table_name, typed_records.toDF(*column_names))

    schemas = {
        name: [*rows]
        for name, rows in groupby(
            collect_columns(column_metadata), lambda row: row.table_name
        )
    }
    *tables, _, _ = run_concurrently(
        outputs.spark,
        *(partial(write_table, *schema) for schema in schemas.items()),
        lambda: outputs.set_aside("csv_columns", column_metadata),
        lambda: outputs.set_aside(
            "quarantined_csv_lines", rejected[[*lines.columns, "reason"]]
        ),
    )
    column_stats = column_statistics(column_metadata, dict(zip(schemas, tables)))
    return column_stats.select(
        "header", *column_stats.drop("header", "table_name").columns
    )


def _infer_columns(headers: DataFrame, records: DataFrame) -> DataFrame:
    values = records.select(
        "table_name", F.posexplode("fields").alias("place", "value")
    )
    inferred_types = values.groupBy("table_name", "place").agg(
        infer_narrowest_type("value").alias("data_type")
    )
    return (
        headers.dropDuplicates(["table_name"])
        .select(
            "table_name", "header", F.posexplode("names").alias("place", "column_name")
        )
        .join(inferred_types, ["table_name", "place"], "left")
        .fillna({"data_type": "string"})
        .withColumn("position", F.col("place") + 1)
        .select("table_name", "position", "header", "column_name", "data_type")
    )


def load_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with headers and quoting using schema inference, and profile the columns.

    Reads the trip files and comma-separated feeds in `data_dir`, or every file in it if neither
    input exists. Files with the same header line go to one ``csv_<hash>`` table, and
    ``csv_columns`` lists each table's columns. A column is bigint or double if all its values
    parse as that type, and only empty values become null. Multiline fields are not supported.
    Lines with an unclosed quote or the wrong number of fields go to ``quarantined_csv_lines``.
    """
    input_names = [
        name
        for name in ("trip_lines", "feed_lines")
        if has_input(spark, data_dir, name)
    ]
    sources = {name: read_input(spark, data_dir, name) for name in input_names}
    if "feed_lines" in sources:
        csv_layouts = [
            name for name, layout in LAYOUTS.items() if layout.separator == ","
        ]
        sources["feed_lines"] = sources["feed_lines"].filter(
            F.col("layout").isin(csv_layouts)
        )
    lines = union_with_label(
        "source", sources or {"files": read_lines(spark, data_dir)}
    )
    return load_csv_lines(
        repartition_small_scan(lines.drop("bar_id", "layout")),
        Outputs(spark, output_dir),
    )
