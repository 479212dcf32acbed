"""Ingest the bars' raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import union_with_label, repartition_small_scan
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.feeds import parse_feed_lines
from tallyhouse.sources.inputs import InputSource, has_input, has_raw_files, read_input
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.unknown_feeds import parse_unknown_lines

_SALE_COLUMNS = ("file_id", "bar_id", "source_row", "sold_at", "drink", "price")
_QUARANTINED_COLUMNS = (
    "input",
    "file_id",
    "file_path",
    "line_no",
    "bar_id",
    "line",
    "reason",
)


def _quarantine_invalid_lines(parsed: DataFrame, outputs: Outputs | None) -> DataFrame:
    """The lines that are sales; the others go to ``quarantined_feed_lines``."""
    is_valid = F.col("reason").isNull()
    parsed = checkpoint(parsed.withColumn("line", F.when(~is_valid, F.col("line"))))
    if outputs:
        quarantine_cols = [
            name for name in _QUARANTINED_COLUMNS if name in parsed.columns
        ]
        outputs.set_aside(
            "quarantined_feed_lines", parsed.filter(~is_valid)[quarantine_cols]
        )
    return parsed.filter(is_valid).drop("line", "reason")


def feed_sales(lines: DataFrame, outputs: Outputs | None = None) -> DataFrame:
    """Parse feed lines with declared layouts into sales, quarantining invalid lines in `outputs`."""
    return _quarantine_invalid_lines(
        parse_feed_lines(repartition_small_scan(lines)), outputs
    )


def ingest_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read feed files of all three layouts into one typed table, tagged by file and bar.

    Writes sales to ``feed_sales`` and rejected lines, with their raw text, to
    ``quarantined_feed_lines``.
    """
    outputs = Outputs(spark, output_dir)
    sales = feed_sales(read_input(spark, data_dir, "feed_lines"), outputs)
    return outputs.replace_table("feed_sales", sales[_SALE_COLUMNS])


def load_unknown_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feeds without a declared layout, inferring delimiter, header, columns and time formats.

    Reads whichever of ``feed_lines`` and ``unknown_feed_lines`` exist, ignoring declared layouts.
    Writes the same tables as `ingest_feed_files`. Each sale also includes its ``input``,
    ``line_no`` and the format inferred for its file, for review before a layout is declared.
    """
    outputs = Outputs(spark, output_dir)
    input_names = [
        name
        for name in ("feed_lines", "unknown_feed_lines")
        if has_input(spark, data_dir, name)
    ]
    inputs = {
        name: read_input(spark, data_dir, name)
        for name in input_names or ["feed_lines"]
    }
    lines = repartition_small_scan(union_with_label("input", inputs).drop("layout"))
    sales = _quarantine_invalid_lines(
        parse_unknown_lines(lines, ("input", "file_id")), outputs
    )
    metadata_cols = "input", "line_no", "separator", "has_header", "day_first"
    return outputs.replace_table(
        "feed_sales", sales.select(*_SALE_COLUMNS, *metadata_cols)
    )


def resolve_till_source(spark: SparkSession, data_dir: str) -> InputSource:
    """Return the ``till_rows`` source in `data_dir`, falling back to sales from its feed files."""
    if has_input(spark, data_dir, "till_rows") or not has_raw_files(
        spark, data_dir, "feed_lines"
    ):
        return InputSource(data_dir, "till_rows")
    return InputSource(data_dir, "feed_lines", _lines_to_till_rows)


def read_till_rows(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Read all rows from the source returned by `resolve_till_source`."""
    return resolve_till_source(spark, data_dir).read(spark, outputs)


def _lines_to_till_rows(lines: DataFrame, outputs: Outputs | None) -> DataFrame:
    """Convert feed lines to till rows, using each file's write time as ``received_at``."""
    return feed_sales(lines, outputs).select(
        "bar_id",
        "source_row",
        F.col("sold_at").cast("string").alias("sale_time"),
        "drink",
        "price",
        F.col("landed_at").alias("received_at"),
    )
