"""Ingestion of trip CSV files whose columns vary in order, case and number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.headed_csv import infer_column_types, parse_by_header
from tallyhouse.sources.inputs import (
    TRIP_FIELDS,
    InputSource,
    has_input,
    has_raw_files,
    read_input,
)
from tallyhouse.sources.outputs import Outputs

# row_no packs the file id into the high bits and the line number into this many low bits.
_LINE_BITS = 36


def _quarantine_lines(parsed: DataFrame, outputs: Outputs) -> None:
    rejected = parsed.filter(F.col("reason").isNotNull())[
        "file_id", "line_no", "line", "reason"
    ]
    outputs.set_aside("quarantined_trip_lines", rejected)


def get_trip_source(spark: SparkSession, data_dir: str) -> InputSource:
    """Return the raw trip source in `data_dir`: table ``cab_trips``, falling back to CSV files.

    For CSV files, fields may be quoted, ``row_no`` is derived from the file id and line number,
    and malformed lines are quarantined in ``quarantined_trip_lines``.
    """
    if has_input(spark, data_dir, "cab_trips") or not has_raw_files(
        spark, data_dir, "trip_lines"
    ):
        return InputSource(data_dir, "cab_trips")
    return InputSource(data_dir, "trip_lines", _parse_trip_lines)


def read_trips(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Read all raw trips from the source returned by `get_trip_source`."""
    return get_trip_source(spark, data_dir).read(spark, outputs)


def _parse_trip_lines(lines: DataFrame, outputs: Outputs | None) -> DataFrame:
    parsed = parse_by_header(lines, TRIP_FIELDS, quoted=True)
    if outputs:
        _quarantine_lines(parsed, outputs)
    row_no = F.shiftleft("file_id", _LINE_BITS) + F.col("line_no")
    accepted = parsed.filter(F.col("reason").isNull())
    return accepted.select(
        row_no.alias("row_no"), *StructType.fromDDL(TRIP_FIELDS).names
    )


def load_trip_lines(
    lines: DataFrame, outputs: Outputs, file_col: str = "file_id"
) -> DataFrame:
    """Recreate table ``raw_trips`` and append the valid CSV lines, matching columns by name."""
    parsed = parse_by_header(lines, TRIP_FIELDS, file_col)
    database = Database(outputs.spark, outputs.folder)

    def reload_table() -> None:
        database.replace("raw_trips", f"file_id bigint, {TRIP_FIELDS}")
        database.append("raw_trips", parsed.filter(F.col("reason").isNull()))

    run_concurrently(
        outputs.spark, reload_table, lambda: _quarantine_lines(parsed, outputs)
    )
    return database.table("raw_trips")


def ingest_trip_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load trip CSV files whose headers differ into one typed table, matching columns by name.

    Writes valid rows to ``raw_trips`` and rejected lines, with their raw text, to ``quarantined_trip_lines``.
    """
    return load_trip_lines(
        read_input(spark, data_dir, "trip_lines"), Outputs(spark, output_dir)
    )


def infer_trip_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each trip file to help detect schema drift."""
    return infer_column_types(read_input(spark, data_dir, "trip_lines"))
