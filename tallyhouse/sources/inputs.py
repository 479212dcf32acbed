"""Schemas for the input tables, and readers for the formats supported in a data folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.scratch import checkpoint_with_metrics
from tallyhouse.sources import files
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.text_files import number_files, read_documents, read_lines

log = logging.getLogger(__name__)

TRIP_FIELDS = """
    id string, vendor_id bigint, pickup_datetime string, dropoff_datetime string,
    passenger_count bigint, pickup_longitude double, pickup_latitude double,
    dropoff_longitude double, dropoff_latitude double, store_and_fwd_flag string,
    trip_duration bigint"""
_DOCUMENT_FIELDS = (
    "doc_id bigint, file_path string, landed_at timestamp_ntz, doc string"
)

SCHEMAS = {
    "till_rows": """
        bar_id bigint, source_row bigint, sale_time string, drink string, price double,
        received_at timestamp_ntz""",
    "feed_lines": "file_id bigint, line_no bigint, bar_id bigint, layout string, line string",
    "unknown_feed_lines": "file_id bigint, line_no bigint, bar_id bigint, line string",
    "feed_files": "file_id bigint, file_name string, bar_id bigint, layout string",
    "bar_sites": "bar_id bigint, bar_name string, layout string",
    "glass_inventory": "glass_type string, stock string, bar string",
    "stock_recounts": """
        recount_id bigint, glass_type string, stock string, bar string, counted_at timestamp_ntz""",
    "drink_catalog": "catalog_order bigint, drink_name string, glass_name string",
    "catalog_responses": "response_id bigint, fetched_at timestamp_ntz, term string, body string",
    "account_docs": _DOCUMENT_FIELDS,
    "report_docs": _DOCUMENT_FIELDS,
    "cab_trips": f"row_no bigint, {TRIP_FIELDS}",
    "trip_lines": "file_id bigint, line_no bigint, line string",
}

# Raw file subfolder to fall back on when an input has no Parquet or CSV table.
RAW_FOLDERS = {
    "feed_lines": "feeds",
    "trip_lines": "trips",
    "account_docs": "accounts",
    "report_docs": "reports",
}


class InputSource(NamedTuple):
    """A named input in a data folder, with the transformation that prepares it for a job.

    `convert` may quarantine invalid rows in the output store passed to it.
    """

    data_dir: str
    name: str
    convert: Callable[[DataFrame, Outputs | None], DataFrame] = lambda df, outputs: df

    def read(self, spark: SparkSession, outputs: Outputs | None = None) -> DataFrame:
        """Read the entire input and apply `convert`."""
        return self.convert(
            read_input(spark, self.data_dir, self.name, outputs), outputs
        )


class FileSelection(NamedTuple):
    """A subset of an input's files, identified by ``origin`` (path relative to the data folder).

    `ids` is a lookup table that maps each ``origin`` to its ``file_id``.
    """

    origins: Sequence[str]
    ids: DataFrame


def has_raw_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists as a subfolder of raw files."""
    return name in RAW_FOLDERS and files.exists(
        spark, f"{data_dir}/{RAW_FOLDERS[name]}"
    )


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists in any supported format."""
    has_table = any(
        files.exists(spark, f"{data_dir}/{name}.{ext}") for ext in ("parquet", "csv")
    )
    return has_table or has_raw_files(spark, data_dir, name)


def should_use_stored_table(
    spark: SparkSession, data_dir: str, table: str, *upstream: str
) -> bool:
    """Return whether to reuse a table that an earlier job wrote to `data_dir`.

    The table is skipped if any of its `upstream` inputs are also present, since they may be newer.
    """
    is_superseded = any(has_input(spark, data_dir, name) for name in upstream)
    return not is_superseded and files.is_write_complete(spark, f"{data_dir}/{table}")


def locate_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the input's relative path: ``<name>.parquet``, ``<name>.csv`` or its raw subfolder."""
    for location in (f"{name}.parquet", f"{name}.csv", RAW_FOLDERS.get(name)):
        if location and files.exists(spark, f"{data_dir}/{location}"):
            return location
    raise FileNotFoundError(f"input {name} is not in {data_dir}")


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    outputs: Outputs | None = None,
    subset: FileSelection | None = None,
) -> DataFrame:
    """Read an input with its declared schema. With `subset`, read only its files and add ``origin``.

    A table can be a single file or a folder of part files. A CSV header must list the declared
    columns in order, or the job fails. Malformed lines are dropped with a warning and, if `outputs`
    is given, their raw text is written to the ``quarantined_<name>_csv`` table.
    """
    location = locate_input(spark, data_dir, name)
    paths = [
        files.escape_glob(f"{data_dir}/{p}")
        for p in (subset.origins if subset else [location])
    ]
    if location in RAW_FOLDERS.values():
        return _read_raw(spark, data_dir, name, paths, subset)
    origin_cols = (
        [files.relative_file_path(spark, data_dir).alias("origin")] if subset else []
    )
    reader = spark.read
    if subset and location not in subset.origins:
        # Spark needs the table root to discover partition columns from individual file paths.
        reader = reader.option("basePath", f"{data_dir}/{location}")
    if location.endswith(".parquet"):
        return reader.schema(SCHEMAS[name]).parquet(*paths).select("*", *origin_cols)

    reader = reader.schema(f"{SCHEMAS[name]}, unfit_line string")
    df = reader.csv(
        paths,
        header=True,
        escape='"',
        enforceSchema=False,
        columnNameOfCorruptRecord="unfit_line",
    )
    # Parse all columns once so that column pruning cannot change which lines count as malformed.
    df, metrics = checkpoint_with_metrics(
        df.select("*", *origin_cols), unfit=F.count("unfit_line")
    )
    if metrics["unfit"]:
        log.warning(
            "Left out %d lines of %s that do not fit its columns",
            metrics["unfit"],
            location,
        )
    if outputs:
        malformed_df = df.select(F.col("unfit_line").alias("line")).dropna()
        outputs.set_aside(f"quarantined_{name}_csv", malformed_df)
    return df.filter(F.col("unfit_line").isNull()).drop("unfit_line")


def row_fingerprint(spark: SparkSession, source: InputSource) -> Column:
    """Return a hash that identifies an input row even after its file has been rewritten."""
    columns = StructType.fromDDL(SCHEMAS[source.name]).names
    if locate_input(spark, source.data_dir, source.name) in RAW_FOLDERS.values():
        columns = [
            "file_path",
            *(name for name in columns if name in ("line_no", "line", "doc")),
        ]
    # Spark's hash functions skip nulls, so add null flags to capture which columns are null.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hashes = F.struct(
        F.xxhash64(*hash_inputs).alias("high"), F.hash(*hash_inputs).alias("low")
    )
    # Headers get a null fingerprint because they are needed to parse lines appended to the file.
    return (
        F.when(F.col("line_no") != 1, hashes) if source.name == "trip_lines" else hashes
    )


def _read_raw(
    spark: SparkSession,
    data_dir: str,
    name: str,
    paths: list[str],
    subset: FileSelection | None,
) -> DataFrame:
    subfolder = RAW_FOLDERS[name]
    has_documents = SCHEMAS[name] == _DOCUMENT_FIELDS
    origin = F.concat(F.lit("" if has_documents else f"{subfolder}/"), "file_path")

    def add_file_id(files_df: DataFrame) -> DataFrame:
        if not subset:
            return number_files(files_df)
        return files_df.join(subset.ids, origin == F.col("origin")).select(
            "file_path", "file_id"
        )

    def add_feed_metadata(files_df: DataFrame) -> DataFrame:
        """Join ``feed_files`` to get the file ID, bar and layout of each file or folder."""
        keyed_df = files_df.withColumn(
            "file_name", F.substring_index("file_path", "/", 1)
        )
        feed_files = read_input(spark, data_dir, "feed_files")
        return keyed_df.join(feed_files, "file_name", "left").drop("file_name")

    labeler = add_feed_metadata if name == "feed_lines" else add_file_id
    if has_documents:
        df = read_documents(spark, data_dir, subfolder, labeler, paths)
    else:
        df = read_lines(spark, f"{data_dir}/{subfolder}", labeler, paths)
    return df.withColumn("origin", origin) if subset else df
