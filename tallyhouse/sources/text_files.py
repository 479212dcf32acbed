"""Read raw text files into DataFrames with one row per line or one row per document."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_epoch_millis
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.scratch import checkpoint
from tallyhouse.sources import files

# Adds per-file metadata columns to a DataFrame of distinct ``file_path`` values.
FileLabeler = Callable[[DataFrame], DataFrame]


def _landed_at() -> Column:
    modified_millis = F.unix_millis("_metadata.file_modification_time")
    return from_epoch_millis(modified_millis).alias("landed_at")


def number_files(paths: DataFrame) -> DataFrame:
    """Assign each ``file_path`` a sequential ``file_id`` starting at 1, ordered by path."""
    return with_global_row_number(paths, ["file_path"], "file_id", start=1)


def read_lines(
    spark: SparkSession,
    folder: str,
    labeler: FileLabeler = number_files,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Read plain or gzipped text files under `folder`, or only `paths`, with their line numbers.

    Returns ``file_path`` (relative to `folder`), ``landed_at`` (file modification time in UTC),
    ``line``, ``line_no`` (1-based) and any per-file columns added by `labeler`.
    Large uncompressed files are split and read in parallel.
    """
    raw_df = spark.read.text(
        list(paths) or folder, lineSep="\n", recursiveFileLookup=True
    )
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    lines = checkpoint(
        raw_df.select(
            files.relative_file_path(spark, folder).alias("file_path"),
            _landed_at(),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("scan_no"),
            line.alias("line"),
        )
    )
    split_stats = lines.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"), F.max("scan_no").alias("last_scan_no")
    )
    split_stats = checkpoint(split_stats)
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    offset = (last_line_no - F.col("last_scan_no")).alias("offset")
    file_metadata = labeler(split_stats.select("file_path").distinct())
    offsets = split_stats.select("file_path", "split", offset).join(
        file_metadata, "file_path"
    )
    return (
        lookup_join(lines, offsets, ["file_path", "split"])
        .withColumn("line_no", F.col("scan_no") + F.col("offset"))
        .drop("split", "scan_no", "offset")
    )


def read_documents(
    spark: SparkSession,
    root: str,
    subfolder: str,
    labeler: FileLabeler = number_files,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Read the JSON files under ``root/subfolder``, or only `paths`, as one row per file.

    Returns ``doc_id`` (the ``file_id`` from `labeler`), ``file_path`` (relative to `root`),
    ``landed_at`` and the raw text as ``doc``. The scan is checkpointed, so files are read only once.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    raw_df = reader.text(list(paths) or f"{root}/{subfolder}", wholetext=True)
    file_path = files.relative_file_path(spark, root).alias("file_path")
    documents = checkpoint(
        raw_df.select(file_path, _landed_at(), F.col("value").alias("doc"))
    )
    doc_ids = labeler(documents.select("file_path")).withColumnRenamed(
        "file_id", "doc_id"
    )
    return lookup_join(documents, doc_ids, ["file_path"]).select(
        "doc_id", *documents.columns
    )
