"""File utilities for any Hadoop-compatible file system: local, HDFS or object store."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches Spark output: part files, partition folders, and hidden marker and checksum files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+-|\w+=|[._]")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` contains anything other than Spark output, to prevent overwriting it."""
    for name in list_names(spark, folder):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"will not replace {folder}: {name} is not a job's output"
            )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a staged file or folder to `target`, so readers see all of its contents at once."""
    fs, hadoop_path = _resolve_path(spark, staging_path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not publish {staging_path} as {target}")


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working folder. Use only on folders the caller created in this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_file_versions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List the files at or under ``folder/name`` without opening them.

    Returns ``origin`` (the path relative to `folder`) and a ``version`` that changes on each write.
    """
    files_df = spark.read.load(
        f"{folder}/{name}", "binaryFile", recursiveFileLookup=True
    )
    version = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
    return files_df.select(
        relative_file_path(spark, folder).alias("origin"), version.alias("version")
    )


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to `folder`, for a scan of files under it."""
    depth = len(
        _resolve_path(spark, folder)[1].toUri().getPath().rstrip("/").split("/")
    )
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", "")
    relative_path = F.get(F.split(encoded_path, "/", depth + 1), depth)
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
