"""Jobs that process whole JSON documents without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.json_trees import (
    drop_sections,
    explode_shape_fields,
    explode_json_leaves,
    infer_json_shapes,
)
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.credit.documents import (
    ACCOUNT_PATH_GLOB,
    REPORT_PATH_GLOB,
    filter_by_path,
)
from tallyhouse.sources.inputs import read_input

# The sections of a credit report that no job reads.
UNUSED_SECTIONS = (
    "Accounts",
    "Addresses",
    "Defaults",
    "Detect",
    "Employers",
    "Enquiry",
    "InputData",
    "Judgements",
    "ReturnData",
    "Session",
    "SubscriberInfo",
    "Telephones",
)


def read_account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed account files whose path matches `ACCOUNT_PATH_GLOB`."""
    return filter_by_path(
        read_input(spark, data_dir, "account_docs"), ACCOUNT_PATH_GLOB
    )


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed credit report files whose path matches `REPORT_PATH_GLOB`."""
    return filter_by_path(read_input(spark, data_dir, "report_docs"), REPORT_PATH_GLOB)


def flatten_account_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten account documents to dotted paths, after replacing ``account`` with its ``user``."""
    docs = read_account_files(spark, data_dir).select("doc_id", "doc")
    return explode_json_leaves(docs, "doc", promote=("account", "user"))


def prune_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unused sections from every credit report and keep everything else."""
    docs = read_report_files(spark, data_dir).select("doc_id", "doc")
    return drop_sections(docs, "doc", "report", UNUSED_SECTIONS)


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document field with its types and first/last seen times to detect schema drift."""
    docs = union_with_label(
        "source",
        {
            "accounts": read_account_files(spark, data_dir),
            "reports": read_report_files(spark, data_dir),
        },
    )
    shape_stats = (
        infer_json_shapes(docs.select("source", "landed_at", "doc"), "doc")
        .groupBy("source", "shape")
        .agg(
            F.count("*").alias("docs"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    return (
        shape_stats.select("*", explode_shape_fields("shape"))
        .groupBy("source", "path", "kind")
        .agg(
            F.sum("docs").alias("doc_count"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
    )
