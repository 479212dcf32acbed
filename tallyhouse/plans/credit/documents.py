"""Parse account documents and credit reports into typed rows.

A document is included if its path matches the glob for its type and it is a valid JSON object.
Duplicates are not removed. Exports write integers as either numbers or strings, so every leaf
field is read as a string and then cast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_integer
from tallyhouse.functions.times import from_epoch_millis, parse_timestamp
from tallyhouse.operators.json_objects import with_json_object, mask_string_elements
from tallyhouse.operators.reshape import repartition_small_scan
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.inputs import should_use_stored_table, read_input
from tallyhouse.sources.outputs import Outputs

ACCOUNT_PATH_GLOB = "accounts/*.json"
REPORT_PATH_GLOB = "reports/*/*/*/*.json"

PULLED_AT_PATTERNS = ("yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd HH:mm:ss")

ACCOUNT_FIELDS = """
    uuid: string, accountId: string,
    createdTimestamp: string, updatedTimestamp: string, deletedTimestamp: string,
    account: struct<user: struct<
        id: string, employmentStatus: string, bankName: string,
        name: struct<firstName: string, lastName: string>,
        salary: struct<amount: string>,
        addressHistory: array<string>>>"""

# The credit bureau's field names for the two bank totals.
_ACTIVE_ACCOUNTS_FIELD = "Total_number_of_Bank_Active_accounts_"
_OUTSTANDING_BALANCE_FIELD = "Total_outstanding_balance_on_Bank_active_accounts"

REPORT_FIELDS = f"""
    `account-id`: string, `pulled-timestamp`: string,
    report: struct<
        ScoreBlock: struct<Delphi: array<string>>,
        Summary: struct<Payment_Profiles: struct<CPA: struct<Bank: struct<
            {_ACTIVE_ACCOUNTS_FIELD}: string, {_OUTSTANDING_BALANCE_FIELD}: string>>>>>"""

_FILE_COLUMNS = ("doc_id", "file_path", "landed_at")


def filter_by_path(docs: DataFrame, path_glob: str) -> DataFrame:
    """Return the documents whose path matches `path_glob`, where ``*`` never matches a slash."""
    path_regex = re.escape(path_glob).replace(r"\*", "[^/]*")
    return repartition_small_scan(
        docs.filter(F.col("file_path").rlike(rf"\A{path_regex}\z"))
    )


def _parse_documents(
    docs: DataFrame, path_glob: str, schema: str, **columns: Column
) -> DataFrame:
    is_valid = F.col("json").isNotNull()
    return with_json_object(
        filter_by_path(docs, path_glob), "doc", schema, "json"
    ).select(
        *_FILE_COLUMNS,
        *(column.alias(name) for name, column in columns.items()),
        is_valid.alias("is_valid"),
        F.when(~is_valid, F.col("doc")).alias("doc"),
    )


def parse_accounts(account_docs: DataFrame) -> DataFrame:
    """Parse each account file into one flat row.

    Rows where ``is_valid`` is false have no parsed values and keep the raw text in ``doc``.
    """
    document = F.col("json")
    user = document["account"]["user"]
    return _parse_documents(
        account_docs,
        ACCOUNT_PATH_GLOB,
        ACCOUNT_FIELDS,
        uuid=document["uuid"],
        account_id=parse_integer(document["accountId"]),
        created_at=from_epoch_millis(parse_integer(document["createdTimestamp"])),
        updated_at=from_epoch_millis(parse_integer(document["updatedTimestamp"])),
        version=parse_integer(document["updatedTimestamp"]),
        is_deleted=parse_integer(document["deletedTimestamp"]).isNotNull(),
        user_id=parse_integer(user["id"]),
        first_name=user["name"]["firstName"],
        last_name=user["name"]["lastName"],
        employment_status=user["employmentStatus"],
        bank_name=user["bankName"],
        salary_amount=parse_integer(user["salary"]["amount"]),
        address_count=F.array_size(user["addressHistory"]),
    )


def parse_reports(report_docs: DataFrame) -> DataFrame:
    """Parse each report file into one narrow row.

    Rows where ``is_valid`` is false have no parsed values and keep the raw text in ``doc``.
    ``score`` is set only if the report has exactly one score block; ``first_score`` comes from
    the first block, regardless of the block count.
    """
    document = F.col("json")
    score_blocks = document["report"]["ScoreBlock"]["Delphi"]
    block_count = F.coalesce(F.array_size(score_blocks), F.lit(0))
    first_block = F.get(
        mask_string_elements(score_blocks, "doc", "$.report.ScoreBlock.Delphi"), 0
    )
    first_score = parse_integer(F.get_json_object(first_block, "$.Score"))
    bank = document["report"]["Summary"]["Payment_Profiles"]["CPA"]["Bank"]
    return _parse_documents(
        report_docs,
        REPORT_PATH_GLOB,
        REPORT_FIELDS,
        account_id=parse_integer(document["account-id"]),
        pulled_at=parse_timestamp("json.`pulled-timestamp`", PULLED_AT_PATTERNS),
        score=F.when(block_count == 1, first_score),
        first_score=first_score,
        score_blocks=block_count,
        score_warning=block_count != 1,
        active_accounts=parse_integer(bank[_ACTIVE_ACCOUNTS_FIELD]),
        outstanding_balance=parse_integer(bank[_OUTSTANDING_BALANCE_FIELD]),
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents that are valid JSON objects."""
    return parsed.filter("is_valid").drop("is_valid", "doc")


def filter_invalid(parsed: DataFrame) -> DataFrame:
    """Return the file metadata and raw text of documents that are not valid JSON objects."""
    return parsed.filter(~F.col("is_valid")).select(*_FILE_COLUMNS, "doc")


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid accounts from the stored ``account_table`` or the raw documents in `data_dir`."""
    if should_use_stored_table(spark, data_dir, "account_table", "account_docs"):
        return spark.read.parquet(f"{data_dir}/account_table")
    return filter_valid(parse_accounts(read_input(spark, data_dir, "account_docs")))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid reports from the stored ``report_table`` or the raw documents in `data_dir`."""
    if should_use_stored_table(spark, data_dir, "report_table", "report_docs"):
        return spark.read.parquet(f"{data_dir}/report_table")
    return filter_valid(parse_reports(read_input(spark, data_dir, "report_docs")))


def quarantine_invalid(
    parsed: DataFrame, columns: Sequence[str], outputs: Outputs, quarantine_table: str
) -> DataFrame:
    """Write invalid documents to `quarantine_table` and return `columns` of the valid ones.

    The parsed rows are checkpointed, so reusing the result does not parse the JSON again.
    """
    required_columns = dict.fromkeys((*_FILE_COLUMNS, *columns, "is_valid", "doc"))
    parsed = checkpoint(parsed.select(*required_columns))
    outputs.set_aside(quarantine_table, filter_invalid(parsed))
    return filter_valid(parsed).select(*columns)


def _write_documents(
    parsed: DataFrame, outputs: Outputs, table_name: str, quarantine_table: str
) -> DataFrame:
    valid_docs = quarantine_invalid(
        parsed, filter_valid(parsed).columns, outputs, quarantine_table
    )
    return outputs.replace_table(table_name, valid_docs)


def load_account_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load account files into a flat typed table, keeping only the user section of each account.

    Writes valid documents to ``account_table`` and files that are not JSON objects to
    ``quarantined_accounts``. The stored table also includes the load order and version columns
    that downstream jobs need.
    """
    parsed = parse_accounts(read_input(spark, data_dir, "account_docs"))
    stored = _write_documents(
        parsed, Outputs(spark, output_dir), "account_table", "quarantined_accounts"
    )
    return stored.drop("doc_id", "landed_at", "version", "is_deleted")


def load_report_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load credit reports into a narrow typed table, flagging any without exactly one score block.

    Writes valid documents to ``report_table`` and files that are not JSON objects to
    ``quarantined_reports``. The stored table also includes the load order and first score columns
    that downstream jobs need.
    """
    parsed = parse_reports(read_input(spark, data_dir, "report_docs"))
    stored = _write_documents(
        parsed, Outputs(spark, output_dir), "report_table", "quarantined_reports"
    )
    return stored.drop("doc_id", "landed_at", "first_score")
