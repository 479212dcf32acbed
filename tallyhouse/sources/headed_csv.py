"""Parse CSV files whose headers differ from file to file.

Spark's CSV reader applies one column order to all files, so it would need a separate scan per
header. This module instead joins each file's header to its lines and parses them in a single pass.
The input has one row per line: ``file_id``, ``line_no`` (1-based) and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tallyhouse.functions.evaluation import first_matching_reason, evaluate_once
from tallyhouse.functions.fields import split_quoted
from tallyhouse.functions.numbers import (
    is_decimal,
    is_integer,
    parse_decimal,
    parse_integer,
)
from tallyhouse.operators.joins import lookup_join

_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): parse_decimal,
    StringType(): lambda text: text,
}
_TYPES_BY_WIDTH = ("bigint", "double", "string")


def _split_fields(quoted: bool) -> Column:
    return split_quoted(F.col("line")) if quoted else F.split("line", ",")


def _parse_headers(lines: DataFrame, quoted: bool = False) -> DataFrame:
    return lines.filter(F.col("line_no") == 1).withColumn(
        "names", evaluate_once(_split_fields(quoted))
    )


def _parse_records(lines: DataFrame, quoted: bool = False) -> DataFrame:
    return lines.filter(F.col("line_no") > 1).withColumn(
        "fields", evaluate_once(_split_fields(quoted))
    )


def parse_by_header(
    lines: DataFrame, schema: str, file_key: str = "file_id", quoted: bool = False
) -> DataFrame:
    """Parse the `schema` columns from each line, matching header names case-insensitively.

    Duplicate header names resolve to the first occurrence; missing columns and empty fields are
    null. Drops headers and empty lines. Adds the parsed columns and a rejection ``reason``, which
    is null for valid lines. The `file_key` column identifies lines that share a header. Double
    quotes are treated as literal text unless `quoted` is set.
    """
    struct = StructType.fromDDL(schema)
    lower_names = F.transform("names", lambda name: F.lower(name))
    indices = [
        F.array_position(lower_names, name.lower()).cast("int") - 1
        for name in struct.names
    ]
    layouts = _parse_headers(lines, quoted).select(
        file_key,
        F.array_size("names").alias("width"),
        F.array(*indices).alias("places"),
    )

    def get_raw_value(index: int) -> Column:
        return F.nullif(F.get("fields", F.col("places")[index]), F.lit(""))

    typed = F.struct(
        *(
            _PARSERS[f.dataType](get_raw_value(i)).alias(f.name)
            for i, f in enumerate(struct)
        )
    )
    reason = first_matching_reason(
        no_header=F.col("width").isNull(),
        open_quote=F.col("fields").isNull(),
        field_count=F.size("fields") != F.col("width"),
        **{
            f"bad_{name}": get_raw_value(i).isNotNull() & F.col("typed")[name].isNull()
            for i, name in enumerate(struct.names)
        },
    )
    return (
        lookup_join(
            _parse_records(lines.filter(F.col("line") != ""), quoted),
            layouts,
            [file_key],
            "left",
        )
        .withColumn("typed", evaluate_once(typed))
        .select(*lines.columns, "typed.*", reason.alias("reason"))
    )


def infer_narrowest_type(column: str) -> Column:
    """Return an aggregate that infers a text column's narrowest type: bigint, double or string."""
    text = F.col(column)
    type_rank = (
        F.when(is_integer(text), 0).when(is_decimal(text), 1).when(text != "", 2)
    )
    return F.coalesce(
        F.get(F.lit(list(_TYPES_BY_WIDTH)), F.max(type_rank)), F.lit("string")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all lines whose field count matches the header.

    Returns ``file_id``, ``position`` (1-based), ``column_name``, ``row_count``, ``empty_count`` and
    ``inferred_type``: the narrowest of bigint, double and string that can represent every value.
    """
    headers = _parse_headers(lines)
    field_counts = headers.select("file_id", F.size("names").alias("width"))
    column_stats = (
        lookup_join(_parse_records(lines), field_counts, ["file_id"])
        .filter(F.size("fields") == F.col("width"))
        .select("file_id", F.posexplode("fields").alias("place", "value"))
        .groupBy("file_id", "place")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value") == "").alias("empty_count"),
            infer_narrowest_type("value").alias("inferred_type"),
        )
    )
    return (
        headers.select("file_id", F.posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["file_id", "place"], "left")
        .fillna({"row_count": 0, "empty_count": 0, "inferred_type": "string"})
        .select(
            "file_id",
            (F.col("place") + 1).alias("position"),
            "column_name",
            "row_count",
            "empty_count",
            "inferred_type",
        )
    )
