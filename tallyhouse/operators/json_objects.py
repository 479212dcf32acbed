"""Parsing JSON strings into typed columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# The key is random so that an input document cannot spoof the end of the wrapper added for parsing.
_SENTINEL = f"guard_{uuid.uuid4().hex}"


def with_json_object(
    df: DataFrame, json_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into a struct of the declared `fields`, such as ``"id: string"``.

    The struct is null if and only if the input is not a single valid JSON object. Undeclared keys
    are skipped, and a declared field with a type mismatch is null. Declare arrays as
    ``array<string>``, which accepts elements of any type.
    """
    # from_json ignores anything after the first value. Wrapping it in an array forces a full parse.
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        F.col(json_col),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )

    def parse(item_type: str) -> Column:
        return F.from_json(
            wrapped_json,
            f"{_SENTINEL} array<{item_type}>, flawed string",
            _STRICT_JSON_OPTIONS,
        )

    parsed = F.col("_typed")
    items = parsed[_SENTINEL]
    # A type mismatch also marks a record as corrupt, so corrupt records are re-parsed untyped.
    is_well_formed = parsed["flawed"].isNull() | parse("string")["flawed"].isNull()
    is_single_value = (F.size(items) == 2) & F.get(items, 1)[_SENTINEL]
    document = F.when(
        is_single_value & is_well_formed, F.get(items, 0).dropFields(_SENTINEL)
    )
    return (
        df.withColumn(
            "_typed", evaluate_once(parse(f"struct<{fields}, {_SENTINEL}: boolean>"))
        )
        .withColumn(output_col, evaluate_once(document))
        .drop("_typed")
    )


def mask_string_elements(elements: Column, json_col: str, path: str) -> Column:
    """Null out the `elements` of the array at `path` in `json_col` that are string-encoded objects.

    Parsed as ``array<string>``, an object and a string containing its JSON look the same. Such a
    string needs escapes or single quotes, so only documents with those are re-parsed for types.
    """
    variants = F.try_variant_get(F.try_parse_json(json_col), path, "array<variant>")

    def null_if_string(element: Column, variant: Column) -> Column:
        return F.when(~F.schema_of_variant(variant).eqNullSafe("STRING"), element)

    needs_type_check = F.col(json_col).contains("\\") | F.col(json_col).contains("'")
    return F.coalesce(
        F.when(needs_type_check, F.zip_with(elements, variants, null_if_string)),
        elements,
    )
