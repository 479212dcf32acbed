"""Column naming and profiling for tables whose schemas are inferred from the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tallyhouse.operators.reshape import union_with_label

# Exceeding this limit indicates that the input has data values in place of column names.
MAX_COLUMNS = 10_000


def collect_columns(columns_df: DataFrame) -> list[Row]:
    """Collect and sort column metadata (one row per column); raise if it exceeds `MAX_COLUMNS`."""
    rows = columns_df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the input has more than {MAX_COLUMNS} different columns")
    return sorted(rows)


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make empty or duplicate (case-insensitive) names unique by adding their 1-based position."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(names, start=1):
        name = name or f"column_{position}"
        while name.casefold() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.casefold()] = name
    return list(unique_names.values())


def column_statistics(
    columns_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Profile each column in `columns_df`, identified by ``table_name`` and 1-based ``position``.

    Adds ``row_count``, ``null_count`` and, over the non-null values, ``distinct_count`` and
    ``mean`` (the mean length for strings). All tables are processed in a single aggregation.
    """
    placeholder_df = columns_df.select(
        "position", F.lit("").alias("value"), F.lit(0.0).alias("number")
    )
    cells = {name: _unpivot_cells(table) for name, table in tables.items()} or {
        "": placeholder_df.limit(0)
    }
    count = F.col("count")
    is_null = F.col("value").isNull()
    statistics = (
        union_with_label("table_name", cells)
        .groupBy("table_name", "position", "value", "number")
        .count()
        .groupBy("table_name", "position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            (F.sum(F.col("number") * count) / F.sum(F.when(~is_null, count))).alias(
                "mean"
            ),
        )
    )
    profile_df = columns_df.join(statistics, ["table_name", "position"], "left")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def _unpivot_cells(df: DataFrame) -> DataFrame:
    def build_cell(position: int, field: StructField) -> Column:
        value, number = F.col(field.name), F.lit(None)
        if isinstance(field.dataType, NumericType):
            # Adding zero normalizes -0.0 to 0.0.
            value = number = value + 0
        elif isinstance(field.dataType, StringType):
            number = F.length(value)
        value_columns = value.cast("string").alias("value"), number.cast(
            "double"
        ).alias("number")
        return F.struct(F.lit(position).alias("position"), *value_columns)

    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return renamed_df.select(
        F.inline(
            F.array(
                *(build_cell(*pair) for pair in enumerate(renamed_df.schema, start=1))
            )
        )
    )
