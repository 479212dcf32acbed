"""Parse point-of-sale feeds: text files of row index, time, drink and price in per-bar layouts."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import first_matching_reason, evaluate_once
from tallyhouse.functions.numbers import parse_decimal, parse_serial
from tallyhouse.functions.times import parse_timestamp

FEED_FIELDS = "source_row string, sale_time string, drink string, price string"


@dataclass(frozen=True)
class FeedLayout:
    """File format options for one type of point-of-sale feed."""

    separator: str
    quoted: bool
    has_header: bool
    time_pattern: str
    schema: str = FEED_FIELDS


LAYOUTS = {
    "tab": FeedLayout(
        "\t", quoted=False, has_header=False, time_pattern="yyyy-MM-dd HH:mm:ss"
    ),
    "comma_ymd": FeedLayout(
        ",", quoted=True, has_header=True, time_pattern="yyyy/MM/dd HH:mm:ss"
    ),
    "comma_mdy": FeedLayout(
        ",", quoted=True, has_header=True, time_pattern="MM-dd-yyyy HH:mm"
    ),
}


def _split_fields(separator: str, quoted: bool, schema: str) -> Column:
    """Parse the ``line`` column into a struct, or null if its field count does not match `schema`.

    The regex check runs first because Spark's CSV parser fails the job on a line with extra fields.
    """
    escaped_sep = re.escape(separator)
    field = (
        f'(?:"(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+)'
        if quoted
        else f"[^{escaped_sep}]*+"
    )
    line_pattern = escaped_sep.join([field] * len(schema.split(",")))
    quote = '"' if quoted else ""
    fields = F.from_csv(
        "line", schema, {"sep": separator, "quote": quote, "escape": quote}
    )
    return F.when(F.col("line").rlike(rf"\A{line_pattern}\z"), fields)


def validate_fields(
    lines: DataFrame, has_layout: Column, sold_at: Column, *keep_cols: str
) -> DataFrame:
    """Convert ``fields`` to typed columns and add a rejection ``reason`` for invalid lines."""
    fields = F.col("fields")
    typed = F.struct(
        parse_serial(fields["source_row"]).alias("source_row"),
        sold_at.alias("sold_at"),
        fields["drink"].alias("drink"),
        parse_decimal(fields["price"]).alias("price"),
    )
    reason = first_matching_reason(
        unknown_layout=~has_layout,
        field_count=fields.isNull(),
        bad_row_index=F.col("typed.source_row").isNull(),
        bad_time=F.col("typed.sold_at").isNull(),
        no_drink=F.coalesce(fields["drink"], F.lit("")) == "",
        bad_price=(fields["price"] != "") & F.col("typed.price").isNull(),
    )
    return lines.withColumn("typed", evaluate_once(typed)).select(
        *keep_cols, "typed.*", reason.alias("reason")
    )


def parse_feed_lines(
    lines: DataFrame, layouts: Mapping[str, FeedLayout] = LAYOUTS
) -> DataFrame:
    """Parse each line using its declared ``layout``, handling all layouts in a single pass.

    Drops headers and empty lines. Adds ``source_row``, ``sold_at``, ``drink``, ``price`` and a
    rejection ``reason``, which is null for valid lines.
    """

    def match_layout(build_expr: Callable[[FeedLayout], Column]) -> Column:
        cases = (
            F.when(F.col("layout") == name, build_expr(fmt))
            for name, fmt in layouts.items()
        )
        return F.coalesce(*cases)

    has_header = match_layout(lambda fmt: F.lit(fmt.has_header))
    fields = match_layout(
        lambda fmt: _split_fields(fmt.separator, fmt.quoted, fmt.schema)
    )
    sold_at = match_layout(
        lambda fmt: parse_timestamp("fields.sale_time", [fmt.time_pattern])
    )
    parsed_df = drop_headers(lines, has_header).withColumn(
        "fields", evaluate_once(fields)
    )
    return validate_fields(parsed_df, has_header.isNotNull(), sold_at, *lines.columns)


def drop_headers(lines: DataFrame, has_header: Column) -> DataFrame:
    """Drop empty lines and the first line of each file that has a header."""
    is_header = (F.col("line_no") == 1) & has_header.eqNullSafe(True)
    return lines.filter((F.col("line") != "") & ~is_header)
