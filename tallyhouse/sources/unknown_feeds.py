"""Parse point-of-sale feeds with no declared layout by inferring it from each file's contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.fields import split_quoted
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.feeds import validate_fields, drop_headers

SEPARATORS = (",", ";", "|", "\t")

# Accepted lowercase header names for each field. Only the row index is optional.
FIELD_ALIASES = {
    "source_row": ("", "index", "source_row"),
    "sale_time": ("datetime", "time", "timestamp", "sale_time"),
    "drink": ("drink", "item"),
    "price": ("price", "amount", "cost"),
}

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Matches a year-first, year-last or named-month date, with an optional 24-hour or 12-hour time.
_SECONDS_PATTERN = r"(:[0-5]\d(\.\d{1,6})?)?"
_TIMESTAMP_PATTERN = (
    r"(?i)\A(\d{4}[-/.]\d\d[-/.]\d\d|\d{4}[-/.]\d\d?[-/.]\d\d?(?=[ T])|\d\d?[-/.]\d\d?[-/.]\d{4}"
    rf"|\d\d?[ -]({'|'.join(MONTHS)})[a-z]{{0,6}}[ -]\d{{4}})"
    rf"([ T](\d\d?:\d\d{_SECONDS_PATTERN}|(0?[1-9]|1[0-2]):\d\d{_SECONDS_PATTERN} ?[AP]M))?\z"
)

# Below this fraction, dates valid in only one day/month order may be outliers in another format.
_DATE_ORDER_MARGIN = 0.05


def parse_unknown_lines(
    lines: DataFrame, file_keys: tuple[str, ...] = ("file_id",)
) -> DataFrame:
    """Parse like `feeds.parse_feed_lines`, adding the inferred separator, has_header and day_first.

    The `file_keys` columns identify each line's file. Prices may use a decimal comma. Timestamp
    formats are detected per row, and ambiguous dates use the file's inferred day/month order.
    """
    with_layout = lookup_join(
        lines, _infer_layouts(lines, file_keys), file_keys, "left"
    )
    records = _with_parts(drop_headers(with_layout, F.col("has_header")))
    raw_values = {name: F.get("parts", F.col("places")[name]) for name in FIELD_ALIASES}
    raw_values["price"] = F.replace(raw_values["price"], F.lit(","), F.lit("."))
    # If there is no index column, fall back to the row's position in the file.
    row_index = F.col("line_no") - 1 - F.col("has_header").cast("int")
    raw_values["source_row"] = F.coalesce(
        raw_values["source_row"], row_index.cast("string")
    )
    fields = F.struct(*(value.alias(name) for name, value in raw_values.items()))
    parsed_df = records.withColumn(
        "fields", evaluate_once(F.when(F.size("parts") == F.col("width"), fields))
    )

    keep_cols = [*lines.columns, "separator", "has_header"]
    candidates = checkpoint(
        _with_candidate_timestamps(parsed_df).select(
            *keep_cols, "fields", "by_day", "by_month"
        )
    )
    with_date_order = lookup_join(
        candidates, _infer_date_order(candidates, file_keys), file_keys
    )
    preferred_ts = F.when(F.col("day_first"), F.col("by_day"))
    sold_at = F.coalesce(preferred_ts, "by_month", "by_day")
    return validate_fields(
        with_date_order,
        F.col("separator").isNotNull(),
        sold_at,
        *keep_cols,
        "day_first",
    )


def _infer_layouts(lines: DataFrame, file_keys: tuple[str, ...]) -> DataFrame:
    """Infer each file's ``separator``, field count (``width``), ``has_header`` and field positions.

    Selects the separator and field count that match the most lines. The first line is a header if
    it also matches and no field starts with a digit. Fields are mapped by name if that line has
    all the required names; otherwise the file must have the default fields in the default order.
    """
    first_line = F.max(F.when(F.col("line_no") == 1, F.col("parts"))).alias(
        "first_line"
    )
    candidates = (
        lines.withColumn("separator", F.explode(F.lit(list(SEPARATORS))))
        .filter(F.col("line").contains(F.col("separator")))
        .transform(_with_parts)
        .groupBy(*file_keys, "separator", F.array_size("parts").alias("width"))
        .agg(F.count("*").alias("fitting"), first_line)
        .filter("width >= 3")
    )
    has_first_line = F.col("first_line").isNotNull()
    width = F.col("width")
    best_layouts = last_per_key(
        candidates, file_keys, ["fitting", has_first_line, "separator", "width"]
    )

    names = F.transform("first_line", lambda name: F.lower(F.trim(name)))
    indices = {
        field: F.coalesce(
            *(F.nullif(F.array_position(names, a), F.lit(0)) for a in aliases)
        )
        - 1
        for field, aliases in FIELD_ALIASES.items()
    }
    has_required_names = (
        indices["sale_time"] + indices["drink"] + indices["price"]
    ).isNotNull()
    positions = (
        F.when(has_required_names, indices[field])
        .otherwise(width + offset)
        .cast("int")
        .alias(field)
        for offset, field in enumerate(FIELD_ALIASES, start=-len(FIELD_ALIASES))
    )
    has_header = has_first_line & ~F.exists(
        "first_line", lambda text: text.rlike(r"\A\d")
    )
    return best_layouts.filter(
        has_required_names | (width <= len(FIELD_ALIASES))
    ).select(
        *file_keys,
        "separator",
        width,
        has_header.alias("has_header"),
        F.struct(*positions).alias("places"),
    )


def _infer_date_order(df: DataFrame, file_keys: tuple[str, ...]) -> DataFrame:
    """Infer ``day_first`` per file from which day/month order yields more valid dates.

    Near ties are broken by choosing the order whose dates have the lower standard deviation.
    """
    count_diff = F.count("by_day") - F.count("by_month")

    def date_stddev(*timestamp_cols: str) -> Column:
        return F.round(
            F.stddev_pop(F.unix_date(F.coalesce(*timestamp_cols).cast("date"))), 3
        )

    stddev_diff = date_stddev("by_month", "by_day") - date_stddev("by_day", "by_month")
    use_stddev = (F.abs(count_diff) < _DATE_ORDER_MARGIN * F.count("fields")) & (
        stddev_diff != 0
    )
    day_first = F.when(use_stddev, stddev_diff > 0).otherwise(count_diff > 0)
    return df.groupBy(*file_keys).agg(day_first.alias("day_first"))


def _with_parts(lines: DataFrame) -> DataFrame:
    """Split each line on its ``separator`` into a ``parts`` array column."""
    line = F.col("line")
    separator = F.col("separator")
    cases = (F.when(separator == sep, split_quoted(line, sep)) for sep in SEPARATORS)
    return lines.withColumn("parts", evaluate_once(F.coalesce(*cases)))


def _with_candidate_timestamps(lines: DataFrame) -> DataFrame:
    """Add timestamps parsed day-first (``by_day``) and month-first (``by_month``).

    The two are equal for unambiguous formats (year-first or named month).
    """
    text = F.col("fields.sale_time")
    components = F.struct(
        F.regexp_extract_all(text, F.lit(r"\d+"), 0)
        .cast("array<int>")
        .alias("numbers"),
        F.regexp_extract(text, r":\d\d:([\d.]+)", 1)
        .try_cast("decimal(8,6)")
        .alias("seconds"),
        F.lower(F.regexp_extract(text, "[A-Za-z]{3}", 0)).alias("month_name"),
    )
    first, second, third = (F.get("time.numbers", i) for i in range(3))
    month = F.array_position(F.lit(list(MONTHS)), F.col("time.month_name")).cast("int")
    hour_index = F.when(month > 0, 2).otherwise(3)
    hour, minute = (
        F.coalesce(F.get("time.numbers", hour_index + i), F.lit(0)) for i in (0, 1)
    )
    am_pm = F.upper(F.right(text, F.lit(2)))
    hour_offset = F.when(am_pm == "AM", 0).when(am_pm == "PM", 12)
    hour = F.coalesce(hour_offset + hour % 12, hour)
    seconds = F.coalesce("time.seconds", F.lit(0))

    def make_timestamp(year: Column, month: Column, day: Column) -> Column:
        # The range check avoids an internal Spark exception for each date parsed in the wrong order.
        in_range = (year > 0) & month.between(1, 12)
        return F.when(
            in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
        )

    unambiguous_ts = F.when(month > 0, make_timestamp(second, month, first))
    unambiguous_ts = unambiguous_ts.when(
        first > 99, make_timestamp(first, second, third)
    )
    return lines.withColumn(
        "time", evaluate_once(F.when(text.rlike(_TIMESTAMP_PATTERN), components))
    ).withColumns(
        {
            "by_day": unambiguous_ts.otherwise(make_timestamp(third, second, first)),
            "by_month": unambiguous_ts.otherwise(make_timestamp(third, first, second)),
        }
    )
