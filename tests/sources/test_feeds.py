import pytest

from tallyhouse.sources.feeds import FeedLayout, parse_feed_lines
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.unknown_feeds import parse_unknown_lines
from tests.compare import collect_rows
from tests.tables import parse_datetime, make_df


@pytest.fixture
def feed(spark):
    """Return a factory for a DataFrame holding the lines of a single feed file."""

    def make_feed_df(layout, *lines):
        rows = [
            (1, line_no, 7, layout, line) for line_no, line in enumerate(lines, start=1)
        ]
        return make_df(spark, SCHEMAS["feed_lines"], rows)

    return make_feed_df


def test_rejection_reason_is_first_failed_check(feed):
    # The rejected lines are intentionally malformed.
    expected_reasons = {
        '1,2023/03/20 10:00:00,"Gin, ""Dry""",': None,
        "2,2023/03/20 10:00:00,Fizz": "field_count",
        "3,2023/03/20 10:00:00,Fizz,4.5,card": "field_count",
        '4,2023/03/20 10:00:00,Fizz,"4.': "field_count",
        "," * 30_000: "field_count",
        "-5,never,,free": "bad_row_index",
        "6,2023-03-20 10:00:00,Fizz,4.5": "bad_time",
        '7,2023/03/20 10:00:00,"",4.5': "no_drink",
        "8,2023/03/20 10:00:00,Fizz,free": "bad_price",
    }
    parsed_df = parse_feed_lines(
        feed("comma_ymd", "0,2023/03/20 10:00:00,Header,1", "", *expected_reasons)
    )
    assert dict(collect_rows(parsed_df, "line", "reason")) == expected_reasons
    assert collect_rows(parsed_df.filter("reason IS NULL"), "drink", "price") == [
        ('Gin, "Dry"', None)
    ]


def test_parses_custom_layout(feed):
    lines_df = feed("continental", "Fizz;20.03.2023 10:00;4.5;12")
    assert collect_rows(parse_feed_lines(lines_df), "reason") == [("unknown_layout",)]

    schema = "drink string, sale_time string, price string, source_row string"
    layout = FeedLayout(";", False, False, "dd.MM.yyyy HH:mm", schema)
    parsed_df = parse_feed_lines(lines_df, {"continental": layout})
    actual = collect_rows(
        parsed_df, "source_row", "sold_at", "drink", "price", "reason"
    )
    assert actual == [(12, parse_datetime("2023-03-20 10:00"), "Fizz", 4.5, None)]


@pytest.mark.parametrize(
    ("lines", "guess"),
    [
        (
            ["1\t2023-03-20 10:00\ta, b, c, d\t4", "2\t2023-03-20 10:01\tFizz\t4"],
            ("\t", 0, 0),
        ),
        (["no;when;what;cost", "1;20.03.2023 10:00;a|b;4"], (";", 1, 1)),
        (["|time|drink|price", "1|03-04-2023 10:00|Fizz|4"], ("|", 1, 0)),
        (["1,03-20-2023", "2,03-20-2023 10:00,Fizz,4"], (",", 0, 0)),
        (["1,01/04/2023 10:00,Fizz,4", "2,03/04/2023 10:00,Fizz,4"], (",", 0, 1)),
    ],
)
def test_infers_layout_from_file_lines(feed, lines, guess):
    inferred_df = parse_unknown_lines(feed("unknown", *lines))
    assert set(collect_rows(inferred_df, "separator", "has_header", "day_first")) == {
        guess
    }


def test_parses_mixed_timestamp_formats_in_unknown_feed(feed):
    expected_timestamps = {
        "2023-03-04T10:00:05": parse_datetime("2023-03-04 10:00:05"),
        "2023/3/4 9:00": parse_datetime("2023-03-04 09:00"),
        "03-04-2023 12:30 AM": parse_datetime("2023-03-04 00:30"),
        "3/20/2023 1:05:09pm": parse_datetime("2023-03-20 13:05:09"),
        "2023-03-01 20:00:00.123": parse_datetime("2023-03-01 20:00:00.123"),
        "1 Mar 2023 20:00": parse_datetime("2023-03-01 20:00"),
        "31 january 2023T12:05:01.5 PM": parse_datetime("2023-01-31 12:05:01.500"),
        "29.03.2023 10:00": parse_datetime("2023-03-29 10:00"),
        "31 Apr 2023 10:00": None,
        "2023.03.04": parse_datetime("2023-03-04"),
        "2023-03-0": None,
        "2023-02-30 10:00": None,
        "noon": None,
    }
    lines = [
        f"{source_row};{sale_time};Fizz;4"
        for source_row, sale_time in enumerate(expected_timestamps)
    ]
    parsed_df = parse_unknown_lines(feed("unknown", *lines))
    assert collect_rows(parsed_df, "source_row", "sold_at") == list(
        enumerate(expected_timestamps.values())
    )


@pytest.mark.parametrize(
    ("lines", "source_row"),
    [
        (["Price;DateTime;drink", '4,50;2023-03-20 10:00;"Gin; ""Dry"""'], 0),
        (
            [
                '"","DATETIME","TILL","DRINK","PRICE"',
                '7,2023-03-20 10:00,2,Gin; "Dry","4,5"',
            ],
            7,
        ),
        (['2023-03-20 10:00\tGin; "Dry"\t4.5'], 0),
    ],
)
def test_resolves_columns_by_name_with_optional_index_column(feed, lines, source_row):
    parsed_df = parse_unknown_lines(feed("unknown", *lines, '8;"cut'))
    assert collect_rows(
        parsed_df, "reason", "source_row", "sold_at", "drink", "price"
    ) == [
        (None, source_row, parse_datetime("2023-03-20 10:00"), 'Gin; "Dry"', 4.5),
        ("field_count", None, None, None, None),
    ]
