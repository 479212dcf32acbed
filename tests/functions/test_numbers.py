import math

import pytest

from tallyhouse.functions import numbers

OVERFLOWING_INTEGER = "9" * 19


@pytest.mark.parametrize(
    ("convert", "readable", "unreadable"),
    [
        (
            numbers.parse_integer,
            {"0612": 612, "-7": -7, "9" * 18: 10**18 - 1},
            ["612.0", " 612", "612\n", "+1", "-", "٣", OVERFLOWING_INTEGER],
        ),
        (
            numbers.parse_decimal,
            {"4.5": 4.5, "-3": -3.0, "1e-05": 0.00001},
            ["NaN", "Infinity", "1d", "4.5 ", "4,5", "0x10"],
        ),
        (
            lambda text: numbers.parse_serial(text, prefix="id"),
            {"id007": 7, "42": 42},
            ["idid1", "ID1", "id", "id-1", f"id{OVERFLOWING_INTEGER}"],
        ),
        (
            numbers.leading_integer,
            {"007": 7, "34 glasses": 34, "12.9": 12, "0": 0},
            ["none", "about 5", "-3", " 5", OVERFLOWING_INTEGER],
        ),
        (numbers.encode_flag, {"N": 0, "Y": 1}, ["y", "No", "1"]),
    ],
    ids=["integer", "decimal", "serial", "leading_integer", "flag"],
)
def test_parses_valid_strings_and_returns_null_for_invalid(
    apply, convert, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, "", None])}
    assert dict(zip(expected, apply(convert, expected))) == expected


def test_floor_div_rounds_down_without_precision_loss(apply):
    values = [-51, -50, -7, 0, 49, 50, 2**63 - 1, -(2**63)]
    quotients = apply(lambda value: numbers.floor_div(value, 50), values, "bigint")
    assert quotients == [value // 50 for value in values]


def test_format_fixed_never_uses_scientific_notation(apply):
    formatted = apply(numbers.format_fixed, [1e10, 1e-7, -2.5, None], "double")
    assert formatted == ["10000000000.000000", "0.000000", "-2.500000", None]


def test_nan_becomes_null(apply):
    assert apply(numbers.nan_to_null, [math.nan, None, 0.0], "double") == [
        None,
        None,
        0.0,
    ]
