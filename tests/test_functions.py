import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from clipwise.functions.dates import parse_day
from clipwise.functions.numbers import (
    finite_or_zero,
    round_to_hundredths,
    sigmoid,
    softplus,
    threshold_label,
)
from clipwise.functions.offers import discount_kind, price_multiplier
from clipwise.schemas import DOUBLE, TEXT, layout
from clipwise.session import create_local_dataframe
from clipwise.splits import TRAINING, VALIDATION, Split


def apply_column_function(spark, function, values, data_type=TEXT):
    df = create_local_dataframe(spark, zip(values), layout(value=data_type))
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


def exactly_rounded(value):
    return float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("text", "kind", "multiplier"),
    [
        ("30:5", "threshold", 0.83),
        ("40:15", "threshold", 0.63),
        ("200:5", "threshold", 0.97),
        ("5:20", "threshold", -3.0),
        ("8:9", "threshold", -0.13),
        (" 29.9:4.5 ", "threshold", 0.85),
        ("0.875", "rate", 0.875),
        ("12 ", "rate", 12.0),
        ("0:5", "unreadable", 0.91),
        ("30:5\n", "unreadable", 0.91),
        ("", "unreadable", 0.91),
        (None, None, 0.91),
    ],
)
def test_parses_discount_strings(spark, text, kind, multiplier):
    assert apply_column_function(spark, discount_kind, [text]) == [kind]
    assert apply_column_function(spark, price_multiplier, [text]) == [multiplier]


def test_threshold_discounts_round_exact_binary_value(spark):
    offers = [
        (threshold, discount)
        for threshold in range(1, 401)
        for discount in range(2 * threshold)
    ]
    actual = apply_column_function(
        spark,
        price_multiplier,
        [f"{threshold}:{discount}" for threshold, discount in offers],
    )
    assert actual == [
        exactly_rounded(1 - discount / threshold) for threshold, discount in offers
    ]


def test_rounding_at_and_around_midpoints(spark):
    midpoints = [
        (k + 0.5) / 100
        for base in (0, 10**6, 10**12)
        for k in range(base - 300, base + 300)
    ]
    values = [
        math.nextafter(m, m + direction) for m in midpoints for direction in (-1, 0, 1)
    ]
    assert apply_column_function(spark, round_to_hundredths, values, DOUBLE) == list(
        map(exactly_rounded, values)
    )


def test_parse_day_returns_null_for_invalid_dates(spark):
    date_strings = [
        "20160229",
        "20150229",
        "2016034",
        "2016-03-04",
        "00000101",
        "null",
        None,
    ]
    assert (
        apply_column_function(spark, parse_day, date_strings)
        == [date(2016, 2, 29)] + [None] * 6
    )


def test_numeric_functions_handle_missing_and_boundary_values(spark):
    edge_cases = [None, math.nan, math.inf, -math.inf, -2.5]
    assert apply_column_function(spark, finite_or_zero, edge_cases, DOUBLE) == [
        0,
        0,
        0,
        0,
        -2.5,
    ]
    assert apply_column_function(spark, sigmoid, [-1e9, 0.0, 1e9], DOUBLE) == [
        0,
        0.5,
        1,
    ]
    assert apply_column_function(spark, softplus, [-1e9, 0.0, 1e9], DOUBLE) == [
        0,
        math.log(2),
        1e9,
    ]
    assert apply_column_function(
        spark, threshold_label, [0.5, math.nextafter(0.5, 1)], DOUBLE
    ) == [0, 1]


def test_split_shifts_all_boundaries_and_rejects_out_of_order_dates():
    assert TRAINING.shifted(1) == Split(
        None, date(2016, 4, 2), date(2016, 4, 16), date(2016, 5, 16)
    )
    assert VALIDATION.shifted(-31).start == date(2016, 1, 1)
    with pytest.raises(ValueError, match="backwards"):
        Split(None, date(2016, 5, 1), date(2016, 4, 15), date(2016, 5, 15))
