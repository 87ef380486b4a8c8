from __future__ import annotations

import csv
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crashmart.functions import labels, numbers, text
from crashmart.operators.frames import literal_frame


def evaluate(spark, function, arg_types: str, rows: list) -> list:
    """Apply a column function to each row of arguments and return the results."""
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(arg_types.split())
    )
    df = literal_frame(
        spark, [row if isinstance(row, tuple) else [row] for row in rows], schema
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (
            labels.age_group,
            "int",
            {
                -1: None,
                0: "0-17",
                16: "0-17",
                17: "18-25",
                25: "26-40",
                65: "65+",
                200: None,
            },
        ),
        (
            labels.speed_category,
            "int",
            {30: "Very Low", 31: "Low", 50: "Low", 70: "Medium", 101: "Very High"},
        ),
        (labels.quarter, "int", {-3: -1, 0: 0, 1: 1, 3: 1, 4: 2, 12: 4, 13: 5}),
        (labels.month_name, "int", {0: None, 1: "Jan", 12: "Dec", 13: None, -1: None}),
        (
            labels.day_type,
            "string",
            {"Friday": "Weekday", "Sunday": "Weekend", "Fri": None, "monday": None},
        ),
        (labels.state_name, "string", {"Vic": "Victoria", "VIC": None}),
        (labels.state_code, "string", {"Northern Territory": "NT", "NT": None}),
        (
            text.standard_name,
            "string",
            {
                "CRASH ID #": "crash_id",
                " Bus \nType": "bus_type",
                "_Âge (EN)": "âge_en",
            },
        ),
        (text.strip_label, "string", {'\t"A" b \n': "A b", '" a "': " a "}),
    ],
)
def test_label_functions_handle_boundary_values(spark, function, data_type, cases):
    assert evaluate(spark, function, data_type, [*cases, None]) == [
        *cases.values(),
        None,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('ab ,"\\é', min_size=1, max_size=12), min_size=50, max_size=50))
def test_csv_fields_matches_stdlib_reader(spark, lines):
    assert evaluate(spark, text.csv_fields, "string", lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_fields_parses_very_long_quoted_field(spark):
    field = 'a,"' * 100_000
    line = '1,"' + field.replace('"', '""') + '",'
    assert evaluate(spark, text.csv_fields, "string", [line]) == [["1", field, ""]]


def test_rate_per_rounds_ties_away_from_zero(spark):
    cases = {
        (26, 249_334): "10.43",
        (1, 800_000): "0.13",
        (-1, 800_000): "-0.13",
        (10**12, 8 * 10**17 + 1): "0.12",
        (10**15, 1): "100000000000000000000.00",
    }
    rates = evaluate(
        spark,
        lambda n, d: numbers.rate_per(n, d, 100_000),
        "bigint bigint",
        [*cases, (1, 0), (1, None)],
    )
    assert rates == [*map(Decimal, cases.values()), None, None]


def test_only_exact_ties_round_to_even(spark):
    pairs = [(1, 16), (3, 16), (49, 80), (2, 3), (625 * 10**14 + 1, 10**18), (7, 1)]
    rounded = evaluate(
        spark, lambda n, d: numbers.round_half_even(n, d, 3), "bigint bigint", pairs
    )
    assert rounded == [float(round(Fraction(*pair), 3)) for pair in pairs]


def test_fraction_sort_key_preserves_order_beyond_double_precision(spark):
    rng = random.Random(1)
    triples = [tuple(10**12 - rng.randrange(4) for _ in range(3)) for _ in range(60)]
    triples += [(1, 2, 3), (2, 4, 3), (1, 1, 1)]
    keys = evaluate(
        spark,
        lambda n, a, c: numbers.fraction_sort_key(n, numbers.multiply_counts(a, c)),
        "bigint " * 3,
        triples,
    )
    ordered = sorted(zip((Fraction(n, a * c) for n, a, c in triples), keys))
    for (low, low_key), (high, high_key) in zip(ordered, ordered[1:]):
        assert low_key < high_key if low < high else low_key == high_key


def test_fraction_at_least_uses_exact_decimal_threshold(spark):
    assert evaluate(
        spark,
        lambda n, d: numbers.fraction_at_least(n, d, 0.07),
        "int int",
        [(7, 100), (6, 100)],
    ) == [True, False]
