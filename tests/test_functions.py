"""Test column expressions against exact arithmetic and the standard library."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, labels, money, parsing
from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.fingerprints import multiset_fingerprint
from tallyhouse.schema import FRACTION, LONG
from tests.datasets import BAD_DATES, parse_utc
from tests.support import create_df, rows_of


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, settings, request):
    """Apply an expression to each row of arguments, with Spark's ANSI mode on and then off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def run(expression, schema, rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        input_df = create_df(spark, schema, tuples)
        result_df = input_df.select(expression(*map(F.col, input_df.columns)))
        return [value for (value,) in rows_of(result_df)]

    return run


def rounded_quotient(numerator, denominator, places):
    if not denominator:
        return None
    scaled = Fraction(numerator) / Fraction(denominator) * 10**places
    magnitude = math.floor(abs(scaled) + Fraction(1, 2))
    return Decimal(f"{magnitude if scaled > 0 else -magnitude}e-{places}")


def random_amount(rng, digits):
    return Decimal(f"{rng.randrange(1 - 10**digits, 10**digits)}e-2")


@pytest.mark.parametrize("places", [1, 2])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(evaluate, places):
    rng = Random(places)
    pairs = [
        (random_amount(rng, a_digits), random_amount(rng, b_digits))
        for a_digits, b_digits in [(2, 2), (28, 9)] * 1000
    ]
    pairs.append((Decimal("49999999.99"), Decimal("10000000000.00")))
    results = evaluate(
        lambda a, b: money.ratio(a, b, places),
        "a DECIMAL(38,2), b DECIMAL(38,2)",
        pairs,
    )
    assert results == [rounded_quotient(*pair, places) for pair in pairs]


def test_revenue_per_unit_is_exact_for_small_and_large_amounts(evaluate):
    rng = Random(0)
    quantities = (0, 1, -1, 3, -7, 128, 2_000_000, 10**12)
    lines = [
        (random_amount(rng, digits), rng.choice(quantities))
        for digits in [3, 12, 18] * 700
    ]
    results = evaluate(
        money.revenue_per_unit, "revenue DECIMAL(18,2), quantity BIGINT", lines
    )
    assert results == [rounded_quotient(*line, 8) for line in lines]


def test_line_revenue_is_rounded_to_cents(evaluate):
    lines = [(Decimal("0.05"), quantity, Decimal("0.1")) for quantity in (1, -1, 0)]
    results = evaluate(
        money.line_revenue, "p DECIMAL(18,2), q BIGINT, d DECIMAL(5,4)", lines
    )
    assert results == [Decimal("0.05"), Decimal("-0.05"), 0]


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    valid = ["0001-01-01", "1582-10-10", "2000-02-29", "9999-12-31"]
    invalid = [*BAD_DATES, "1900-02-29", "10000-01-01", None]
    assert evaluate(dates.parse_date, "text STRING", valid) == [
        *map(date.fromisoformat, valid)
    ]
    assert set(evaluate(dates.parse_date, "text STRING", invalid)) == {None}
    assert evaluate(dates.month_label, "day DATE", [date(7, 3, 1)]) == ["0007-03"]


def test_timestamps_truncate_to_utc_day_and_hour(evaluate):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("2026-04-04 16:45"),
        parse_utc("2026-04-05 00:00"),
    ]
    assert evaluate(dates.utc_day, "at TIMESTAMP", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(dates.utc_hour, "at TIMESTAMP", timestamps) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_dollar_labels_round_half_to_even(evaluate):
    def format_amounts(expression, *amounts):
        return evaluate(expression, "amount DECIMAL(38,2)", map(Decimal, amounts))

    assert format_amounts(
        labels.dollars, "1234567.50", "2.50", "-1500.50", "-0.40"
    ) == [
        "$1,234,568",
        "$2",
        "$-1,500",
        "$0",
    ]
    assert format_amounts(
        labels.thousands_of_dollars, "2500", "2500.01", "1235500"
    ) == [
        "$2K",
        "$3K",
        "$1236K",
    ]


def test_truncate_text_counts_code_points(evaluate):
    names = ["😀" * 3, "😀" * 4]
    assert evaluate(
        lambda name: labels.truncate_text(name, 3), "name STRING", names
    ) == [
        "😀😀😀",
        "😀😀😀…",
    ]


@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        (
            LONG,
            {
                "-007": -7,
                "+7": None,
                "7.0": None,
                "7\n": None,
                "٧": None,
                str(2**63): None,
            },
        ),
        (
            FRACTION,
            {"-0.00005": Decimal("-0.0001"), "9.99995": None, ".5": None, "1e0": None},
        ),
    ],
)
def test_numbers_are_parsed_strictly(evaluate, data_type, readings):
    results = evaluate(
        lambda text: parsing.parse_number(text, data_type), "text STRING", readings
    )
    assert results == list(readings.values())


def test_json_parsing_requires_single_well_formed_object(evaluate):
    # The malformed inputs are synthetic.
    cases = {
        ' {"a": 1, "a": "last"} ': "last",
        '{"a": {"b": [1]}}': '{"b": [1]}',
        '{"a": "[1.50, \\"}"}': '[1.50, "}',
        '{"a": 1, "b": [1,]}': None,
        '{"a": 1, "b": [01]}': None,
        '{"a": 1, "b": {1: 2}}': None,
        '{"a": 1, "b": [{]}}': None,
        '{"a": 1, "b": ["\\x"]}': None,
        '{"a": 1}{"a": 2}': None,
        '{"a": 1},{"a": 2}': None,
        '{"a": 1}]': None,
        '[{"a": 1}]': None,
        "{'a': 1}": None,
        '{"a": NaN}': None,
    }

    def extract_member(text):
        return parsing.get_last_member(parsing.parse_json_object(text), "a")["value"]

    assert evaluate(extract_member, "text STRING", cases) == list(cases.values())


def test_sampling_without_replacement_is_uniform_over_permutations(spark):
    sample_cols = DeterministicRandom(1, "id").distinct_below("test", count=5, size=3)
    counts = Counter(
        rows_of(spark.range(60_000).select(*sample_cols).toDF("a", "b", "c"))
    )
    assert set(counts) == set(permutations(range(5), 3))
    assert all(abs(count - 1000) < 5 * math.sqrt(1000) for count in counts.values())


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = [
        [(1, 2), (3, 4)],
        [(3, 4), (1, 2)],
        [(1, 4), (3, 2)],
        [(1, 2), (3, 4), (5, 6), (5, 6)],
        [(1, None)],
        [(None, 1)],
    ]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    grouped = create_df(spark, "g INT, a INT, b INT", rows).groupBy("g")
    fingerprints = dict(
        rows_of(grouped.agg(multiset_fingerprint("a", "b").cast("string")))
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == len(groups) - 1
