import random
from datetime import datetime
from fractions import Fraction
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, transform

from adyield.functions import csv_fields, numbers, text, times
from tests.support import make_df


def evaluate_expression(spark, build_expr, values, data_type):
    df = make_df(spark, ({"x": value} for value in values), f"x {data_type}")
    return [row[0] for row in df.select(build_expr(col("x"))).collect()]


def test_round_cents_matches_numpy_half_even_rounding(spark):
    values = np.arange(-20_000, 20_001) / 1000
    rounded = evaluate_expression(spark, numbers.round_cents, values.tolist(), "double")
    assert rounded == values.round(2).tolist()
    assert "-0.0" not in map(str, rounded)


def test_only_zero_divisors_are_replaced(spark):
    assert evaluate_expression(
        spark, numbers.or_one, [0, 0.38, -2, None], "double"
    ) == [1, 0.38, -2, None]


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = [nan, inf, -inf, None, -1.5]
    assert evaluate_expression(spark, numbers.finite, values, "double") == [
        None
    ] * 4 + [-1.5]


def test_integer_division_rounds_half_to_even_beyond_double_precision(spark):
    rng = random.Random(0)
    pairs = [
        [dividend, divisor]
        for dividend in range(-13, 14)
        for divisor in (-4, -2, 1, 2, 3, 4)
    ]
    pairs += [[2**62 + offset, 2] for offset in range(8)]
    pairs += [
        [rng.randrange(-(2**63), 2**63), rng.randrange(1, 10**13)] for _ in range(500)
    ]

    def divide(pair):
        return numbers.divide_half_even(pair[0], pair[1])

    assert evaluate_expression(spark, divide, pairs, "array<long>") == [
        round(Fraction(*p)) for p in pairs
    ]
    assert evaluate_expression(spark, divide, [[1, 0], [None, 2]], "array<long>") == [
        None,
        None,
    ]


def test_money_totals_do_not_depend_on_partitioning(spark):
    amounts_df = spark.range(30_000).select(((col("id") % 997) / 100).alias("amount"))
    agg_exprs = [numbers.total_money("amount"), numbers.rounded_mean("amount")]
    results = {
        tuple(amounts_df.repartition(num_partitions).agg(*agg_exprs).first())
        for num_partitions in (1, 3, 16)
    }
    total_cents = sum(i % 997 for i in range(30_000))
    assert results == {(total_cents / 100, round(Fraction(total_cents, 30_000)) / 100)}


def test_all_null_input_has_zero_sum_and_null_mean(spark):
    null_df = make_df(spark, [{"x": None}], "x double")
    agg_exprs = (
        numbers.total_money("x"),
        numbers.rounded_mean("x"),
        numbers.exact_mean("x"),
    )
    assert tuple(null_df.agg(*agg_exprs).first()) == (0, None, None)


def test_title_case_capitalizes_after_every_non_letter(spark):
    rng = random.Random(0)
    texts = [
        "USA",
        "guinea-bissau",
        "cote d'ivoire",
        "zone 7b",
        "LinkedIn",
        "İstanbul",
        "ΟΔΟΣ",
        "",
    ]
    texts += [
        "".join(rng.choices("aAzZéÉßвВ 7'-\n.", k=rng.randrange(12)))
        for _ in range(2000)
    ]
    actual = evaluate_expression(spark, text.title_case, [*texts, None], "string")
    assert actual == [*map(str.title, texts), None]


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (text.dollars, ["$1,234,567.50", "$-1,234.50", "$0.00", None]),
        (
            lambda x: text.dollars(x, grouped=False),
            ["$1234567.50", "$-1234.50", "$0.00", None],
        ),
        (text.percent, ["1234567.50%", "-1234.50%", "0.00%", None]),
    ],
)
def test_formats_currency_and_percentages(spark, build, expected):
    assert (
        evaluate_expression(spark, build, [1234567.5, -1234.5, 0.0, None], "double")
        == expected
    )


def test_time_slots_ignore_session_timezone_dst_transition(spark):
    timestamps = [
        datetime(2025, 3, 9, hour, minute) for hour in (1, 2, 3) for minute in (0, 59)
    ]
    slots = evaluate_expression(
        spark, lambda x: times.time_slot(x, 60), timestamps, "timestamp_ntz"
    )
    assert [slot - slots[0] for slot in slots] == [0, 0, 1, 1, 2, 2]


def test_weekday_rank_requires_exact_name_match(spark):
    names = ["Monday", "Sunday", "monday", None]
    assert evaluate_expression(spark, times.weekday_rank, names, "string") == [
        1,
        7,
        8,
        8,
    ]


def test_splits_csv_lines(spark):
    # Synthetic lines; the last four are intentionally malformed.
    cases = {
        "a, b ,": ["a", " b ", None],
        '"a,b","c""d",""': ["a,b", 'c"d', None],
        'a"b,"NA",N/A, NA': ['a"b', None, None, " NA"],
        f'"{"x" * 50_000}","{chr(34) * 40_000}"': ["x" * 50_000, '"' * 20_000],
        'a,"open': None,
        '"a"b,c': None,
        '"a""': None,
        '"a" ,b': None,
    }

    def parse_fields(line):
        return transform(csv_fields.split_line(line), csv_fields.null_if_missing)

    assert evaluate_expression(spark, parse_fields, cases, "string") == list(
        cases.values()
    )


def test_parses_counts(spark):
    valid = {
        "26": 26,
        " +7 ": 7,
        "-3.0": -3,
        "007": 7,
        "9223372036854775807.0": 2**63 - 1,
    }
    # Synthetic, nearly valid inputs that must not parse as counts.
    invalid = [
        "26.00",
        "26.",
        "1e3",
        "9223372036854775808",
        " ",
        "1 2",
        "\t1",
        "1\n",
        "٣",
    ]
    parsed = evaluate_expression(
        spark, csv_fields.parse_count, [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parses_decimals(spark):
    valid = {"1": 1, "0.": 0, " .5": 0.5, "-1e-3": -0.001}
    # Synthetic, nearly valid inputs that must not parse as decimals.
    invalid = [".", "1e999", "inf", "Infinity", "1d", "0x1p3", "1,5"]
    parsed = evaluate_expression(
        spark, csv_fields.parse_decimal, [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]
