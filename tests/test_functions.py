"""Boundary-value tests for column expressions. The SQL and malformed JSON are synthetic."""

import random
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import create_map, lit

from tallyglass.functions import (
    draws,
    json_text,
    labels,
    numbers,
    sql_text,
    text,
    times,
)
from tests.building import make_df, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function maps each key of `cases` to its value.

    Each key is a single input value or a tuple of inputs.
    """

    def assert_cases(function, schema: str, cases: dict):
        df = make_df(
            spark, schema, (key if isinstance(key, tuple) else (key,) for key in cases)
        )
        results = [
            value for (value,) in values(df.select(function(*df.columns).alias("r")))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_rounded_ratio_rounds_once_half_away_from_zero(check):
    def compute_expected_ratio(numerator: int, denominator: int) -> Decimal:
        cents = Fraction(numerator * 100, denominator)
        return Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))).scaleb(-2)

    rng = random.Random(0)
    large_denominator = 200 * 10**16
    pairs = [
        (1, 200),
        (-1, 200),
        (1, -200),
        (large_denominator // 200 - 1, large_denominator),
        (2**63 - 1, 3),
    ]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**4)) for _ in range(300)]
    cases = {pair: compute_expected_ratio(*pair) for pair in pairs} | {
        (1, 0): None,
        (None, 1): None,
    }
    check(lambda a, b: numbers.rounded_ratio(a, b, 2), "a bigint, b bigint", cases)


def test_integer_division_truncates_toward_zero(check):
    check(
        numbers.truncated_ratio,
        "a bigint, b bigint",
        {(3, 2): 1, (-3, 2): -1, (1, 0): None},
    )


def test_parse_money_accepts_only_plain_decimals_in_range(check):
    valid = {" 12.345 ": "12.35", "-0.005": "-0.01", "9999999999.994": "9999999999.99"}
    invalid = [
        "9999999999.995",
        "",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1,5",
        "\t5",
        "5\n",
        "٥",
        None,
    ]
    cases = {raw: Decimal(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    check(numbers.parse_money, "amount string", cases)


def test_format_bytes_switches_unit_at_10240(check):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        -10752: "-11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        2**63 - 1: "8192 PB",
        -(2**63): "-8192 PB",
        None: None,
    }
    check(text.format_bytes, "size bigint", cases)


def test_utf16_slice_uses_byte_offsets(check):
    cases = {
        ("a🙂bc", 6, 6): "b",
        ("a🙂bc", 2, 4): "🙂",
        ("🙂🙂b", 4, -1): "🙂b",
        ("abc", 2, 900): "bc",
        ("abc", 900, -1): "",
        ("abc", 4, 2): None,
        ("abc", -1, -1): None,
        ("abc", 0, -2): None,
        ("abc", None, -1): None,
    }
    check(text.utf16_slice, "text string, first int, last int", cases)


def test_zero_pad_never_truncates(check):
    check(
        lambda number: text.zero_pad(number, 3),
        "number bigint",
        {7: "007", 12345: "12345"},
    )


def test_date_and_time_fields_use_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 58, 999999, timezone.utc)
    after_midnight = datetime(2024, 1, 31, 0, 5, 9, tzinfo=timezone.utc)
    check(times.clock_text, "at timestamp", {before_epoch: "23:59:58", None: None})
    check(times.utc_hour, "at timestamp", {before_epoch: 23, after_midnight: 0})
    date_cases = {before_epoch: date(1969, 12, 31), after_midnight: date(2024, 1, 31)}
    check(times.utc_date, "at timestamp", date_cases)


def test_is_json_accepts_only_a_single_strict_json_value(check):
    valid = [
        "null",
        " 1 ",
        '"a"',
        '{"a": 1, "a": 2}',
        "[" * 1500 + "]" * 1500,
        '"it\'s"',
    ]
    invalid = [
        "",
        "1 2",
        "1,2",
        "1]",
        "1}",
        '1,"a":2',
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        '"a\tb"',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(json_text.is_json, "text string", cases)


def test_masking_replaces_only_literals(check):
    cases = {
        " /*a='1'*/ SELECT  t1.c2, $1, @p2, 3.14\n": "SELECT t1.c2, $1, @p2, ?",
        "x = 'it''s /* 5 */' AND y = 'open 7": "x = ? AND y = 'open ?",
        "/* never closed 1": "/* never closed ?",
        "'" + "a''" * 50_000 + "' " + " " * 50_000 + "9": "? ?",
    }
    check(sql_text.masked_statement, "sql string", cases)


def test_get_tag_value_returns_last_exact_name_match(check):
    cases = {
        "/*ddps='a',\n ddps='b,c'*/": "b,c",
        "/*x='1,ddps=',y='2'*/": None,
        "/*xddps='a',DDPS='b'*/": None,
        "SELECT /*ddps='a'*/": None,
        "/*ddps=''*/ /*ddps='b'*/": "",
    }
    check(
        lambda sql: sql_text.get_tag_value(sql_text.parse_comment_tags(sql), "ddps"),
        "sql string",
        cases,
    )


def test_render_legend_substitutes_label_values_literally(check):
    def render(template):
        label_map = create_map(lit("a"), lit("{b}"), lit("b"), lit("2"))
        return labels.render_legend(template, labels.sorted_label_entries(label_map))

    check(
        render,
        "template string",
        {"[{a}] {b}": "[{b}] 2", "{absent}": "", "plain": "plain"},
    )


def test_seeded_randint_is_uniform_independent_and_deterministic(spark):
    def generate_pairs(num_partitions: int, seed: int) -> list[tuple]:
        columns = (
            draws.seeded_randint("id", 1, 4, name=name, seed=seed).alias(name)
            for name in "ab"
        )
        return values(spark.range(0, 16_000, 1, num_partitions).select(*columns))

    pair_counts = Counter(generate_pairs(1, seed=0))
    assert pair_counts.keys() == {(a, b) for a in range(1, 5) for b in range(1, 5)}
    assert all(880 < count < 1120 for count in pair_counts.values())
    assert (
        generate_pairs(1, seed=0)
        == generate_pairs(7, seed=0)
        != generate_pairs(7, seed=1)
    )
