"""Test parsing, monetary, UTC date and seeded random functions against plain Python expectations."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import parse_utc, collect_rows, table
from tillwise.functions import utc
from tillwise.functions.draws import seeded_random_int, uniform
from tillwise.functions.money import cents, discounted_cents, cents_to_euros, percent_of
from tillwise.functions.parsing import (
    split_csv_line,
    to_int32,
    to_int64,
    to_number,
    to_time,
    trim_padding,
    unquoted,
)


def round_to_cent(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            to_number,
            {
                "12.5": 12.5,
                "1250E-2": 12.5,
                "+3": 3.0,
                "-.5": -0.5,
                "5.": 5.0,
                "1e300": 1e300,
            },
            [
                "12,50",
                "NaN",
                "Infinity",
                "1e999",
                "-1e999",
                "1d",
                "0x1p3",
                ".",
                "1e",
                " 1",
                "1\x85",
                "1_0",
            ],
        ),
        (
            to_int32,
            {
                "7": 7,
                "+7": 7,
                "007": 7,
                "-2147483648": -(2**31),
                "2147483647": 2**31 - 1,
            },
            ["2.0", "2147483648", "1e2", "٣", " 1", "1\x7f", "-"],
        ),
        (
            to_int64,
            {"9223372036854775807": 2**63 - 1, "-01": -1},
            ["9223372036854775808", "guest"],
        ),
        (
            to_time,
            {
                "2024-02-29 23:59:59": parse_utc("2024-02-29 23:59:59"),
                "0001-01-01 00:00:00": parse_utc("0001-01-01"),
            },
            [
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01 00:00:60",
                "0000-01-01 00:00:00",
                "2025-01-01",
            ],
        ),
    ],
)
def test_parsers(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    df = table(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", parse("text")))) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("\x00\t \x1f!a\x7f\xa0é星🌿"), max_size=5), min_size=20
    )
)
def test_trim_padding_strips_only_spaces_and_c0_control_characters(spark, texts):
    padding = "".join(map(chr, range(33)))
    result = table(spark, "text string", [(text,) for text in texts]).select(
        trim_padding("text")
    )
    assert collect_rows(result) == [(text.strip(padding),) for text in texts]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text(st.sampled_from(' ,"a\\'), max_size=4), min_size=2, max_size=4
        ),
        min_size=10,
    )
)
def test_csv_parsing_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    df = table(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert collect_rows(df.select(F.transform(split_csv_line("line"), unquoted))) == [
        (tuple(fields),) for fields in records
    ]


def test_money_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(-(10**8), 10**9)) / 100 for _ in range(20_000)]
    df = table(spark, "amount double", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        assert (
            df.repartition(num_partitions).agg(F.sum(cents("amount"))).first()[0]
            == sum(amounts) * 100
        )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([2.675], 2.68),
        ([-2.675], -2.68),
        ([0.001, 0.001, 0.003], 0.01),
        ([0.004], 0.0),
        ([1e30, 1e30], 2e30),
    ],
)
def test_totals_are_rounded_once_half_away_from_zero(spark, amounts, total):
    df = table(spark, "amount double", [(amount,) for amount in amounts])
    assert df.agg(cents_to_euros(F.sum(cents("amount")))).first()[0] == pytest.approx(
        total, rel=1e-15
    )


def test_discounted_amounts_match_decimal_arithmetic(spark):
    rng = random.Random(2)
    discounts = [0.0, 5.0, 10.0, 12.5, 50.0, 7.9, -5.0, 100.0, 250.0, 100 / 6, 100 / 3]
    sales = [
        (rng.randint(0, 3000) / 100, rng.randint(-5, 20), rng.choice(discounts))
        for _ in range(20_000)
    ]
    sales += [(2.675, 1, 0.0), (0.03, 1, 100 / 6), (0.01, 2**31 - 1, 50.0)]
    df = table(spark, "price double, quantity int, discount double", sales)
    with localcontext(prec=60):
        expected = [
            (round_to_cent(Decimal(repr(p)) * q * (100 - Decimal(repr(d))) / 100),)
            for p, q, d in sales
        ]
    assert (
        collect_rows(df.select(discounted_cents(*map(F.col, df.columns)) / 100))
        == expected
    )


def test_percentages_round_half_away_from_zero(spark):
    df = table(
        spark,
        "part bigint, whole bigint",
        [(1, 2000), (-1, 2000), (23, 2000), (1, 3), (1, 0), (None, 4)],
    )
    result = df.select(percent_of(F.col("part"), F.col("whole")))
    assert collect_rows(result) == [(0.1,), (-0.1,), (1.2,), (33.3,), (None,), (None,)]


def test_date_functions_use_utc(spark):
    df = table(
        spark,
        "t timestamp",
        [
            (parse_utc("2025-01-31 23:59:59.999999"),),
            (parse_utc("1969-12-31 23:59:30"),),
            (None,),
        ],
    )
    result = df.select(
        utc.day("t"), utc.format_month(utc.month_start("t")), utc.minute_start("t")
    )
    assert collect_rows(result) == [
        (date(2025, 1, 31), "2025-01", parse_utc("2025-01-31 23:59")),
        (date(1969, 12, 31), "1969-12", parse_utc("1969-12-31 23:59")),
        (None, None, None),
    ]


def test_random_values_are_uniform_and_uncorrelated_across_salts_and_seeds(spark):
    df = spark.range(50_000).select(
        uniform("id", 1, "a").alias("one"),
        uniform("id", 1, "b").alias("other_purpose"),
        uniform("id", 2, "a").alias("other_seed"),
        seeded_random_int(5, "id", 1, "c").alias("die"),
    )
    assert abs(df.corr("one", "other_purpose")) < 0.02
    assert abs(df.corr("one", "other_seed")) < 0.02
    assert dict(collect_rows(df.groupBy("die").count())) == pytest.approx(
        dict.fromkeys(range(5), 10_000), rel=0.04
    )
