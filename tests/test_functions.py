"""Tests for the shared column expressions. All names and contact details are fictional."""

import csv
import io
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import hours_after_snapshot, rows
from tillworks.functions import money
from tillworks.functions.csv_fields import split_fields
from tillworks.functions.dates import period_start, utc_date
from tillworks.functions.match_keys import (
    email_key,
    label_key,
    person_name_key,
    phone_key,
    short_name_key,
)
from tillworks.functions.numbers import read_whole_number


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return [value for (value,) in rows(df, column_fn(col("value")))]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_totals_match_decimal_arithmetic(spark, partitions):
    rng = Random(1)
    lines = [
        (
            rng.randrange(300),
            rng.randrange(1, 50),
            Decimal(rng.randrange(10**6)) / 10 ** rng.randrange(6),
        )
        for _ in range(3000)
    ]
    lines += [
        (-1, 1, Decimal("1.005")),
        (-2, 3, Decimal("0.335")),
        (-3, 2**31 - 1, Decimal("9999.99")),
    ]
    exact_totals = Counter()
    for group, quantity, price in lines:
        exact_totals[group] += quantity * price

    df = spark.createDataFrame(
        [(*line[:2], float(line[2])) for line in lines],
        ["group", "quantity", "unit_price"],
    )
    totals_df = (
        df.repartition(partitions)
        .groupBy("group")
        .agg(money.sum_and_round(money.line_amount()))
    )
    assert dict(rows(totals_df)) == {
        group: float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group, total in exact_totals.items()
    }


def test_prices_are_not_rounded_before_summing(spark):
    expected = {
        (3_000_000, 0.333333333333): 1_000_000.00,
        (1, 1.004999999): 1.00,
        (2_000_000_000, 4e-9): 8.00,
        (1, 1e307): 1e307,
        (1, 1.005): 1.01,
        (1_000_000, 0.000000005): 0.01,
        (1_000_000, 7.000000015): 7_000_000.02,
        (2_000_000_000, 2.5e-12): 0.01,
        (1, 1e-300): 0.0,
    }
    df = spark.createDataFrame(list(expected), "quantity int, unit_price double")
    totals_df = df.groupBy("quantity", "unit_price").agg(
        money.sum_and_round(money.line_amount())
    )
    assert {
        (quantity, price): total for quantity, price, total in rows(totals_df)
    } == expected


def test_parses_integers_in_any_decimal_notation(spark):
    valid_cases = {
        " 3\t": 3,
        "2.0": 2,
        "+2.": 2,
        "-0.0": 0,
        "2e1": 20,
        "250e-1": 25,
        ".5E1": 5,
        "0e999": 0,
    }
    valid_cases |= {"2147483647.00": 2**31 - 1, "-2147483648": -(2**31)}
    invalid_inputs = [
        "two",
        "2.5",
        "25e-1",
        "2147483648",
        "1e999",
        "1e-999",
        "NaN",
        "2d",
        " ",
        ".",
    ]
    cases = valid_cases | dict.fromkeys(
        [*invalid_inputs, "2.00000000000000000001", None]
    )
    assert evaluate(spark, read_whole_number, cases) == list(cases.values())


def test_sum_does_not_overflow_on_extreme_price(spark):
    df = spark.sql("SELECT 2 AS quantity, explode(array(1e30, 0.5D)) AS unit_price")
    assert rows(df.agg(money.sum_and_round(money.line_amount()))) == [
        (pytest.approx(2e30),)
    ]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(2)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, split_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_handles_very_long_quoted_field(spark):
    assert evaluate(spark, split_fields, ['"' + 'a,""' * 50_000 + '",b']) == [
        ['a,"' * 50_000, "b"]
    ]


def test_timestamps_truncate_in_utc_regardless_of_time_zone(cluster):
    timestamps = [
        hours_after_snapshot(0),
        hours_after_snapshot(-0.01),
        hours_after_snapshot(-600_000.5),
    ]
    assert evaluate(cluster, utc_date, timestamps) == [
        date(2026, 1, 1),
        date(2025, 12, 31),
        timestamps[2].date(),
    ]
    hours = evaluate(
        cluster, lambda ts: period_start(ts, timedelta(hours=1)), timestamps
    )
    assert hours == [
        hours_after_snapshot(0),
        hours_after_snapshot(-1),
        hours_after_snapshot(-600_001),
    ]


@pytest.mark.parametrize(
    ("key", "cases"),
    [
        (
            phone_key,
            {
                "+1 (555) 010-0001": "5550100001",
                "555-0100": None,
                "1-000-000-0000": None,
            },
        ),
        (email_key, {"a@shop.example": "a@shop.example", "none": None}),
        (
            label_key,
            {"U.K.": "uk", "Groceries": "grocery", "São Paulo - Sé": "saopaulose"},
        ),
        (
            person_name_key,
            {
                'Zoë "Zo" Lee-Park, Jr.': "zoezoleeparkjr",
                "Иван Петров": "иванпетров",
                "???": None,
            },
        ),
        (
            short_name_key,
            {
                'Zoë "Zo" Lee-Park, Jr. - ring twice': "zoelee",
                "Иван Петров": "иванпетров",
            },
        ),
    ],
)
def test_match_keys(spark, key, cases):
    assert evaluate(spark, key, [*cases, None]) == [*cases.values(), None]
