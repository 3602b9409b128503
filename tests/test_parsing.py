"""Typing of landed text: known answers for the parsing rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions.parsing import (
    parse_date_text,
    parse_number_text,
    parse_quantity_text,
    status_group,
    to_cents,
    trim_ws,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quantity_truncates_toward_zero(spark):
    got = one_col(spark, ["2.7", "0.5", "abc", "3", "-1", "", " ", "1 pc", None, "2.0"], parse_quantity_text)
    assert got == [2, 0, None, 3, -1, None, None, None, None, 2]


def test_amount_is_dot_decimal(spark):
    got = one_col(spark, ["0", "-1", "NaN", "12,50", "12.5", "", None, "7.005"], lambda c: to_cents(parse_number_text(c)))
    assert got == [Decimal("0.00"), Decimal("-1.00"), None, None, Decimal("12.50"), None, None, Decimal("7.01")]


def test_dates(spark):
    values = [
        "2026-03-07",
        "2026/03/07",
        "2026-3-7",
        "2026-03-07T14:05:00",
        "2026-03-07 10:00",
        "2026-13-45",
        "2025-02-30",
        "2024-02-29",
        "yesterday",
        "31/12/2025",
        "20251301",
        "2026",
        None,
        "2026-03-07\n",
    ]
    got = one_col(spark, values, parse_date_text)
    d = dt.date(2026, 3, 7)
    assert got == [d, d, d, d, d, None, None, dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_trim_and_status_group(spark):
    assert one_col(spark, ["\t a b \r\n", None], trim_ws) == ["a b", None]
    got = one_col(spark, ["\u00a0Refunded\f", "ANNULÉE", "pending", None, "completed"], status_group)
    assert got == ["Commandes annulées", "Commandes annulées", "Commandes validées", "Commandes validées", "Commandes validées"]
