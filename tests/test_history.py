"""Customer snapshots over many run dates, from versions of orders that come, change and end."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderlake.operators import versions
from orderlake.operators.customers import customer_profile, profile_snapshots

from .compare import diff_rows

DAYS = [f"2026-{month:02}-28" for month in range(1, 13)]
ORDERS = """order_id string, seller_id string, customer_id string, product_id string, order_date date, quantity int,
total_amount decimal(18,2), status string, known_from string, known_until string"""


def order(n, seller, customer, product, day, amount, known_from, known_until=None):
    return (f"o{n}", seller, customer, product, dt.date.fromisoformat(day), n, amount, "completed", known_from, known_until)


def test_an_order_that_stays_is_counted_once_for_all_run_dates(spark):
    rows = spark.range(50).select("id", F.lit("2026-01-05").alias("known_from"), F.lit(None).cast("string").alias("known_until"))
    assert versions.run_date_changes(rows, DAYS).count() == 50


def test_snapshots_follow_orders_that_change_and_sellers_that_move(spark):
    """The rows are made up. Every snapshot equals the profile of the rows known then."""
    orders = spark.createDataFrame(
        [
            # The latest order moves to an earlier date, then to another customer.
            order(1, "s1", "a", "p1", "2026-03-01", D("10.00"), "2026-03-02", "2026-05-01"),
            order(1, "s1", "a", "p1", "2026-01-15", D("12.50"), "2026-05-01", "2026-08-01"),
            order(1, "s1", "b", "p1", "2026-01-15", D("12.50"), "2026-08-01"),
            order(2, "s2", "a", "p1", "2026-02-01", D("7.00"), "2026-02-03"),
            order(3, "s2", "a", "p2", "2026-02-02", D("1.00"), "2026-02-03", "2026-06-10"),
            order(3, "s3", "a", "p3", "2026-02-02", D("1.00"), "2026-06-10"),
            order(4, "s3", "a", "p3", "2026-09-02", D("3.00"), "2026-09-03"),
            # No run date sees this version.
            order(5, "s1", "b", "p9", "2026-04-01", D("99.00"), "2026-04-02", "2026-04-03"),
            order(5, "s4", "b", "p4", "2026-04-01", D("9.00"), "2026-04-03"),
        ],
        ORDERS,
    )
    sellers = spark.createDataFrame(
        [("s1", "DE", "2026-01-01", None), ("s2", "FR", "2026-01-01", "2026-04-01"), ("s2", "FR", "2026-04-01", "2026-07-01"),
         ("s2", None, "2026-07-01", "2026-10-01"), ("s2", "DE", "2026-10-01", None), ("s3", "ES", "2026-01-01", None),
         ("s4", None, "2026-01-01", "2026-11-01"), ("s4", "IT", "2026-11-01", None)],
        "seller_id string, country string, known_from string, known_until string",
    )
    customers = spark.createDataFrame(
        [("a", "a@x", "Bonn", dt.date(2026, 1, 1), "2026-01-02", "2026-06-01"), ("a", "a@y", "Bonn", None, "2026-06-01", None),
         ("b", "b@x", "Lyon", dt.date(2026, 2, 1), "2026-02-02", None), ("c", None, None, None, "2026-05-01", None)],
        "customer_id string, email string, city string, signup_date date, known_from string, known_until string",
    )
    days = [DAYS[i] for i in (2, 4, 6, 7, 11)]
    snapshots = profile_snapshots(customers, orders, sellers, days).collect()
    for day in days:
        known = [versions.at_run_dates(rows, [day]).drop("run_date") for rows in (customers, orders, sellers)]
        expected = customer_profile(*known).collect()
        assert not diff_rows([r[1:] for r in snapshots if r.run_date == day], [tuple(r) for r in expected]), day
