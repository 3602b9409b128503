"""Small cases with answers worked out by hand from the rules.

All rows here (ids, e-mail addresses, amounts) are made up for the tests.
"""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import cleaning, customers, reports, sales, stats
from orderlake.operators.quantiles import exact_median, exact_quantiles

D = dt.date
ORDER_SCHEMA = "order_id string, seller_id string, customer_id string, product_id string, order_date date, quantity int, total_amount decimal(12,2), status string"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def record_rows(spark, rows):
    schema = "landing_seq long, drop_date string, landed_at timestamp_ntz, order_id string, seller_id string, customer_id string, product_id string, quantity string, unit_price string, total_amount string, status string, dt string"
    stamp = dt.datetime(2026, 1, 2, 1, 0)
    return spark.createDataFrame([(r[0], r[1], stamp, *r[2:]) for r in rows], schema)


def dims(spark):
    sellers = spark.createDataFrame([("S1", "One", "FR", None), ("S2", "Two", "DE", None)], "seller_id string, name string, country string, joined_date date")
    products = spark.createDataFrame([("P1", "Pen", "Office", Decimal("1.00"))], "product_id string, name string, category string, base_price decimal(12,2)")
    custs = spark.createDataFrame([("C1", "a@example.com", "Paris", D(2025, 1, 1))], "customer_id string, email string, city string, signup_date date")
    return sellers, products, custs


def test_invalid_first_copy_gives_way_and_unknown_seller_loses_the_order(spark):
    rows = [
        (1, "2026-01-01", "A", "S1", "C1", "P1", "0", "1", "5.00", "completed", "2026-01-01"),
        (2, "2026-01-01", "A", "S1", "C1", "P1", "2", "1", "5.00", "completed", "2026-01-01"),
        (3, "2026-01-01", "B", "S9", "C1", "P1", "1", "1", "5.00", "completed", "2026-01-01"),
        (4, "2026-01-01", "B", "S1", "C1", "P1", "1", "1", "6.00", "completed", "2026-01-01"),
    ]
    sellers, products, custs = dims(spark)
    # Within one drop the earliest landed valid copy wins; B's winner has an unknown seller.
    out = cleaning.clean_orders(record_rows(spark, rows), sellers, products, custs).collect()
    assert [(r.order_id, r.quantity) for r in out] == [("A", 2)]


def test_later_drop_wins_and_after_drop_records_are_excluded(spark):
    rows = [
        (1, "2026-01-01", "A", "S1", "C1", "P1", "1", "1", "5.00", "pending", "2026-01-01"),
        (2, "2026-01-03", "A", "S1", "C1", "P1", "1", "1", "5.00", "completed", "2026-01-01"),
        (3, "2026-01-03", "A", "S1", "C1", "P1", "1", "1", "9.00", "cancelled", "2026-01-01"),
        (4, "2026-01-04", "B", "S1", "C1", "P1", "1", "1", "5.00", "completed", "2026-01-06"),
    ]
    sellers, products, custs = dims(spark)
    out = cleaning.clean_orders(record_rows(spark, rows), sellers, products, custs).collect()
    assert [(r.order_id, r.status) for r in out] == [("A", "completed")]


def test_daily_revenue_counts_all_orders_but_completed_revenue(spark):
    df = orders(spark, [
        ("1", "S1", "C1", "P1", D(2026, 1, 1), 1, Decimal("100.00"), "completed"),
        ("2", "S1", "C1", "P1", D(2026, 1, 1), 1, Decimal("50.01"), "completed"),
        ("3", "S1", "C1", "P1", D(2026, 1, 1), 1, Decimal("30.00"), "cancelled"),
    ])
    r = sales.daily_revenue(df).collect()[0]
    assert (r.total_orders, r.total_revenue, r.average_order_value, r.total_commission) == (3, Decimal("150.01"), Decimal("75.01"), Decimal("15.00"))
    empty = sales.daily_revenue(df, "2026-02-01").collect()[0]
    assert (empty.total_orders, empty.total_revenue, empty.average_order_value, empty.total_commission) == (0, Decimal("0.00"), None, Decimal("0.00"))


def test_seller_rank_ties_and_modal_country_ties(spark):
    sellers, _, _ = dims(spark)
    df = orders(spark, [
        ("1", "S2", "C1", "P1", D(2026, 1, 1), 1, Decimal("10.00"), "completed"),
        ("2", "S1", "C1", "P1", D(2026, 1, 1), 1, Decimal("10.00"), "completed"),
        ("3", "S1", "C1", "P1", D(2026, 1, 2), 1, Decimal("10.00"), "completed"),
        ("4", "S2", "C1", "P1", D(2026, 1, 3), 1, Decimal("10.00"), "completed"),
    ])
    ranked = {(r.seller_id, r.order_date): r.rank for r in sales.seller_daily_rank(sales.seller_daily_sales(df), sellers).collect()}
    assert ranked[("S1", D(2026, 1, 1))] == 1 and ranked[("S2", D(2026, 1, 1))] == 2
    assert customers.customer_modal_country(df, sellers).collect()[0].country == "DE"


def drop_flags(spark, revenues):
    rows = [(f"o{i}", "S1", "C1", "P1", D(2026, 1, 1) + dt.timedelta(days=30 * i), 1, Decimal(v), "completed") for i, v in enumerate(revenues)]
    out = sales.revenue_drop_anomalies(sales.seller_daily_sales(orders(spark, rows))).orderBy("order_date").collect()
    return out


def test_revenue_drop_baseline_is_rows_not_days(spark):
    out = drop_flags(spark, ["100", "70", "59"])
    assert [r.expected_value for r in out] == [None, Decimal("100.00"), Decimal("85.00")]
    assert [r.is_anomaly for r in out] == [False, False, True]
    assert out[2].anomaly_type == "Revenue drop" and out[0].anomaly_type == "Normal"
    long = drop_flags(spark, ["800"] + ["100"] * 8)
    assert long[7].expected_value == Decimal("200.00") and long[8].expected_value == Decimal("100.00")


def test_median_and_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 10, 10, 40)], "x double")
    assert exact_median(df, "x") == 10.0
    q = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    assert exact_quantiles(q, "x", [0.25, 0.75]) == [1.75, 4.75]


def test_quantiles_of_many_tied_and_skewed_values(spark):
    rows = spark.range(150_000).select(
        F.when(F.col("id") % 4 == 0, 0.0).when(F.col("id") == 1, 1e15).when(F.col("id") % 1000 == 2, None)
        .otherwise(F.round(F.exp(F.randn(7) * 3), 9)).alias("x")
    ).checkpoint()
    ordered = sorted(r.x for r in rows.where("x IS NOT NULL").collect())
    assert len(set(ordered)) > 100_000
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    for p, got in zip(probs, exact_quantiles(rows, "x", probs), strict=True):
        at = (len(ordered) - 1) * p
        low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
        assert got == low + (at - math.floor(at)) * (high - low)
    assert exact_quantiles(rows.where("x < 0"), "x", [0.5]) == [None]


def test_iqr_outliers_and_top_countries(spark):
    prof = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 10])], "customer_id string, total_spend double")
    out = customers.iqr_outliers(prof, "total_spend", "total_spend_outlier").collect()
    assert [(r.customer_id, r.threshold_value) for r in out] == [("3", 9.25)]
    tc = spark.createDataFrame([("A", Decimal(9)), ("B", Decimal(5)), ("C", Decimal(5)), ("D", Decimal(1))], "country string, total_spend decimal(18,2)")
    assert sorted(r.country for r in customers.top_countries(tc, 2).collect()) == ["A", "B", "C"]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    cells = {(r.row_name, r.col_name): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "a")] == 1.0 and cells[("a", "b")] is None and cells[("b", "b")] is None


def test_simple_regression_known_values(spark):
    rows = [(str(i), "S1", "C1", "P1", D(2026, 1, 1), q, Decimal(y), "completed") for i, (q, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))]
    out = {r.variable: r for r in stats.simple_regression(orders(spark, rows), "2026-01-01").collect()}
    assert out["(Intercept)"].coefficient == pytest.approx(2.2)
    assert out["quantity"].coefficient == pytest.approx(0.6)
    assert out["quantity"].r_squared == pytest.approx(0.6)
    assert out["quantity"].p_value == pytest.approx(0.1240, abs=1e-4)


def test_welch_t_test_known_values(spark):
    rows = [(f"h{i}", "S1", "C1", "P1", D(2026, 1, 1), 5, Decimal(v), "completed") for i, v in enumerate([4, 6, 8])]
    rows += [(f"l{i}", "S1", "C1", "P1", D(2026, 1, 1), 1, Decimal(v), "completed") for i, v in enumerate([1, 2, 3])]
    rows += [("m", "S1", "C1", "P1", D(2026, 1, 1), 1, Decimal(2), "completed")]
    r = stats.welch_t_test(orders(spark, rows)).collect()[0]
    # Median quantity is 1, so the four quantity-1 orders are Low: amounts 1, 2, 3, 2.
    low = [1, 2, 3, 2]
    assert r.mean_low == pytest.approx(sum(low) / 4)
    rows = rows[:-1]
    r = stats.welch_t_test(orders(spark, rows + [("x", "S1", "C1", "P1", D(2026, 1, 1), 3, Decimal(7), "cancelled")])).collect()[0]
    assert r.t == pytest.approx(3.0984, abs=1e-4) and r.df == pytest.approx(2.9412, abs=1e-4)


def test_status_breakdown_and_shares(spark):
    tx = spark.createDataFrame(
        [("1", " Refunded "), ("2", "ANNULÉE"), ("3", "pending"), ("4", None)], "invoice string, status string"
    )
    out = {r.status_group: (r.orders, r.percentage) for r in reports.status_breakdown(tx).collect()}
    assert out == {"Commandes annulées": (2, 50.0), "Commandes validées": (2, 50.0)}


def test_filter_rejects_inverted_range(spark):
    tx = spark.createDataFrame([("1", D(2026, 1, 1))], "invoice string, invoice_date date")
    with pytest.raises(ValueError):
        reports.filter_transactions(tx, "2026-02-01", "2026-01-01")


def test_histogram_bins_constant_column_and_log_zeros(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0.0), (2.0, 5.0, 10.0), (4.0, 5.0, 100.0)], "a double, b double, c double")
    bins = {(r.column_name, r.bin): (r.lo, r.hi, r.n) for r in stats.histogram(df, ["a", "b"], bins=4).collect()}
    # a: min 1, max 4, width 1; bins centred on 1, 2, 3, 4 and closed on the right.
    assert [bins[("a", i)] for i in range(4)] == [(0.5, 1.5, 1), (1.5, 2.5, 1), (2.5, 3.5, 0), (3.5, 4.5, 1)]
    assert bins[("b", 0)] == (5.0, 5.0, 3) and ("b", 1) not in bins
    logs = {r.bin: r.n for r in stats.log_histogram(df, ["c"], bins=2).collect()}
    assert logs == {0: 1, 1: 1}


def test_histogram_edge_value_stays_in_the_bin_it_closes(spark):
    df = spark.createDataFrame([(0,), (17,), (34,)], "a int")
    filled = {r.bin for r in stats.histogram(df, ["a"], bins=30).collect() if r.n}
    assert filled == {0, 14, 29}


def test_reports_see_files_landed_by_others_and_keep_nothing_cached(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    from orderlake.plans.customers import kpi_monthly

    for name in ("seller_records", "product_records", "customer_records", "order_records"):
        (tmp_path / name).mkdir()
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        half = table.num_rows // 2 if name == "order_records" else table.num_rows
        pq.write_table(table.slice(0, half), tmp_path / name / "first.parquet")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    before = kpi_monthly(spark, str(tmp_path)).count()
    pq.write_table(table.slice(half), tmp_path / "order_records" / "second.parquet")
    assert kpi_monthly(spark, str(tmp_path)).count() > before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
