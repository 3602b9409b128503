"""Sketch-based reports stay within their stated error bounds (checked against exact values)."""

import math

import pytest

from orderlake.plans import customers
from orderlake.plans.common import profile, silver
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _allowed(values, p, n):
    """Values whose rank lies within 0.01 n of the exact quantile position."""
    ordered = sorted(values)
    pos = (n - 1) * p
    lo = max(0, math.floor(pos - 0.01 * n))
    hi = min(n - 1, math.ceil(pos + 0.01 * n))
    return ordered[lo], ordered[hi]


def test_distinct_counts_within_bounds(spark, folder):
    approx = {r.year_month: r for r in customers.approx_distinct_customers_monthly(spark, folder).collect()}
    exact = {r.year_month: r for r in customers.kpi_monthly(spark, folder).collect()}
    assert set(approx) == set(exact)
    for month, e in exact.items():
        a = approx[month]
        for got, want in ((a.approx_orders, e.n_orders), (a.approx_customers, e.n_customers)):
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
        assert a.total_revenue == e.total_revenue


def test_high_value_flag_within_bounds(spark, folder):
    spend = [float(r.total_spend) for r in profile(spark, folder).select("total_spend").collect()]
    n = len(spend)
    lo, hi = _allowed(spend, 0.5, n)
    rows = customers.approx_high_value_flag(spark, folder).collect()
    used = {r.median_used for r in rows}
    assert len(used) == 1 and lo <= used.pop() <= hi
    for r in rows:
        if float(r.total_spend) > hi:
            assert r.high_value_customer == 1
        if float(r.total_spend) <= lo:
            assert r.high_value_customer == 0


def test_spend_outliers_within_bounds(spark, folder):
    spend = [float(r.total_spend) for r in profile(spark, folder).select("total_spend").collect()]
    n = len(spend)
    q1_lo, q1_hi = _allowed(spend, 0.25, n)
    q3_lo, q3_hi = _allowed(spend, 0.75, n)
    fence_lo = q3_lo + 1.5 * (q3_lo - q1_hi)
    fence_hi = q3_hi + 1.5 * (q3_hi - q1_lo)
    rows = customers.approx_spend_outliers(spark, folder).collect()
    flagged = {r.customer_id for r in rows}
    assert all(fence_lo <= r.threshold_value <= fence_hi for r in rows)
    prof = {r.customer_id: float(r.total_spend) for r in profile(spark, folder).select("customer_id", "total_spend").collect()}
    for cid, v in prof.items():
        if v > fence_hi:
            assert cid in flagged
        if v <= fence_lo:
            assert cid not in flagged
    assert silver(spark, folder).orders.count() > 0
