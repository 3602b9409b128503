"""Exploration tables and hypothesis tests over the customer profile and Silver orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import stats as ops
from orderlake.plans.common import profile, run_stamp, scratch_lake, silver
from orderlake.plans.customers import PROFILE_CTE
from orderlake.plans.sql_text import with_silver


def histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Thirty-bin distributions of order count, recency and tenure."""
    return ops.histogram(profile(spark, landing_dir))


def _histogram_sql(columns: list[str], bins: int, log10: bool) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        if log10:
            v = f"CASE WHEN {v} > 0 THEN log10({v}) END"
        parts.append(f"SELECT '{c}' AS column_name, {v} AS x FROM profile")
    values = " UNION ALL ".join(parts)
    return f"""
, vals AS (SELECT * FROM ({values}) WHERE x IS NOT NULL),
st AS (SELECT column_name, min(x) AS mn, max(x) AS mx, CASE WHEN max(x) > min(x) THEN {bins} ELSE 1 END AS nb,
              CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / {bins - 1} ELSE 0.0 END AS w FROM vals GROUP BY 1),
binned AS (SELECT v.column_name, CASE WHEN s.nb = 1 THEN 0
             ELSE least(greatest(CAST(ceil((v.x - s.mn) / s.w - 0.5) AS INTEGER), 0), {bins - 1}) END AS bin
           FROM vals v JOIN st s USING (column_name)),
cnt AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY 1, 2)
SELECT s.column_name, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN s.nb = 1 THEN s.mn ELSE s.mn - s.w / 2 + g.bin * s.w END AS lo,
       CASE WHEN s.nb = 1 THEN s.mx ELSE s.mn + s.w / 2 + g.bin * s.w END AS hi,
       coalesce(c.n, 0) AS n
FROM st s JOIN (SELECT range AS bin FROM range({bins})) g ON g.bin < s.nb
LEFT JOIN cnt c ON c.column_name = s.column_name AND c.bin = g.bin
"""


def _with_profile(tail: str) -> str:
    head, _, select = with_silver("SELECT 1", PROFILE_CTE).rpartition("\nSELECT 1")
    return head + tail


HISTOGRAM_SQL = _with_profile(_histogram_sql(ops.HISTOGRAM_COLUMNS, 30, False))


def log_histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fifty-bin distributions of log10 spend and log10 mean order value."""
    return ops.log_histogram(profile(spark, landing_dir))


LOG_HISTOGRAM_SQL = _with_profile(_histogram_sql(ops.LOG_HISTOGRAM_COLUMNS, 50, True))


def correlation_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the seven customer metrics."""
    return ops.correlation_matrix(profile(spark, landing_dir))


def _corr_sql() -> str:
    cols = ops.CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            r = (
                f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
                f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
            )
            if a == b:
                r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0 END"
            parts.append(f"SELECT '{a}' AS row_name, '{b}' AS col_name, {r} AS r FROM profile")
    return "\n" + " UNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _with_profile(_corr_sql())


def correlation_matrix_export(spark: SparkSession, landing_dir: str, path: str | None = None) -> DataFrame:
    """The correlation matrix laid out wide, written as one CSV file with a header; returns the wide table."""
    wide = ops.correlation_wide(ops.correlation_matrix(profile(spark, landing_dir)))
    target = path or scratch_lake(spark, "correlation-csv")
    ops.write_single_csv(wide, target)
    return wide


def _corr_wide_sql() -> str:
    cols = ops.CORRELATION_COLUMNS
    picks = ", ".join(f"max(r) FILTER (WHERE col_name = '{c}') AS {c}" for c in cols)
    return f"\n, corr AS ({_corr_sql()})\nSELECT row_name, {picks} FROM corr GROUP BY row_name"


CORRELATION_MATRIX_EXPORT_SQL = _with_profile(_corr_wide_sql())


def simple_regression(spark: SparkSession, landing_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Least-squares line of order amount on quantity over completed orders."""
    run_date = run_date or run_stamp(spark, landing_dir)[0]
    return ops.simple_regression(silver(spark, landing_dir).orders, run_date)


def welch_t_test(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Welch's t-test of completed amounts, high versus low quantity around the median."""
    return ops.welch_t_test(silver(spark, landing_dir).orders)
