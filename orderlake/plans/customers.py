"""Customer reports over Silver: metrics, modal country, profile, KPIs,
outliers and top countries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers as ops
from orderlake.plans.common import profile, run_stamp, silver
from orderlake.plans.sql_text import with_silver
from orderlake.session import require_checkpoint_dir


def customer_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per customer with orders: spend, orders, mean order value, products, recency, quantities."""
    return ops.customer_metrics(silver(spark, landing_dir).orders)


METRICS_CTE = """metrics AS (
  SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_spend, count(*) AS purchase_frequency,
         CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value, count(DISTINCT product_id) AS unique_products,
         CAST((SELECT max(order_date) FROM silver_orders) - max(order_date) AS INTEGER) AS recency,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity_per_order
  FROM silver_orders GROUP BY customer_id)"""

CUSTOMER_METRICS_SQL = with_silver("SELECT * FROM metrics", METRICS_CTE)


def customer_modal_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer's most frequent seller country (smallest on ties)."""
    s = silver(spark, landing_dir)
    return ops.customer_modal_country(s.orders, s.sellers)


MODAL_CTE = """modal AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM (SELECT o.customer_id, s.country, count(*) AS n FROM silver_orders o JOIN silver_sellers s USING (seller_id)
          WHERE s.country IS NOT NULL GROUP BY 1, 2))
  WHERE rn = 1)"""

CUSTOMER_MODAL_COUNTRY_SQL = with_silver("SELECT * FROM modal", MODAL_CTE)

PROFILE_CTE = (
    METRICS_CTE
    + ",\n"
    + MODAL_CTE
    + """,
profile_base AS (
  SELECT c.customer_id, c.email, c.city, c.signup_date, d.country,
         coalesce(m.total_spend, 0) AS total_spend, coalesce(m.purchase_frequency, 0) AS purchase_frequency,
         coalesce(m.avg_order_value, 0) AS avg_order_value, coalesce(m.unique_products, 0) AS unique_products,
         coalesce(m.recency, 0) AS recency,
         CAST((SELECT max(order_date) FROM silver_orders) - c.signup_date AS INTEGER) AS tenure,
         coalesce(m.total_quantity, 0) AS total_quantity, coalesce(m.avg_quantity_per_order, 0) AS avg_quantity_per_order
  FROM silver_customers c LEFT JOIN metrics m USING (customer_id) LEFT JOIN modal d USING (customer_id)),
profile AS (
  SELECT *, CAST(CAST(total_spend AS DOUBLE) > (SELECT quantile_cont(CAST(total_spend AS DOUBLE), 0.5) FROM profile_base)
              AS INTEGER) AS high_value_customer
  FROM profile_base)"""
)


def customer_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One analytic row per customer with the high-value flag."""
    return profile(spark, landing_dir)


CUSTOMER_PROFILE_SQL = with_silver("SELECT * FROM profile", PROFILE_CTE)


def kpi_country_by_customer(spark: SparkSession, landing_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Country KPIs from the customer profile."""
    run_date = run_date or run_stamp(spark, landing_dir)[0]
    return ops.kpi_country_by_customer(profile(spark, landing_dir), run_date)


_RUN_DATE = "(SELECT CAST(max(drop_date) AS DATE) FROM order_records)"
_RUN_TS = "(SELECT max(landed_at) FROM order_records)"

KPI_COUNTRY_BY_CUSTOMER_SQL = with_silver(
    f"""
SELECT country, count(*) AS n_customers, CAST(sum(total_spend) AS DECIMAL(18,2)) AS total_revenue,
       avg(avg_order_value) AS avg_order_value, avg(CAST(recency AS DOUBLE)) AS avg_recency_days,
       avg(CASE WHEN high_value_customer = 1 THEN 1.0 ELSE 0.0 END) * 100 AS pct_high_value, {_RUN_DATE} AS run_date
FROM profile WHERE country IS NOT NULL GROUP BY country
""",
    PROFILE_CTE,
)


def kpi_country_by_seller(spark: SparkSession, landing_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Country KPIs by seller country, as written to the Gold country table."""
    run_date = run_date or run_stamp(spark, landing_dir)[0]
    s = silver(spark, landing_dir)
    return ops.kpi_country_by_seller(s.orders, s.sellers, run_date)


KPI_COUNTRY_BY_SELLER_SQL = with_silver(
    f"""
SELECT s.country, count(DISTINCT o.customer_id) AS n_customers, CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / count(*) AS avg_order_value, 0.0 AS avg_recency_days, 0.0 AS pct_high_value,
       {_RUN_DATE} AS run_date
FROM silver_orders o JOIN silver_sellers s USING (seller_id) WHERE s.country IS NOT NULL GROUP BY s.country
"""
)


def kpi_monthly(spark: SparkSession, landing_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Monthly orders, customers and revenue over every status."""
    run_date = run_date or run_stamp(spark, landing_dir)[0]
    return ops.kpi_monthly(silver(spark, landing_dir).orders, run_date)


KPI_MONTHLY_SQL = with_silver(
    f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue,
       {_RUN_DATE} AS run_date
FROM silver_orders GROUP BY 1
"""
)


def approx_distinct_customers_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly distinct orders and customers from sketches."""
    return ops.approx_distinct_monthly(silver(spark, landing_dir).orders)


def customer_anomalies(spark: SparkSession, landing_dir: str, detected_at: dt.datetime | str | None = None) -> DataFrame:
    """Customers above the upper interquartile fence of spend or mean order value."""
    detected_at = detected_at or run_stamp(spark, landing_dir)[1]
    return ops.customer_anomalies(profile(spark, landing_dir), detected_at)


ANOMALIES_CTE = (
    PROFILE_CTE
    + f""",
fences AS (
  SELECT quantile_cont(CAST(total_spend AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(total_spend AS DOUBLE), 0.75)
           - quantile_cont(CAST(total_spend AS DOUBLE), 0.25)) AS spend_fence,
         quantile_cont(avg_order_value, 0.75) + 1.5 * (quantile_cont(avg_order_value, 0.75)
           - quantile_cont(avg_order_value, 0.25)) AS aov_fence
  FROM profile),
anomalies AS (
  SELECT customer_id, 'total_spend_outlier' AS anomaly_type, CAST(total_spend AS DOUBLE) AS metric_value,
         spend_fence AS threshold_value, {_RUN_TS} AS detected_at
  FROM profile, fences WHERE CAST(total_spend AS DOUBLE) > spend_fence
  UNION ALL
  SELECT customer_id, 'avg_order_value_outlier', avg_order_value, aov_fence, {_RUN_TS}
  FROM profile, fences WHERE avg_order_value > aov_fence)"""
)

CUSTOMER_ANOMALIES_SQL = with_silver("SELECT * FROM anomalies", ANOMALIES_CTE)


def top_countries(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """Countries with the largest summed customer spend, ties at the cut kept."""
    return ops.top_countries(profile(spark, landing_dir), n)


TOP_COUNTRIES_SQL = with_silver(
    """
SELECT country, total_revenue FROM (
  SELECT country, CAST(sum(total_spend) AS DECIMAL(18,2)) AS total_revenue,
         rank() OVER (ORDER BY sum(total_spend) DESC) AS rk
  FROM profile GROUP BY country)
WHERE rk <= 10
""",
    PROFILE_CTE,
)


def _spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """`customer_id` and `total_spend` of every customer, kept for the two passes that a sketched limit takes."""
    require_checkpoint_dir(spark)
    s = silver(spark, landing_dir)
    return ops.profile_base(s.customers, s.orders, s.sellers).select("customer_id", "total_spend").checkpoint()


def approx_spend_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total-spend outliers with sketch quartiles, for very large customer bases."""
    return ops.approx_spend_outliers(_spend(spark, landing_dir))


def approx_high_value_flag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """High-value flag with a sketch median, for very large customer bases."""
    return ops.approx_high_value_flag(_spend(spark, landing_dir))


def monthly_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers active each month after their first order month, per cohort."""
    return ops.monthly_cohort_retention(silver(spark, landing_dir).orders)


MONTHLY_COHORT_RETENTION_SQL = with_silver(
    """
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST((year(a.month) - year(f.cohort)) * 12 + month(a.month) - month(f.cohort) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort)
GROUP BY 1, 2, s.cohort_size
""",
    """active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM silver_orders),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)""",
)
