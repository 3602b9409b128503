"""Daily sales reports over Silver: revenue, seller and category sales,
leaderboard and revenue-drop flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import sales as ops
from orderlake.plans.common import silver
from orderlake.plans.sql_text import with_silver


def daily_revenue(spark: SparkSession, landing_dir: str, date: dt.date | str | None = None) -> DataFrame:
    """Orders of any status and completed revenue, mean and commission per order date."""
    return ops.daily_revenue(silver(spark, landing_dir).orders, date)



DAILY_REVENUE_SQL = with_silver(
    """
SELECT order_date, count(*) AS total_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN count(*) FILTER (WHERE status = 'completed') > 0 THEN
         CAST((CAST(sum(total_amount * 100) FILTER (WHERE status = 'completed') AS HUGEINT) * 2
               + count(*) FILTER (WHERE status = 'completed'))
              // (count(*) FILTER (WHERE status = 'completed') * 2) AS DECIMAL(18,2)) / 100 END AS average_order_value,
       CAST(round(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) * 0.10, 2) AS DECIMAL(18,2)) AS total_commission
FROM silver_orders GROUP BY order_date
"""
)


def seller_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Completed orders, revenue and mean order value per seller and day."""
    return ops.seller_daily_sales(silver(spark, landing_dir).orders)


_SALES_COLUMNS = """count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
       CAST((CAST(sum(total_amount * 100) AS HUGEINT) * 2 + count(*)) // (count(*) * 2) AS DECIMAL(18,2)) / 100
         AS average_order_value"""

SELLER_SALES_CTE = f"""seller_sales AS (
  SELECT seller_id, order_date, {_SALES_COLUMNS}
  FROM silver_orders WHERE status = 'completed' GROUP BY seller_id, order_date)"""

SELLER_DAILY_SALES_SQL = with_silver("SELECT * FROM seller_sales", SELLER_SALES_CTE)


def seller_daily_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily seller leaderboard with names and unique ranks."""
    s = silver(spark, landing_dir)
    return ops.seller_daily_rank(ops.seller_daily_sales(s.orders), s.sellers)


SELLER_DAILY_RANK_SQL = with_silver(
    """
SELECT s.seller_id, d.name AS seller_name, s.order_date, s.total_orders, s.revenue, s.average_order_value,
       CAST(row_number() OVER (PARTITION BY s.order_date ORDER BY s.revenue DESC, s.seller_id) AS INTEGER) AS rank
FROM seller_sales s LEFT JOIN silver_sellers d USING (seller_id)
""",
    SELLER_SALES_CTE,
)


def category_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Completed sales per product category and day."""
    s = silver(spark, landing_dir)
    return ops.category_daily_sales(s.orders, s.products)


CATEGORY_DAILY_SALES_SQL = with_silver(
    f"""
SELECT p.category, o.order_date, {_SALES_COLUMNS.replace('total_amount', 'o.total_amount')}
FROM silver_orders o LEFT JOIN silver_products p USING (product_id)
WHERE o.status = 'completed' GROUP BY p.category, o.order_date
"""
)


def revenue_drop_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seller-days below 70% of the seller's trailing seven-row mean revenue."""
    return ops.revenue_drop_anomalies(ops.seller_daily_sales(silver(spark, landing_dir).orders))


DROP_CTE = (
    SELLER_SALES_CTE
    + """,
drop_base AS (
  SELECT seller_id, order_date, revenue,
         sum(revenue) OVER w AS wsum, count(revenue) OVER w AS wn
  FROM seller_sales WINDOW w AS (PARTITION BY seller_id ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
drops AS (
  SELECT seller_id, order_date, 'seller_daily_revenue' AS metric, revenue AS value,
         CASE WHEN wn > 0 THEN CAST((CAST(wsum * 100 AS HUGEINT) * 2 + wn) // (wn * 2) AS DECIMAL(18,2)) / 100
           END AS expected_value,
         CASE WHEN wn > 0 THEN CAST((CAST(wsum * 100 AS HUGEINT) * 14 + wn * 10) // (wn * 20) AS DECIMAL(18,2)) / 100
           END AS threshold,
         coalesce(wn > 0 AND revenue * wn * 10 < wsum * 7, false) AS is_anomaly
  FROM drop_base)"""
)

REVENUE_DROP_ANOMALIES_SQL = with_silver(
    """
SELECT CAST(('0x' || substr(md5(concat_ws('|', seller_id, CAST(order_date AS VARCHAR), metric)), 1, 15)) AS BIGINT)
         AS anomaly_id, seller_id, order_date, metric, value, expected_value, threshold,
       CASE WHEN is_anomaly THEN 'Revenue drop' ELSE 'Normal' END AS anomaly_type, is_anomaly
FROM drops
""",
    DROP_CTE,
)


def revenue_drop_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sellers flagged for a revenue drop per day."""
    return ops.revenue_drop_count(revenue_drop_anomalies(spark, landing_dir))


REVENUE_DROP_WITHOUT_ID_SQL = with_silver(
    """
SELECT seller_id, order_date, metric, value, expected_value, threshold,
       CASE WHEN is_anomaly THEN 'Revenue drop' ELSE 'Normal' END AS anomaly_type, is_anomaly
FROM drops
""",
    DROP_CTE,
)

REVENUE_DROP_COUNT_SQL = with_silver(
    "SELECT order_date, count(*) FILTER (WHERE is_anomaly) AS n_anomalies FROM drops GROUP BY order_date", DROP_CTE
)


def transactions_view(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every Silver order with invoice aliases and its product category."""
    s = silver(spark, landing_dir)
    return ops.transactions_view(s.orders, s.products)


TRANSACTIONS_CTE = """transactions AS (
  SELECT o.order_id AS invoice, o.customer_id, o.seller_id, o.product_id, o.order_date AS invoice_date, o.quantity,
         o.total_amount AS transaction_amount, o.status, p.category
  FROM silver_orders o LEFT JOIN silver_products p USING (product_id))"""

TRANSACTIONS_VIEW_SQL = with_silver("SELECT * FROM transactions", TRANSACTIONS_CTE)
