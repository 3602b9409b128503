"""Dashboard reads: the default selection is every transaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.parsing import FLOAT_PATTERN
from orderlake.operators import reports as ops
from orderlake.operators.sales import transactions_view
from orderlake.plans.common import silver
from orderlake.plans.customers import ANOMALIES_CTE, customer_anomalies
from orderlake.plans.sales import TRANSACTIONS_CTE
from orderlake.plans.sql_text import parse_date, with_silver
from orderlake.sources import landing


def selection(
    spark: SparkSession,
    landing_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    category: str | None = None,
    seller_id: str | None = None,
) -> DataFrame:
    s = silver(spark, landing_dir)
    return ops.filter_transactions(transactions_view(s.orders, s.products), start, end, category, seller_id)


def filter_transactions(spark: SparkSession, landing_dir: str, start=None, end=None, category=None, seller_id=None) -> DataFrame:
    """Transactions of a date range, category and seller (default: all)."""
    return selection(spark, landing_dir, start, end, category, seller_id)


FILTER_TRANSACTIONS_SQL = with_silver("SELECT * FROM transactions", TRANSACTIONS_CTE)


def headline_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue, orders, mean order value and active sellers of the selection."""
    return ops.headline_kpis(selection(spark, landing_dir))


HEADLINE_KPIS_SQL = with_silver(
    """
SELECT CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT invoice) AS orders,
       CASE WHEN count(DISTINCT invoice) > 0 THEN CAST(sum(transaction_amount) AS DOUBLE) / count(DISTINCT invoice) ELSE 0 END
         AS average_order_value,
       count(DISTINCT seller_id) AS n_sellers
FROM transactions
""",
    TRANSACTIONS_CTE,
)


def daily_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue and orders per day of the selection."""
    return ops.daily_trend(selection(spark, landing_dir))


DAILY_TREND_SQL = with_silver(
    """
SELECT invoice_date AS dt, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT invoice) AS total_orders
FROM transactions GROUP BY invoice_date
""",
    TRANSACTIONS_CTE,
)


def category_revenue_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per category with its share of the selection."""
    return ops.category_revenue_share(selection(spark, landing_dir))


CATEGORY_REVENUE_SHARE_SQL = with_silver(
    """
SELECT category, revenue,
       CASE WHEN sum(revenue) OVER () > 0 THEN CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE) ELSE 0 END
         AS percentage
FROM (SELECT coalesce(category, 'Autres') AS category, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue
      FROM transactions GROUP BY 1)
""",
    TRANSACTIONS_CTE,
)


def seller_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue, orders and revenue per order per seller of the selection."""
    return ops.seller_performance(selection(spark, landing_dir))


PERFORMANCE_CTE = (
    TRANSACTIONS_CTE
    + """,
performance AS (
  SELECT seller_id, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT invoice) AS orders,
         CAST(sum(transaction_amount) AS DOUBLE) / count(DISTINCT invoice) AS average_order_value
  FROM transactions GROUP BY seller_id)"""
)

SELLER_PERFORMANCE_SQL = with_silver("SELECT * FROM performance", PERFORMANCE_CTE)


def top_sellers(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """The selection's best ``n`` sellers by revenue."""
    return ops.top_sellers(ops.seller_performance(selection(spark, landing_dir)), n)


TOP_SELLERS_SQL = with_silver(
    """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS position, seller_id,
       CAST(round(revenue, 2) AS DECIMAL(18,2)) AS revenue, orders, round(average_order_value, 2) AS average_order_value
FROM performance ORDER BY revenue DESC, seller_id LIMIT 10
""",
    PERFORMANCE_CTE,
)


def status_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders of the selection in cancelled-like and validated groups."""
    return ops.status_breakdown(selection(spark, landing_dir))


STATUS_BREAKDOWN_SQL = with_silver(
    """
SELECT status_group, orders,
       CASE WHEN sum(orders) OVER () > 0 THEN orders * 100.0 / sum(orders) OVER () ELSE 0 END AS percentage
FROM (SELECT CASE WHEN lower(trim(status, (' ' || chr(9) || chr(13) || chr(10)))) IN
               ('cancelled', 'canceled', 'annulée', 'annulee', 'cancel', 'refunded', 'rejected')
             THEN 'Commandes annulées' ELSE 'Commandes validées' END AS status_group,
             count(DISTINCT invoice) AS orders
      FROM transactions GROUP BY 1)
""",
    TRANSACTIONS_CTE,
)


def filter_domains(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Date bounds, categories and sellers offered by the dashboard filters."""
    return ops.filter_domains(selection(spark, landing_dir))


FILTER_DOMAINS_SQL = with_silver(
    """
SELECT 'min_date' AS dimension, strftime(min(invoice_date), '%Y-%m-%d') AS value FROM transactions
UNION ALL SELECT 'max_date', strftime(max(invoice_date), '%Y-%m-%d') FROM transactions
UNION ALL SELECT DISTINCT 'category', category FROM transactions WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'seller', seller_id FROM transactions WHERE seller_id IS NOT NULL
""",
    TRANSACTIONS_CTE,
)


def latest_transactions(spark: SparkSession, landing_dir: str, n: int = 500) -> DataFrame:
    """The selection's ``n`` most recent transactions."""
    return ops.latest_transactions(selection(spark, landing_dir), n)


LATEST_TRANSACTIONS_SQL = with_silver(
    "SELECT * FROM transactions ORDER BY invoice_date DESC, invoice LIMIT 500", TRANSACTIONS_CTE
)


def anomalies_in_selection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer anomalies limited to the selection's customers."""
    return ops.anomalies_in_selection(customer_anomalies(spark, landing_dir), selection(spark, landing_dir))


SELECTION_ANOMALIES_CTE = (
    ANOMALIES_CTE
    + ",\n"
    + TRANSACTIONS_CTE
    + """,
selected_anomalies AS (
  SELECT customer_id, anomaly_type, round(metric_value, 2) AS metric_value, round(threshold_value, 2) AS threshold_value,
         detected_at
  FROM anomalies WHERE customer_id IN (SELECT customer_id FROM transactions))"""
)

ANOMALIES_IN_SELECTION_SQL = with_silver("SELECT * FROM selected_anomalies", SELECTION_ANOMALIES_CTE)


def anomaly_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Anomalies, customers and anomaly types in the selection."""
    return ops.anomaly_summary(anomalies_in_selection(spark, landing_dir))


ANOMALY_SUMMARY_SQL = with_silver(
    """
SELECT count(*) AS n_anomalies, count(DISTINCT customer_id) AS n_customers, count(DISTINCT anomaly_type) AS n_types
FROM selected_anomalies
""",
    SELECTION_ANOMALIES_CTE,
)


def coerce_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard transactions read straight from the landed order records."""
    return ops.coerce_transactions(landing.order_records(spark, landing_dir))


def _double_sql(column: str) -> str:
    text = f"trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    number = f"CASE WHEN regexp_matches({text}, '{FLOAT_PATTERN}') THEN try_cast({text} AS DOUBLE) END"
    return f"coalesce({number}, 0.0)"


COERCE_TRANSACTIONS_SQL = f"""
SELECT landing_seq, order_id AS invoice, customer_id, seller_id, product_id, {parse_date('dt')} AS invoice_date,
       {_double_sql('quantity')} AS quantity, {_double_sql('total_amount')} AS transaction_amount, status
FROM order_records WHERE {parse_date('dt')} IS NOT NULL
"""
