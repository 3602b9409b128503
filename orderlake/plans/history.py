"""Jobs that follow the business over time: revisions of daily revenue, monthly
seller statements, and snapshots of the customer profile with the trend report on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.operators import versions as ops
from orderlake.operators.customers import PROFILE_COLUMNS, profile_snapshots
from orderlake.plans.common import scratch_lake
from orderlake.plans.sql_text import with_silver
from orderlake.sources import lake, landing


def _versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    names = (landing.ORDER_RECORDS, landing.SELLER_RECORDS, landing.PRODUCT_RECORDS, landing.CUSTOMER_RECORDS)
    return ops.order_versions(*[landing.read_feed(spark, landing_dir, name) for name in names])


def daily_revenue_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How later drops revised each day's order count and revenue."""
    return ops.daily_revenue_revisions(_versions(spark, landing_dir))


# Every state of Silver orders in full: one copy of the winning orders per drop.
KNOWN_ORDERS_CTE = """all_drops AS (
  SELECT drop_date AS known_at FROM order_records UNION SELECT drop_date FROM seller_records
  UNION SELECT drop_date FROM product_records UNION SELECT drop_date FROM customer_records),
known_orders AS (
  SELECT * FROM (
    SELECT o.*, a.known_at, row_number() OVER (PARTITION BY a.known_at, o.order_id ORDER BY o.drop_date DESC, o.landing_seq) AS rn
    FROM orders_valid o JOIN all_drops a ON o.drop_date <= a.known_at) k
  WHERE rn = 1
    AND EXISTS (SELECT 1 FROM sellers_q q WHERE q.seller_id = k.seller_id AND q.drop_date <= k.known_at)
    AND EXISTS (SELECT 1 FROM products_q q WHERE q.product_id = k.product_id AND q.drop_date <= k.known_at
                AND (q._price IS NULL OR q._price >= 0))
    AND EXISTS (SELECT 1 FROM customers_q q WHERE q.customer_id = k.customer_id AND q.drop_date <= k.known_at))"""

DAILY_REVENUE_REVISIONS_SQL = with_silver(
    """
SELECT order_date, CAST(known_at AS DATE) AS drop_date,
       row_number() OVER (PARTITION BY order_date ORDER BY known_at) AS revision, total_orders, total_revenue,
       total_revenue - revenue_before AS revenue_change
FROM (SELECT *, lag(total_orders, 1, 0) OVER w AS orders_before, lag(total_revenue, 1, 0) OVER w AS revenue_before
      FROM figures WINDOW w AS (PARTITION BY order_date ORDER BY known_at))
WHERE total_orders <> orders_before OR total_revenue <> revenue_before
""",
    KNOWN_ORDERS_CTE
    + """,
figures AS (
  SELECT d.order_date, a.known_at, count(k.order_id) AS total_orders,
         coalesce(sum(k.total_amount) FILTER (WHERE k.status = 'completed'), 0) AS total_revenue
  FROM (SELECT DISTINCT order_date FROM known_orders) d CROSS JOIN all_drops a
       LEFT JOIN known_orders k ON k.order_date = d.order_date AND k.known_at = a.known_at
  GROUP BY ALL)""",
)


def seller_settlement(
    spark: SparkSession, landing_dir: str, months: list[str] | None = None, lake_path: str | None = None
) -> DataFrame:
    """Write the sellers' statements of ``months`` (``YYYY-MM``; default: all) and return the statement table.

    A rerun of a month replaces that month's statements only.
    """
    path = f"{lake_path or scratch_lake(spark, 'settlement')}/seller_settlement"
    statements = ops.seller_settlement(_versions(spark, landing_dir))
    if months is not None:
        statements = statements.where(F.col("year_month").isin(months))
    columns = statements.columns
    lake.overwrite_partitions(statements, path, "year_month")
    return spark.read.schema(statements.schema).parquet(path).select(*columns)


SELLER_SETTLEMENT_SQL = with_silver(
    """
SELECT seller_id, year_month, sales, corrections, round((sales + corrections) * 0.10, 2) AS commission,
       sales + corrections - round((sales + corrections) * 0.10, 2) AS payout
FROM (SELECT seller_id, year_month, in_month AS sales,
             in_total - in_month - lag(in_total, 1, 0) OVER (PARTITION BY seller_id ORDER BY year_month) AS corrections
      FROM known_totals)
WHERE sales <> 0 OR corrections <> 0
""",
    KNOWN_ORDERS_CTE
    + """,
statements AS (SELECT max(known_at) AS known_at, left(known_at, 7) AS year_month FROM all_drops GROUP BY 2),
known_totals AS (
  SELECT p.seller_id, s.year_month, coalesce(sum(k.total_amount), 0) AS in_total,
         coalesce(sum(k.total_amount) FILTER (WHERE strftime(k.order_date, '%Y-%m') = s.year_month), 0) AS in_month
  FROM (SELECT DISTINCT seller_id FROM known_orders) p CROSS JOIN statements s
       LEFT JOIN known_orders k ON k.seller_id = p.seller_id AND k.known_at = s.known_at AND k.status = 'completed'
  GROUP BY ALL)""",
)


def month_end_drops(spark: SparkSession, landing_dir: str) -> list[str]:
    """The latest drop of each calendar month."""
    latest = landing.drop_dates(spark, landing_dir).groupBy(F.substring("drop_date", 1, 7)).agg(F.max("drop_date").alias("d"))
    return sorted(row.d for row in latest.collect())


def customer_profile_history(
    spark: SparkSession, landing_dir: str, run_dates: list[dt.date | str] | None = None, lake_path: str | None = None
) -> DataFrame:
    """Write the customer profile as known at each run date and return all snapshots.

    Run dates default to the latest drop of each month. A snapshot reads only records that
    had landed by its run date; a rerun replaces its own snapshot and leaves the others. All
    snapshots come from one pass over the versions of orders, sellers and customers.
    """
    path = f"{lake_path or scratch_lake(spark, 'profiles')}/customer_profile"
    days = sorted({*map(str, run_dates or month_end_drops(spark, landing_dir))})
    customers = cleaning.qualified_customers(landing.customer_records(spark, landing_dir))
    sellers = cleaning.qualified_sellers(landing.seller_records(spark, landing_dir))
    snapshots = profile_snapshots(
        ops.dimension_versions(customers, "customer_id"),
        _versions(spark, landing_dir),
        ops.dimension_versions(sellers, "seller_id"),
        days,
    )
    lake.overwrite_partitions(snapshots.withColumn("run_date", F.to_date("run_date")), path, "run_date")
    return spark.read.parquet(path).select("run_date", *PROFILE_COLUMNS)


def high_value_segment(history: DataFrame) -> DataFrame:
    """Per run date and country: customers, high-value ones, and how many became or ceased to be so.

    A customer stays in every snapshot after the first, so the row before is the run date before.
    """
    flagged = F.col("high_value_customer") == 1
    before = F.lag(flagged, 1, False).over(Window.partitionBy("customer_id").orderBy("run_date"))
    return (
        history.select("run_date", "country", flagged.alias("now"), before.alias("before"))
        .groupBy("run_date", "country")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if("now").alias("n_high_value"),
            F.count_if(F.col("now") & ~F.col("before")).alias("n_entered"),
            F.count_if(~F.col("now") & F.col("before")).alias("n_left"),
        )
    )


def high_value_movement(spark: SparkSession, landing_dir: str, lake_path: str | None = None) -> DataFrame:
    """The high-value segment's size and movement per country over the month-end snapshots."""
    return high_value_segment(customer_profile_history(spark, landing_dir, lake_path=lake_path))
