"""Daily sales: revenue, seller and category sales, seller ranking and
revenue-drop detection.

"Revenue" here counts completed orders only; a status is completed when it
is exactly ``'completed'`` (no trimming or case folding). Money stays exact
decimal until a mean is rounded half up to cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parsing import mean_cents, money

COMPLETED = "completed"
DROP_METRIC = "seller_daily_revenue"


def is_completed():
    return F.col("status") == F.lit(COMPLETED)


def transactions_view(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Silver orders with dashboard aliases and the product's category."""
    cats = products.select("product_id", "category")
    return orders.join(cats, "product_id", "left").select(
        F.col("order_id").alias("invoice"),
        "customer_id",
        "seller_id",
        "product_id",
        F.col("order_date").alias("invoice_date"),
        "quantity",
        F.col("total_amount").alias("transaction_amount"),
        "status",
        "category",
    )


def _revenue_aggs():
    done_amount = F.when(is_completed(), F.col("total_amount"))
    revenue = F.coalesce(F.sum(done_amount), F.lit(0))
    n_done = F.count(done_amount)
    return [
        F.count(F.lit(1)).alias("total_orders"),
        money(revenue).alias("total_revenue"),
        mean_cents(F.sum(done_amount), n_done).alias("average_order_value"),
        money(revenue * F.lit(0.10).cast("decimal(3,2)")).alias("total_commission"),
    ]


def daily_revenue(orders: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """Per order date: orders of any status; completed revenue, mean and 10% commission.

    With ``date`` the result is that date's single row, which exists even when
    the date has no orders (0, 0, NULL, 0).
    """
    if date is None:
        return orders.groupBy("order_date").agg(*_revenue_aggs())
    day = F.lit(str(date)).cast("date")
    return orders.where(F.col("order_date") == day).agg(*_revenue_aggs()).select(
        day.alias("order_date"), "total_orders", "total_revenue", "average_order_value", "total_commission"
    )


def _sales_aggs():
    return [
        F.count(F.lit(1)).alias("total_orders"),
        money(F.sum("total_amount")).alias("revenue"),
        mean_cents(F.sum("total_amount"), F.count(F.lit(1))).alias("average_order_value"),
    ]


def seller_daily_sales(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and mean order value per seller and day."""
    return orders.where(is_completed()).groupBy("seller_id", "order_date").agg(*_sales_aggs())


def seller_daily_rank(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Name each seller-day and number sellers 1..n per day by revenue (smaller id first on ties).

    The window is partitioned by day, so each group holds at most one row per
    seller that sold that day.
    """
    names = sellers.select("seller_id", F.col("name").alias("seller_name"))
    w = Window.partitionBy("order_date").orderBy(F.desc("revenue"), F.asc("seller_id"))
    return sales.join(names, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        "order_date",
        "total_orders",
        "revenue",
        "average_order_value",
        F.row_number().over(w).alias("rank"),
    )


def category_daily_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed sales per product category and day; a NULL category is a group."""
    cats = products.select("product_id", "category")
    return (
        orders.where(is_completed())
        .join(cats, "product_id", "left")
        .groupBy("category", "order_date")
        .agg(*_sales_aggs())
    )


def revenue_drop_anomalies(sales: DataFrame, window_rows: int = 7, ratio: str = "0.70") -> DataFrame:
    """Flag seller-days whose revenue fell below ``ratio`` x the mean of the previous rows.

    The baseline is the mean revenue of the seller's previous ``window_rows``
    rows (rows, not days; the current row excluded). The flag compares
    ``revenue * n < ratio * window_sum`` in exact decimals, so no rounded mean
    decides it. The window is partitioned by seller: one row per day sold.
    """
    w = Window.partitionBy("seller_id").orderBy("order_date").rowsBetween(-window_rows, -1)
    r = F.lit(ratio).cast("decimal(4,2)")
    base = sales.select(
        "seller_id",
        "order_date",
        "revenue",
        F.sum("revenue").over(w).alias("_wsum"),
        F.count("revenue").over(w).alias("_wn"),
    )
    flagged = F.coalesce((F.col("revenue") * F.col("_wn")) < (r * F.col("_wsum")), F.lit(False))
    expected = F.when(F.col("_wn") > 0, F.col("_wsum") / F.col("_wn"))
    return base.select(
        anomaly_id(F.col("seller_id"), F.col("order_date"), F.lit(DROP_METRIC)).alias("anomaly_id"),
        "seller_id",
        "order_date",
        F.lit(DROP_METRIC).alias("metric"),
        F.col("revenue").cast("decimal(18,2)").alias("value"),
        F.round(expected, 2).cast("decimal(18,2)").alias("expected_value"),
        F.round(F.when(F.col("_wn") > 0, (r * F.col("_wsum")) / F.col("_wn")), 2).cast("decimal(18,2)").alias("threshold"),
        F.when(flagged, F.lit("Revenue drop")).otherwise(F.lit("Normal")).alias("anomaly_type"),
        flagged.alias("is_anomaly"),
    )


def anomaly_id(seller: Column, day: Column, metric: Column) -> Column:
    """Stable row id: the first 60 bits of md5('seller|date|metric') as a positive bigint."""
    text = F.concat_ws("|", seller, day.cast("string"), metric)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def revenue_drop_count(anomalies: DataFrame) -> DataFrame:
    """Number of flagged sellers per day (0 when none)."""
    return anomalies.groupBy("order_date").agg(F.count_if(F.col("is_anomaly")).alias("n_anomalies"))
