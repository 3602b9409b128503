"""Dashboard reads over the transaction view.

A selection is the transaction view filtered by date range, category and
seller; every read below takes a selection and aggregates it. Revenue here
counts every status. The filters are plain predicates, so on a Silver table
partitioned by order date they prune partitions at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parsing import money, parse_date_text, parse_double_text, status_group

OTHER_CATEGORY = "Autres"


def coerce_transactions(order_records: DataFrame) -> DataFrame:
    """Transactions straight from landed order records, for a dashboard without Silver tables.

    Records whose date does not parse are dropped and nothing else is; an amount or
    quantity that is no finite number becomes 0.
    """
    return order_records.select(
        "landing_seq",
        F.col("order_id").alias("invoice"),
        "customer_id",
        "seller_id",
        "product_id",
        parse_date_text("dt").alias("invoice_date"),
        parse_double_text("quantity").alias("quantity"),
        parse_double_text("total_amount").alias("transaction_amount"),
        "status",
    ).where(F.col("invoice_date").isNotNull())


def filter_transactions(
    tx: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    category: str | None = None,
    seller_id: str | None = None,
) -> DataFrame:
    """Transactions with start <= invoice_date <= end, optionally one category and one seller.

    A missing bound leaves that side open (the full range); start after end is an error.
    """
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError(f"start {start} is after end {end}")
    out = tx
    if start is not None:
        out = out.where(F.col("invoice_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        out = out.where(F.col("invoice_date") <= F.lit(str(end)).cast("date"))
    if category is not None:
        out = out.where(F.col("category") == F.lit(category))
    if seller_id is not None:
        out = out.where(F.col("seller_id") == F.lit(seller_id))
    return out


def headline_kpis(tx: DataFrame) -> DataFrame:
    """Revenue, distinct orders, revenue per order (0 without orders) and active sellers."""
    revenue = F.coalesce(F.sum("transaction_amount"), F.lit(0))
    orders = F.count("invoice")
    return tx.agg(
        money(revenue).alias("revenue"),
        orders.alias("orders"),
        F.coalesce(F.try_divide(revenue.cast("double"), orders), F.lit(0.0)).alias("average_order_value"),
        F.count_distinct("seller_id").alias("n_sellers"),
    )


def daily_trend(tx: DataFrame) -> DataFrame:
    """Revenue and distinct orders per invoice date."""
    return tx.groupBy(F.col("invoice_date").alias("dt")).agg(
        money(F.sum("transaction_amount")).alias("revenue"), F.count("invoice").alias("total_orders")
    )


def with_share(grouped: DataFrame, value: str, name: str = "percentage") -> DataFrame:
    """Each row's percentage of the column total; 0 unless the total is positive.

    Applied to already grouped rows (one per category or status group), so the
    unpartitioned window only sees that handful of rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    share = F.when(total > 0, F.col(value).cast("double") * 100 / total.cast("double")).otherwise(F.lit(0.0))
    return grouped.withColumn(name, share)


def category_revenue_share(tx: DataFrame) -> DataFrame:
    """Revenue per category (NULL shown as 'Autres') with its share of the selection."""
    grouped = tx.groupBy(F.coalesce(F.col("category"), F.lit(OTHER_CATEGORY)).alias("category")).agg(
        money(F.sum("transaction_amount")).alias("revenue")
    )
    return with_share(grouped, "revenue")


def seller_performance(tx: DataFrame) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each seller."""
    return tx.groupBy("seller_id").agg(
        money(F.sum("transaction_amount")).alias("revenue"),
        F.count("invoice").alias("orders"),
        (F.sum("transaction_amount").cast("double") / F.count("invoice")).alias("average_order_value"),
    )


def top_sellers(performance: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` sellers by revenue (then seller_id), values rounded to two places."""
    top = performance.orderBy(F.desc("revenue"), F.asc("seller_id")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("seller_id"))
    return top.select(
        F.row_number().over(w).alias("position"),
        "seller_id",
        F.round("revenue", 2).cast("decimal(18,2)").alias("revenue"),
        "orders",
        F.round("average_order_value", 2).alias("average_order_value"),
    )


def status_breakdown(tx: DataFrame) -> DataFrame:
    """Distinct orders per status group with their percentage."""
    grouped = tx.groupBy(status_group("status").alias("status_group")).agg(F.count("invoice").alias("orders"))
    return with_share(grouped, "orders")


def filter_domains(tx: DataFrame) -> DataFrame:
    """Date bounds and the distinct categories and sellers offered by the filters."""
    bounds = tx.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")).select(
        F.explode(
            F.array(
                F.struct(F.lit("min_date").alias("dimension"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("max_date").alias("dimension"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        ).alias("_d")
    ).select("_d.dimension", "_d.value")
    cats = tx.where(F.col("category").isNotNull()).select(F.lit("category").alias("dimension"), F.col("category").alias("value")).distinct()
    sellers = tx.where(F.col("seller_id").isNotNull()).select(F.lit("seller").alias("dimension"), F.col("seller_id").alias("value")).distinct()
    return bounds.where(F.col("value").isNotNull()).unionByName(cats).unionByName(sellers)


def latest_transactions(tx: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` most recent transactions (then by invoice)."""
    return tx.orderBy(F.desc("invoice_date"), F.asc("invoice")).limit(n)


def anomalies_in_selection(anomalies: DataFrame, tx: DataFrame) -> DataFrame:
    """Customer anomalies of customers present in the selection, values rounded to two places."""
    present = tx.select("customer_id")
    return anomalies.join(present, "customer_id", "left_semi").select(
        "customer_id",
        "anomaly_type",
        F.round("metric_value", 2).alias("metric_value"),
        F.round("threshold_value", 2).alias("threshold_value"),
        "detected_at",
    )


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Anomalies, affected customers and anomaly types (0 when empty)."""
    return anomalies.agg(
        F.count(F.lit(1)).alias("n_anomalies"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("anomaly_type").alias("n_types"),
    )
