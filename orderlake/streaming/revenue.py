"""Seller daily sales kept as a running aggregate while records land.

One stream reads all four feeds. For every batch, orders with new records, and those that
waited for a seller, product or customer which the batch brings, are judged again. What an
order's older version added to its seller and day is taken out and what the new one adds
is put in; only seller-days that this touches get a new version. The tables are appended
row versions, so a batch that is repeated after a stop writes the same again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parsing import mean_cents, money
from orderlake.operators import cleaning, sales
from orderlake.sources import landing, row_log
from orderlake.streaming.feeds import StreamLayout, feed_stream, finish

#: Batches after which the current rows are merged into one copy.
MERGE_EVERY = 32
DIMENSIONS = {
    "seller_id": (landing.SELLER_RECORDS, cleaning.qualified_sellers),
    "product_id": (landing.PRODUCT_RECORDS, cleaning.qualified_products),
    "customer_id": (landing.CUSTOMER_RECORDS, cleaning.qualified_customers),
}
_KEYS, _ORDERS, _SALES = ["kind", "key"], ["order_id"], ["seller_id", "order_date"]


def _take_orders(spark: SparkSession, layout: StreamLayout, records: DataFrame, keys: DataFrame, batch: int) -> DataFrame:
    """Append the order versions that a batch changes, each with what its older version added to the sales."""
    landed = cleaning.winning_valid_orders(records)
    stored = row_log.current(spark, layout.table("revenue_orders"), _ORDERS, batch)
    if stored is None:
        stored = landed.limit(0).select("*", F.lit(False).alias("loaded"))
    ids = landed.select("order_id").union(stored.where("NOT loaded").select("order_id")).distinct()
    before = stored.select(*landed.columns, "loaded").join(ids, "order_id", "left_semi")
    latest = cleaning.pick_latest(before.drop("loaded").unionByName(landed), "order_id", landed.columns)
    known = [keys.where(F.col("kind") == kind).select(F.col("key").alias(kind)) for kind in DIMENSIONS]
    judged = cleaning.with_key_flags(latest, *known).withColumn("loaded", F.expr("has_seller AND has_product AND has_customer"))
    added = F.when(F.col("loaded") & sales.is_completed(), F.struct("seller_id", "order_date", "total_amount"))
    old = before.select("order_id", F.struct("drop_date", "landing_seq", "loaded").alias("was"), added.alias("replaced"))
    changed = judged.join(old, "order_id", "left").where(~F.col("was").eqNullSafe(F.struct("drop_date", "landing_seq", "loaded")))
    columns = [*landed.columns, "loaded", "replaced", added.alias("added")]
    return row_log.append(changed.select(*columns), layout.table("revenue_orders"), batch)


def apply_batch(layout: StreamLayout, records: DataFrame, batch: int) -> None:
    """Bring the tables up to date with one batch of records of all feeds; a repeated batch changes nothing."""
    spark = records.sparkSession
    records = records.persist()
    of = lambda feed: records.where(F.col("feed") == feed).select(*landing.SCHEMAS[feed].fieldNames())
    found = [qualify(of(feed)).select(F.lit(kind).alias("kind"), F.col(kind).alias("key")) for kind, (feed, qualify) in DIMENSIONS.items()]
    row_log.append(reduce(DataFrame.union, found).distinct(), layout.table("revenue_keys"), batch)
    keys = row_log.current(spark, layout.table("revenue_keys"), _KEYS, batch + 1)
    changed = _take_orders(spark, layout, of(landing.ORDER_RECORDS), keys, batch)
    records.unpersist()

    signed = lambda side, sign: changed.where(F.col(side).isNotNull()).select(
        f"{side}.seller_id", f"{side}.order_date", F.lit(sign).alias("orders"), (F.col(f"{side}.total_amount") * sign).alias("amount")
    )
    change = signed("added", 1).union(signed("replaced", -1)).groupBy(*_SALES).agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    change = change.where("orders != 0 OR amount != 0")
    stored = row_log.current(spark, layout.table("revenue_sales"), _SALES, batch)
    if stored is None:
        stored = change.limit(0).select(*_SALES, F.col("orders").alias("total_orders"), money(F.col("amount")).alias("revenue"))
    total = lambda now, more: F.coalesce(now, F.lit(0)) + F.col(more)
    totals = change.join(stored, _SALES, "left").select(
        *_SALES, total("total_orders", "orders").cast("long").alias("total_orders"), money(total("revenue", "amount")).alias("revenue")
    )
    row_log.append(totals, layout.table("revenue_sales"), batch)
    if batch % MERGE_EVERY == MERGE_EVERY - 1:
        for name, by in (("revenue_keys", _KEYS), ("revenue_orders", _ORDERS), ("revenue_sales", _SALES)):
            row_log.merge(spark, layout.table(name), by, batch)


def run(spark: SparkSession, layout: StreamLayout, max_files: int | None = None) -> None:
    """Apply everything that has landed since the last run, in batches of at most ``max_files`` files a feed, then stop."""
    feeds = [feed_stream(spark, layout, name, max_files).withColumn("feed", F.lit(name)) for name in landing.SCHEMAS]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    query = (
        records.writeStream.option("checkpointLocation", layout.checkpoint("revenue"))
        .foreachBatch(lambda rows, batch: apply_batch(layout, rows, batch))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


def seller_daily_sales(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The aggregate as of the last batch: completed orders, revenue and mean order value per seller and day."""
    stored = row_log.current(spark, layout.table("revenue_sales"), _SALES)
    if stored is None:
        raise RuntimeError("no sales yet: run the stream first")
    average = mean_cents(F.col("revenue"), F.col("total_orders"))
    return stored.where("total_orders > 0").select(*_SALES, "total_orders", "revenue", average.alias("average_order_value"))
