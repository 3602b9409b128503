"""Shared building blocks of the jobs: Silver tables, run stamps and lake folders."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.session import require_checkpoint_dir
from orderlake.sources import lake, landing


@dataclass(frozen=True)
class Silver:
    """The four Silver tables."""

    orders: DataFrame
    sellers: DataFrame
    products: DataFrame
    customers: DataFrame


def build_silver(
    spark: SparkSession, landing_dir: str, first_drop: str | None = None, last_drop: str | None = None
) -> Silver:
    """Silver over drops ``first_drop..last_drop`` (orders) and up to ``last_drop`` (dimensions).

    The drop-date bounds are plain filters on ``drop_date`` and reach the
    Parquet scan as pushed filters.
    """

    def upto(df: DataFrame) -> DataFrame:
        return df if last_drop is None else df.where(F.col("drop_date") <= F.lit(str(last_drop)))

    orders_in = upto(landing.order_records(spark, landing_dir))
    if first_drop is not None:
        orders_in = orders_in.where(F.col("drop_date") >= F.lit(str(first_drop)))
    sellers = cleaning.clean_sellers(upto(landing.seller_records(spark, landing_dir)))
    products = cleaning.clean_products(upto(landing.product_records(spark, landing_dir)))
    customers = cleaning.clean_customers(upto(landing.customer_records(spark, landing_dir)))
    orders = cleaning.clean_orders(orders_in, sellers, products, customers)
    return Silver(orders, sellers, products, customers)


def read_silver_lake(spark: SparkSession, lake_path: str) -> Silver | None:
    """Silver as written by the ingest jobs under ``lake_path``, or None when absent.

    Orders are partitioned by order date, so date filters of the reports
    become partition filters of the scan.
    """
    from pyspark.errors import AnalysisException

    try:
        orders = spark.read.parquet(f"{lake_path}/orders").select(*cleaning.ORDER_COLUMNS)
        sellers = spark.read.parquet(f"{lake_path}/sellers").select(*cleaning.SELLER_COLUMNS)
        products = spark.read.parquet(f"{lake_path}/products").select(*cleaning.PRODUCT_COLUMNS)
        customers = spark.read.parquet(f"{lake_path}/customers").select(*cleaning.CUSTOMER_COLUMNS)
    except AnalysisException:
        return None
    return Silver(orders, sellers, products, customers)


def silver(spark: SparkSession, landing_dir: str) -> Silver:
    """Silver for a folder: the written Silver tables when the folder is a Silver
    lake, otherwise built from the landing feeds over all drops.

    Nothing is kept between calls, so a report always sees what has landed, and its
    column and date filters reach the scan. Several reports over the same data are best
    run on a written Silver lake.
    """
    return read_silver_lake(spark, landing_dir) or build_silver(spark, landing_dir)


def written_silver(spark: SparkSession, landing_dir: str, lake_path: str) -> str:
    """Write Silver below ``lake_path`` for a job that reads it several times; returns its folder."""
    path = f"{lake_path}/silver"
    for name, table in vars(silver(spark, landing_dir)).items():
        lake.replace_table(table, f"{path}/{name}")
    return path


def profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The customer profile over all drops."""
    from orderlake.operators.customers import customer_profile

    s = silver(spark, landing_dir)
    return customer_profile(s.customers, s.orders, s.sellers)


def run_stamp(spark: SparkSession, landing_dir: str) -> tuple[dt.date, dt.datetime]:
    """Default run date and timestamp: the latest drop and the moment it landed.

    For a Silver lake folder (no landing feeds) they are the latest order date
    and the midnight after it.
    """
    from pyspark.errors import AnalysisException

    try:
        row = landing.order_records(spark, landing_dir).agg(
            F.max("drop_date").alias("d"), F.max("landed_at").alias("t")
        ).first()
        return dt.date.fromisoformat(row.d), row.t
    except AnalysisException:
        last = silver(spark, landing_dir).orders.agg(F.max("order_date")).first()[0]
        return last, dt.datetime.combine(last + dt.timedelta(days=1), dt.time())


def scratch_lake(spark: SparkSession, label: str) -> str:
    """A new lake folder under the session's shared checkpoint folder."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/orderlake-{label}-{uuid.uuid4().hex[:12]}"
