"""Readers for the four landing feeds.

Each feed is one Parquet dataset per entity under a landing folder
(``order_records``, ``seller_records``, ``product_records``,
``customer_records``). Business fields arrive as text; ``landing_seq`` is the
landing order and ``drop_date`` the daily drop that carried the record.
The readers declare the schema instead of inferring it, so column pruning
and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_RECORDS = "order_records"
SELLER_RECORDS = "seller_records"
PRODUCT_RECORDS = "product_records"
CUSTOMER_RECORDS = "customer_records"

_TEXT = T.StringType()

ORDER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("landing_seq", T.LongType(), False),
        T.StructField("drop_date", _TEXT, False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("order_id", _TEXT),
        T.StructField("seller_id", _TEXT),
        T.StructField("customer_id", _TEXT),
        T.StructField("product_id", _TEXT),
        T.StructField("quantity", _TEXT),
        T.StructField("unit_price", _TEXT),
        T.StructField("total_amount", _TEXT),
        T.StructField("status", _TEXT),
        T.StructField("dt", _TEXT),
    ]
)

SELLER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("landing_seq", T.LongType(), False),
        T.StructField("drop_date", _TEXT, False),
        T.StructField("seller_id", _TEXT),
        T.StructField("name", _TEXT),
        T.StructField("country", _TEXT),
        T.StructField("joined_date", _TEXT),
    ]
)

PRODUCT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("landing_seq", T.LongType(), False),
        T.StructField("drop_date", _TEXT, False),
        T.StructField("product_id", _TEXT),
        T.StructField("name", _TEXT),
        T.StructField("category", _TEXT),
        T.StructField("base_price", _TEXT),
    ]
)

CUSTOMER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("landing_seq", T.LongType(), False),
        T.StructField("drop_date", _TEXT, False),
        T.StructField("customer_id", _TEXT),
        T.StructField("email", _TEXT),
        T.StructField("city", _TEXT),
        T.StructField("signup_date", _TEXT),
    ]
)

SCHEMAS = {
    ORDER_RECORDS: ORDER_RECORD_SCHEMA,
    SELLER_RECORDS: SELLER_RECORD_SCHEMA,
    PRODUCT_RECORDS: PRODUCT_RECORD_SCHEMA,
    CUSTOMER_RECORDS: CUSTOMER_RECORD_SCHEMA,
}

# Fields of each feed, in landing layout, that a Bronze envelope carries as text.
RECORD_FIELDS = {name: [f.name for f in schema.fields if f.name not in ("landing_seq", "drop_date")]
                 for name, schema in SCHEMAS.items()}


def _path(landing_dir: str, name: str) -> str:
    single = os.path.join(landing_dir, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in landing_dir else os.path.join(landing_dir, name)


def read_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landing feed with its declared schema."""
    df = spark.read.parquet(_path(landing_dir, name))
    schema = SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def order_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_feed(spark, landing_dir, ORDER_RECORDS)


def seller_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_feed(spark, landing_dir, SELLER_RECORDS)


def product_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_feed(spark, landing_dir, PRODUCT_RECORDS)


def customer_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_feed(spark, landing_dir, CUSTOMER_RECORDS)


def drop_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The drop dates found in any of the four feeds, one row each."""
    feeds = [read_feed(spark, landing_dir, name).select("drop_date") for name in SCHEMAS]
    return reduce(DataFrame.union, feeds).distinct()
