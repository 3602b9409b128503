"""Silver tables and the data-quality reports of the cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.plans.common import scratch_lake, silver
from orderlake.plans.sql_text import with_silver
from orderlake.sources import landing


def silver_sellers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean seller dimension over all drops."""
    return silver(spark, landing_dir).sellers


def silver_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean product dimension over all drops."""
    return silver(spark, landing_dir).products


def silver_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean customer dimension over all drops."""
    return silver(spark, landing_dir).customers


def silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean order fact over all drops."""
    return silver(spark, landing_dir).orders


SILVER_SELLERS_SQL = with_silver("SELECT * FROM silver_sellers")
SILVER_PRODUCTS_SQL = with_silver("SELECT * FROM silver_products")
SILVER_CUSTOMERS_SQL = with_silver("SELECT * FROM silver_customers")
SILVER_ORDERS_SQL = with_silver("SELECT * FROM silver_orders")


# ------------------------------------------------------------ cleaning audit


def cleaning_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows per entity at each stage: read, valid, deduplicated, loaded (16 rows)."""
    s = silver(spark, landing_dir)
    orders_in = landing.order_records(spark, landing_dir)
    valid = cleaning.valid_orders(orders_in)

    def counts(entity: str, read: DataFrame, qualified: DataFrame, key: str, loaded: DataFrame) -> DataFrame:
        r = read.agg(F.count(F.lit(1)).alias("read"))
        q = qualified.agg(F.count(F.lit(1)).alias("valid"), F.count_distinct(key).alias("deduplicated"))
        ld = loaded.agg(F.count(F.lit(1)).alias("loaded"))
        row = r.crossJoin(q).crossJoin(ld)
        return row.select(
            F.lit(entity).alias("entity"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(stage).alias("stage"), F.col(stage).cast("long").alias("n_rows"))
                        for stage in ("read", "valid", "deduplicated", "loaded")
                    ]
                )
            ).alias("_s"),
        ).select("entity", "_s.stage", "_s.n_rows")

    sellers_in = landing.seller_records(spark, landing_dir)
    products_in = landing.product_records(spark, landing_dir)
    customers_in = landing.customer_records(spark, landing_dir)
    return (
        counts("orders", orders_in, valid, "order_id", s.orders)
        .unionByName(counts("sellers", sellers_in, cleaning.qualified_sellers(sellers_in), "seller_id", s.sellers))
        .unionByName(
            counts("products", products_in, cleaning.qualified_products(products_in), "product_id", s.products)
        )
        .unionByName(
            counts("customers", customers_in, cleaning.qualified_customers(customers_in), "customer_id", s.customers)
        )
    )


CLEANING_AUDIT_SQL = with_silver(
    """
SELECT 'orders' AS entity, s.stage, s.n FROM (
  SELECT 'read' AS stage, (SELECT count(*) FROM order_records) AS n UNION ALL
  SELECT 'valid', (SELECT count(*) FROM orders_valid) UNION ALL
  SELECT 'deduplicated', (SELECT count(DISTINCT order_id) FROM orders_valid) UNION ALL
  SELECT 'loaded', (SELECT count(*) FROM silver_orders)) s
UNION ALL
SELECT 'sellers', s.stage, s.n FROM (
  SELECT 'read' AS stage, (SELECT count(*) FROM seller_records) AS n UNION ALL
  SELECT 'valid', (SELECT count(*) FROM sellers_q) UNION ALL
  SELECT 'deduplicated', (SELECT count(DISTINCT seller_id) FROM sellers_q) UNION ALL
  SELECT 'loaded', (SELECT count(*) FROM silver_sellers)) s
UNION ALL
SELECT 'products', s.stage, s.n FROM (
  SELECT 'read' AS stage, (SELECT count(*) FROM product_records) AS n UNION ALL
  SELECT 'valid', (SELECT count(*) FROM products_q WHERE _price IS NULL OR _price >= 0) UNION ALL
  SELECT 'deduplicated', (SELECT count(DISTINCT product_id) FROM products_q WHERE _price IS NULL OR _price >= 0) UNION ALL
  SELECT 'loaded', (SELECT count(*) FROM silver_products)) s
UNION ALL
SELECT 'customers', s.stage, s.n FROM (
  SELECT 'read' AS stage, (SELECT count(*) FROM customer_records) AS n UNION ALL
  SELECT 'valid', (SELECT count(*) FROM customers_q) UNION ALL
  SELECT 'deduplicated', (SELECT count(DISTINCT customer_id) FROM customers_q) UNION ALL
  SELECT 'loaded', (SELECT count(*) FROM silver_customers)) s
""".replace("s.n FROM", "s.n AS n_rows FROM")
)


# ------------------------------------------------------- constraint report


def constraint_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver order schema rules (NOT NULL, CHECK, PRIMARY KEY) counted on typed, unfiltered records."""
    typed = cleaning.typed_orders(landing.order_records(spark, landing_dir))
    cols = cleaning.ORDER_COLUMNS
    row = typed.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in cols],
        F.count_if(F.col("quantity") <= 0).alias("ck_quantity"),
        F.count_if(F.col("total_amount") < 0).alias("ck_total_amount"),
    )
    dup = (
        typed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("pk_order_id"))
    )
    entries = (
        [("not_null", c, f"nn_{c}") for c in cols]
        + [("check", "quantity", "ck_quantity"), ("check", "total_amount", "ck_total_amount")]
        + [("primary_key", "order_id", "pk_order_id")]
    )
    return row.crossJoin(dup).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(a).cast("long").alias("n_bad"))
                    for r, c, a in entries
                ]
            )
        ).alias("_e")
    ).select("_e.rule", "_e.column_name", "_e.n_bad")


CONSTRAINT_VIOLATIONS_SQL = with_silver(
    "\nUNION ALL\n".join(
        [
            f"SELECT 'not_null' AS rule, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_bad FROM orders_typed"
            for c in cleaning.ORDER_COLUMNS
        ]
        + [
            "SELECT 'check', 'quantity', count(*) FILTER (WHERE quantity <= 0) FROM orders_typed",
            "SELECT 'check', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM orders_typed",
            "SELECT 'primary_key', 'order_id', coalesce(sum(n), 0) FROM (SELECT order_id, count(*) AS n FROM orders_typed "
            "WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)",
        ]
    )
)


# ------------------------------------------------------------- quarantine


def order_dispositions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every order record with all its landed fields and ``reason`` (NULL when it is a loaded Silver row)."""
    s = silver(spark, landing_dir)
    records = landing.order_records(spark, landing_dir)
    judged = cleaning.with_rejection_reason(records)
    # Winners come from a combining aggregate and only they are checked for their keys. They are matched
    # back by their unique landing_seq, so no order's copies (however many) meet in one task.
    keys = ["seller_id", "product_id", "customer_id"]
    winners = cleaning.pick_latest(judged, "order_id", ["order_id", "landing_seq", "drop_date", *keys], F.col("reason").isNull())
    unknown = (
        F.when(~F.col("has_seller"), "unknown_seller")
        .when(~F.col("has_product"), "unknown_product")
        .when(~F.col("has_customer"), "unknown_customer")
    )
    checked = cleaning.with_key_flags(winners, s.sellers, s.products, s.customers).select(
        "landing_seq", F.lit(True).alias("_won"), unknown.alias("_unknown")
    )
    reason = F.coalesce("reason", F.when(F.col("_won").isNull(), "superseded").otherwise(F.col("_unknown")))
    return judged.join(checked, "landing_seq", "left").select(*records.columns, reason.alias("reason"))


def write_quarantine(spark: SparkSession, landing_dir: str, path: str) -> DataFrame:
    """Write rejected records with all their landed fields and reason, partitioned by drop date."""
    rejected = order_dispositions(spark, landing_dir).where(F.col("reason").isNotNull())
    rejected.hint("rebalance", "drop_date").write.mode("overwrite").partitionBy("drop_date").parquet(path)
    return spark.read.parquet(path)


def rejected_orders_quarantine(spark: SparkSession, landing_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine every order record that is not a loaded Silver row, with its first rejection reason.

    The records are written with all their landed fields (to ``path``, by
    default a new folder under the checkpoint folder) and read back.
    """
    written = write_quarantine(spark, landing_dir, path or scratch_lake(spark, "quarantine"))
    return written.select("landing_seq", F.to_date("drop_date").alias("drop_date"), "order_id", "reason")


REJECTED_ORDERS_QUARANTINE_SQL = with_silver(
    """
SELECT t.landing_seq, CAST(t.drop_date AS DATE) AS drop_date, t.order_id,
  CASE WHEN t.reason IS NOT NULL THEN t.reason
       WHEN w.landing_seq IS NULL THEN 'superseded'
       WHEN t.seller_id NOT IN (SELECT seller_id FROM silver_sellers) THEN 'unknown_seller'
       WHEN t.product_id NOT IN (SELECT product_id FROM silver_products) THEN 'unknown_product'
       WHEN t.customer_id NOT IN (SELECT customer_id FROM silver_customers) THEN 'unknown_customer' END AS reason
FROM orders_typed t LEFT JOIN orders_winner w ON t.landing_seq = w.landing_seq
WHERE t.reason IS NOT NULL OR w.landing_seq IS NULL
   OR t.seller_id NOT IN (SELECT seller_id FROM silver_sellers)
   OR t.product_id NOT IN (SELECT product_id FROM silver_products)
   OR t.customer_id NOT IN (SELECT customer_id FROM silver_customers)
"""
)


# ------------------------------------------------------------ orphan keys


def orphan_key_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing seller, product and customer keys among winning records, with the orders they cost."""
    s = silver(spark, landing_dir)
    winners = cleaning.winning_valid_orders(landing.order_records(spark, landing_dir))

    def missing(dimension: str, column: str, dim: DataFrame) -> DataFrame:
        return (
            winners.select(column)
            .join(dim.select(column), column, "left_anti")
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .select(F.lit(dimension).alias("dimension"), F.col(column).alias("key_value"), "n_orders")
        )

    return (
        missing("seller", "seller_id", s.sellers)
        .unionByName(missing("product", "product_id", s.products))
        .unionByName(missing("customer", "customer_id", s.customers))
    )


ORPHAN_KEY_REPORT_SQL = with_silver(
    """
SELECT 'seller' AS dimension, seller_id AS key_value, count(*) AS n_orders FROM orders_winner
  WHERE seller_id NOT IN (SELECT seller_id FROM silver_sellers) GROUP BY seller_id
UNION ALL
SELECT 'product', product_id, count(*) FROM orders_winner
  WHERE product_id NOT IN (SELECT product_id FROM silver_products) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*) FROM orders_winner
  WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers) GROUP BY customer_id
"""
)


# ------------------------------------------------------ late and re-sent


def late_order_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per drop, the other order dates its valid records restate, and how late they are."""
    valid = cleaning.valid_orders(landing.order_records(spark, landing_dir), exclude_after_drop=False)
    drop = F.to_date("drop_date")
    return (
        valid.where(F.col("order_date") != drop)
        .groupBy(drop.alias("drop_date"), "order_date")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .withColumn("days_late", F.datediff("drop_date", "order_date"))
    )


LATE_ORDER_RESTATEMENT_SQL = with_silver(
    """
SELECT CAST(drop_date AS DATE) AS drop_date, order_date, count(*) AS n_records,
       CAST(CAST(drop_date AS DATE) - order_date AS INTEGER) AS days_late
FROM orders_typed WHERE (reason IS NULL OR reason = 'after_drop') AND order_date <> CAST(drop_date AS DATE)
GROUP BY 1, 2
"""
)


def redelivered_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders delivered valid in two or more drops, with first and latest status."""
    valid = cleaning.valid_orders(landing.order_records(spark, landing_dir))
    per = valid.groupBy("order_id").agg(
        F.count_distinct("drop_date").alias("n_drops"),
        F.min("drop_date").alias("first_drop"),
        F.max("drop_date").alias("last_drop"),
        F.min_by("status", F.struct("drop_date", "landing_seq")).alias("first_status"),
        F.max_by("status", cleaning.latest_first()).alias("last_status"),
    )
    return per.where(F.col("n_drops") >= 2).select(
        "order_id",
        "n_drops",
        F.to_date("first_drop").alias("first_drop"),
        F.to_date("last_drop").alias("last_drop"),
        "first_status",
        "last_status",
    )


REDELIVERED_ORDERS_SQL = with_silver(
    """
SELECT order_id, count(DISTINCT drop_date) AS n_drops, CAST(min(drop_date) AS DATE) AS first_drop,
       CAST(max(drop_date) AS DATE) AS last_drop,
       arg_min_null(status, drop_date || lpad(CAST(landing_seq AS VARCHAR), 20, '0')) AS first_status,
       arg_max_null(status, drop_date || lpad(CAST(99999999999999999 - landing_seq AS VARCHAR), 20, '0')) AS last_status
FROM orders_valid GROUP BY order_id HAVING count(DISTINCT drop_date) >= 2
"""
)
