"""Silver cleaning: typing, validation, deduplication and the key check.

Rules
-----
* Dimensions (sellers, products, customers): per key the qualifying record of
  the latest drop wins, ties broken by the smallest ``landing_seq``.
* Orders: a record is valid when its four ids are present (verbatim, empty
  counts as present), ``dt`` parses as a date, quantity truncates to a
  positive int and the amount is a non-negative dot-decimal. Records dated
  after their drop are excluded. Per ``order_id`` the valid record of the
  latest drop wins (smallest ``landing_seq`` within the drop); the winner is
  loaded only if its seller, product and customer exist.

Deduplication is a grouped ``max_by`` on an ordering struct, so Spark
combines map-side before the shuffle and a hot key never sorts as one
group. The bounded dimensions (sellers, products) are broadcast into the key
check; customers grow with the data and are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.parsing import (
    parse_date_text,
    parse_number_text,
    parse_quantity_text,
    to_cents,
    trim_ws,
)

ORDER_COLUMNS = [
    "order_id",
    "seller_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
    "status",
]
SELLER_COLUMNS = ["seller_id", "name", "country", "joined_date"]
PRODUCT_COLUMNS = ["product_id", "name", "category", "base_price"]
CUSTOMER_COLUMNS = ["customer_id", "email", "city", "signup_date"]

# Rejection reasons of an order record, in the order they are tested.
REASONS = (
    "missing_id",
    "bad_date",
    "bad_quantity",
    "bad_amount",
    "after_drop",
    "superseded",
    "unknown_seller",
    "unknown_product",
    "unknown_customer",
)


def latest_first() -> Column:
    """Ordering struct: the greatest value is the latest drop, then the earliest landing."""
    return F.struct(F.col("drop_date"), (-F.col("landing_seq")).alias("neg_seq"))


def pick_latest(df: DataFrame, key: str, columns: list[str], eligible: Column | None = None) -> DataFrame:
    """One row per ``key``: the record of the latest drop, earliest landed within it.

    With ``eligible`` only rows where it holds can win (``max_by`` skips a NULL
    ordering), and keys without an eligible row are dropped. Filtering inside
    the aggregate instead of before it lets Spark evaluate the typed columns
    once per row.
    """
    keep = [c for c in columns if c != key]
    order = latest_first() if eligible is None else F.when(eligible, latest_first())
    picked = df.groupBy(key).agg(F.max_by(F.struct(*keep), order).alias("_w"))
    if eligible is not None:
        picked = picked.where(F.col("_w").isNotNull())
    return picked.select(key, *[F.col("_w")[c].alias(c) for c in keep])


# ---------------------------------------------------------------- dimensions


def qualified_sellers(records: DataFrame) -> DataFrame:
    """Seller records that may win: an id and a non-blank trimmed name."""
    return records.select(
        "landing_seq",
        "drop_date",
        "seller_id",
        trim_ws("name").alias("name"),
        trim_ws("country").alias("country"),
        parse_date_text("joined_date").alias("joined_date"),
    ).where(F.col("seller_id").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))


def clean_sellers(records: DataFrame) -> DataFrame:
    """Silver sellers: the latest qualifying record of each seller."""
    return pick_latest(qualified_sellers(records), "seller_id", SELLER_COLUMNS + ["landing_seq"]).select(
        *SELLER_COLUMNS
    )


def qualified_products(records: DataFrame) -> DataFrame:
    """Product records that may win: an id, a non-blank name, no negative price."""
    price = parse_number_text("base_price")
    return (
        records.select(
            "landing_seq",
            "drop_date",
            "product_id",
            trim_ws("name").alias("name"),
            trim_ws("category").alias("category"),
            price.alias("_price"),
        )
        .where(
            F.col("product_id").isNotNull()
            & F.col("name").isNotNull()
            & (F.col("name") != "")
            & (F.col("_price").isNull() | (F.col("_price") >= 0))
        )
        .withColumn("base_price", to_cents(F.col("_price")))
        .drop("_price")
    )


def clean_products(records: DataFrame) -> DataFrame:
    """Silver products: the latest qualifying record of each product."""
    return pick_latest(qualified_products(records), "product_id", PRODUCT_COLUMNS + ["landing_seq"]).select(
        *PRODUCT_COLUMNS
    )


def qualified_customers(records: DataFrame) -> DataFrame:
    """Customer records that may win: any record with an id."""
    return records.select(
        "landing_seq",
        "drop_date",
        "customer_id",
        trim_ws("email").alias("email"),
        trim_ws("city").alias("city"),
        parse_date_text("signup_date").alias("signup_date"),
    ).where(F.col("customer_id").isNotNull())


def clean_customers(records: DataFrame) -> DataFrame:
    """Silver customers: the latest record of each customer."""
    return pick_latest(qualified_customers(records), "customer_id", CUSTOMER_COLUMNS + ["landing_seq"]).select(
        *CUSTOMER_COLUMNS
    )


# -------------------------------------------------------------------- orders


def typed_orders(records: DataFrame, *more: str) -> DataFrame:
    """Order records typed like Silver, unfiltered, with the first rejection reason.

    ``reason`` covers the per-record rules (missing id, bad date, quantity or
    amount, dated after the drop); it is NULL for a valid record. Columns named in
    ``more`` are kept as they are.
    """
    amount = parse_number_text("total_amount")
    ids_present = _ids_present()
    typed = records.select(
        "landing_seq",
        "drop_date",
        "order_id",
        "seller_id",
        "customer_id",
        "product_id",
        parse_date_text("dt").alias("order_date"),
        parse_quantity_text("quantity").alias("quantity"),
        amount.alias("_amount"),
        to_cents(amount).alias("total_amount"),
        "status",
        *more,
    )
    reason = _rejection(ids_present, F.col("order_date"), F.col("quantity"), F.col("total_amount"), F.col("_amount"))
    return typed.withColumn("reason", reason).drop("_amount")


def _ids_present() -> Column:
    return (
        F.col("order_id").isNotNull()
        & F.col("seller_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
    )


def _rejection(ids_present: Column, order_date: Column, quantity: Column, cents: Column, amount: Column) -> Column:
    """The first per-record rejection reason, NULL for a valid record."""
    return (
        F.when(~ids_present, F.lit("missing_id"))
        .when(order_date.isNull(), F.lit("bad_date"))
        .when(quantity.isNull() | (quantity <= 0), F.lit("bad_quantity"))
        .when(cents.isNull() | (amount < 0), F.lit("bad_amount"))
        .when(order_date > F.to_date("drop_date"), F.lit("after_drop"))
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Landed order records, fields untouched, plus their first per-record rejection reason."""
    amount = parse_number_text("total_amount")
    reason = _rejection(_ids_present(), parse_date_text("dt"), parse_quantity_text("quantity"), to_cents(amount), amount)
    return records.withColumn("reason", reason)


def valid_orders(records: DataFrame, *, exclude_after_drop: bool = True) -> DataFrame:
    """Valid order records (all copies), typed.

    With ``exclude_after_drop`` False a record dated after its drop stays
    valid, as in a single daily ingest where such a date fails the batch.
    """
    typed = typed_orders(records)
    if exclude_after_drop:
        return typed.where(F.col("reason").isNull()).drop("reason")
    return typed.where(F.col("reason").isNull() | (F.col("reason") == "after_drop")).drop("reason")


def winning_orders(valid: DataFrame) -> DataFrame:
    """One record per order: the latest drop's, earliest landed within it."""
    return pick_latest(valid, "order_id", ORDER_COLUMNS + ["landing_seq", "drop_date"])


def first_in_drop(valid: DataFrame) -> DataFrame:
    """One record per (drop, order): the earliest landed copy within its drop."""
    picked = valid.groupBy("drop_date", "order_id").agg(
        F.min_by(F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"], "landing_seq"), F.col("landing_seq")).alias(
            "_w"
        )
    )
    return picked.select(
        "drop_date", "order_id", *[F.col("_w")[c].alias(c) for c in ORDER_COLUMNS + ["landing_seq"] if c != "order_id"]
    )


def with_key_flags(orders: DataFrame, sellers: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``has_seller``, ``has_product``, ``has_customer`` by exact key match."""
    s = sellers.select("seller_id").withColumn("has_seller", F.lit(True))
    p = products.select("product_id").withColumn("has_product", F.lit(True))
    c = customers.select("customer_id").withColumn("has_customer", F.lit(True))
    out = orders.join(s, "seller_id", "left").join(p, "product_id", "left").join(c, "customer_id", "left")
    return out.fillna(False, subset=["has_seller", "has_product", "has_customer"])


def enforce_keys(orders: DataFrame, sellers: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep orders whose seller, product and customer all exist (semi joins)."""
    return (
        orders.join(sellers.select("seller_id"), "seller_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


def winning_valid_orders(order_records: DataFrame) -> DataFrame:
    """Per order the winning valid record, typing each landed record once."""
    typed = typed_orders(order_records)
    return pick_latest(typed, "order_id", ORDER_COLUMNS + ["landing_seq", "drop_date"], F.col("reason").isNull())


def clean_orders(
    order_records: DataFrame, sellers: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Silver orders over all drops: valid, latest delivery wins, keys enforced."""
    winners = winning_valid_orders(order_records)
    return enforce_keys(winners, sellers, products, customers).select(*ORDER_COLUMNS)
