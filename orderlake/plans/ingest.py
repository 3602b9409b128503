"""Ingest jobs: Bronze landing, the daily Bronze-to-Silver run, backfills,
incremental merges, date reloads and the per-drop batch guards.

Jobs that write take a ``lake`` folder; without one they write under a new
folder inside the session's shared checkpoint folder and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.operators.versions import first_qualifying_drop
from orderlake.plans.common import scratch_lake, silver
from orderlake.plans.sql_text import with_silver
from orderlake.sources import bronze, lake, landing


class BatchGuardError(RuntimeError):
    """The daily batch failed a guard; nothing was written."""


def _feeds(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {name: landing.read_feed(spark, landing_dir, name) for name in landing.SCHEMAS}


def _last_drop(spark: SparkSession, landing_dir: str) -> str:
    return landing.order_records(spark, landing_dir).agg(F.max("drop_date")).first()[0]


def _previous_day(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


# ------------------------------------------------------------------ bronze


def land_bronze(spark: SparkSession, landing_dir: str, path: str, dates: list[str] | None = None) -> None:
    """Write the envelopes of ``dates`` (all drops when None) to the Bronze store at ``path``."""
    feeds = _feeds(spark, landing_dir)
    if dates is not None:
        feeds = {k: v.where(F.col("drop_date").isin(*[str(d) for d in dates])) for k, v in feeds.items()}
    bronze.write_envelopes(bronze.envelope_slices(feeds), path)


def bronze_counts(envelopes: DataFrame) -> DataFrame:
    """Records per drop date and entity in a set of envelopes."""
    sizes = F.coalesce(
        F.size("orders"), F.size("sellers"), F.size("products"), F.size("customers")
    )
    return (
        envelopes.groupBy(F.to_date("drop_date").alias("drop_date"), "entity")
        .agg(F.sum(F.greatest(sizes, F.lit(0))).cast("long").alias("n_records"))
        .where(F.col("n_records") > 0)
    )


def bronze_landing(spark: SparkSession, landing_dir: str, path: str | None = None) -> DataFrame:
    """Land every drop as an envelope, read the store back and count records per drop and entity."""
    path = path or scratch_lake(spark, "bronze")
    land_bronze(spark, landing_dir, path)
    return bronze_counts(bronze.read_envelopes(spark, path))


BRONZE_LANDING_SQL = """
SELECT CAST(drop_date AS DATE) AS drop_date, entity, count(*) AS n_records FROM (
  SELECT drop_date, 'orders' AS entity FROM order_records UNION ALL
  SELECT drop_date, 'sellers' FROM seller_records UNION ALL
  SELECT drop_date, 'products' FROM product_records UNION ALL
  SELECT drop_date, 'customers' FROM customer_records)
GROUP BY 1, 2
"""


# ----------------------------------------------------------- batch guards


def batch_guard_counts(
    order_records: DataFrame, seller_records: DataFrame, product_records: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Per drop: valid deduplicated orders, those dated after the drop, and those passing the key check.

    A key exists for drop D when the dimension has a qualifying record in a
    drop <= D, so each key's first qualifying drop answers the as-of check
    with one equi-join. Sellers and products are bounded and broadcast.
    """
    valid = cleaning.valid_orders(order_records, exclude_after_drop=False)
    firsts = cleaning.first_in_drop(valid)
    sellers = first_qualifying_drop(cleaning.qualified_sellers(seller_records), "seller_id")
    products = first_qualifying_drop(cleaning.qualified_products(product_records), "product_id")
    customers = first_qualifying_drop(cleaning.qualified_customers(customer_records), "customer_id")
    joined = firsts.join(sellers, "seller_id", "left").join(products, "product_id", "left").join(customers, "customer_id", "left")
    d = F.col("drop_date")
    loaded = (F.col("seller_id_since") <= d) & (F.col("product_id_since") <= d) & (F.col("customer_id_since") <= d)
    per_drop = joined.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(F.col("order_date") > F.to_date("drop_date")).alias("n_future"),
        F.count_if(F.coalesce(loaded, F.lit(False))).alias("n_loaded"),
    )
    drops = order_records.select("drop_date").distinct()
    out = drops.join(per_drop, "drop_date", "left").select(
        F.to_date("drop_date").alias("drop_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_valid", "n_future", "n_loaded")],
    )
    return out.withColumn("passed", (F.col("n_valid") > 0) & (F.col("n_future") == 0) & (F.col("n_loaded") > 0))


def batch_guards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ingest guards of every drop."""
    f = _feeds(spark, landing_dir)
    return batch_guard_counts(f["order_records"], f["seller_records"], f["product_records"], f["customer_records"])


GUARDS_CTE = """drop_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drop_date, order_id ORDER BY landing_seq) AS rn
                 FROM orders_typed WHERE reason IS NULL OR reason = 'after_drop') WHERE rn = 1),
seller_since AS (SELECT seller_id, min(drop_date) AS since FROM sellers_q GROUP BY 1),
product_since AS (SELECT product_id, min(drop_date) AS since FROM products_q WHERE _price IS NULL OR _price >= 0 GROUP BY 1),
customer_since AS (SELECT customer_id, min(drop_date) AS since FROM customers_q GROUP BY 1),
guard_counts AS (
  SELECT f.drop_date, count(*) AS n_valid,
         count(*) FILTER (WHERE f.order_date > CAST(f.drop_date AS DATE)) AS n_future,
         count(*) FILTER (WHERE s.since <= f.drop_date AND p.since <= f.drop_date AND c.since <= f.drop_date) AS n_loaded
  FROM drop_first f LEFT JOIN seller_since s USING (seller_id) LEFT JOIN product_since p USING (product_id)
       LEFT JOIN customer_since c USING (customer_id)
  GROUP BY f.drop_date),
guards AS (
  SELECT CAST(d.drop_date AS DATE) AS drop_date, coalesce(g.n_valid, 0) AS n_valid, coalesce(g.n_future, 0) AS n_future,
         coalesce(g.n_loaded, 0) AS n_loaded,
         coalesce(g.n_valid, 0) > 0 AND coalesce(g.n_future, 0) = 0 AND coalesce(g.n_loaded, 0) > 0 AS passed
  FROM (SELECT DISTINCT drop_date FROM order_records) d LEFT JOIN guard_counts g USING (drop_date))"""

BATCH_GUARDS_SQL = with_silver("SELECT * FROM guards", GUARDS_CTE)


def guarded_silver_load(spark: SparkSession, landing_dir: str, lake_path: str | None = None) -> DataFrame:
    """Load Silver orders from the drops that pass the ingest guards and return the table.

    The landed order records of held drops go to ``held_orders`` with the first guard that
    failed. Dimension records count whatever their drop, as later runs read them too.
    """
    lake_path = lake_path or scratch_lake(spark, "guarded")
    lake.replace_table(batch_guards(spark, landing_dir), f"{lake_path}/guards")
    failed = (
        F.when(F.col("n_valid") == 0, "no_valid_order")
        .when(F.col("n_future") > 0, "order_after_drop")
        .when(F.col("n_loaded") == 0, "no_known_keys")
    )
    guards = spark.read.parquet(f"{lake_path}/guards").select(F.col("drop_date").cast("string"), failed.alias("failed_guard"))
    f = _feeds(spark, landing_dir)
    judged = f["order_records"].join(guards, "drop_date")
    lake.replace_table(judged.where("failed_guard IS NOT NULL"), f"{lake_path}/held_orders")
    orders = cleaning.clean_orders(
        judged.where("failed_guard IS NULL"),
        cleaning.clean_sellers(f["seller_records"]),
        cleaning.clean_products(f["product_records"]),
        cleaning.clean_customers(f["customer_records"]),
    )
    lake.replace_table(orders, f"{lake_path}/orders", "order_date")
    return spark.read.schema(orders.schema).parquet(f"{lake_path}/orders").select(*cleaning.ORDER_COLUMNS)


GUARDED_SILVER_LOAD_SQL = with_silver(
    """
SELECT order_id, seller_id, customer_id, product_id, order_date, quantity, total_amount, status
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY drop_date DESC, landing_seq) AS rn
      FROM orders_valid WHERE CAST(drop_date AS DATE) IN (SELECT drop_date FROM guards WHERE passed))
WHERE rn = 1 AND seller_id IN (SELECT seller_id FROM silver_sellers)
  AND product_id IN (SELECT product_id FROM silver_products) AND customer_id IN (SELECT customer_id FROM silver_customers)
""",
    GUARDS_CTE,
)


def daily_ingest_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records read and cleaned and rows loaded per entity by the daily run of every drop.

    A dimension's run loads its whole table, so its rows are the keys known by then; a run
    that fails a guard, or has no orders, loads nothing. The window sees one row a drop.
    """
    f = _feeds(spark, landing_dir)
    guards = batch_guards(spark, landing_dir).withColumn("drop_date", F.col("drop_date").cast("string"))
    kinds = {"orders": landing.ORDER_RECORDS} | {kind: feed for kind, (_, feed, _, _) in DIMENSIONS.items()}
    counts = [guards.select("drop_date", F.lit("orders").alias("entity"), F.col("n_valid").alias("n_cleaned"), "n_loaded")]
    for kind, feed in kinds.items():
        counts.append(f[feed].groupBy("drop_date").agg(F.lit(kind).alias("entity"), F.count("*").alias("n_read")))
    for kind, (key, feed, qualify, _) in DIMENSIONS.items():
        qualified = qualify(f[feed]).select("drop_date", key)
        entity = F.lit(kind).alias("entity")
        counts.append(qualified.groupBy("drop_date").agg(entity, F.count_distinct(key).alias("n_cleaned")))
        since = first_qualifying_drop(qualified, key).withColumnRenamed(f"{key}_since", "drop_date")
        counts.append(since.groupBy("drop_date").agg(entity, F.count("*").alias("n_loaded")))
    entities = F.explode(F.array(*map(F.lit, kinds))).alias("entity")
    counts.append(landing.drop_dates(spark, landing_dir).select("drop_date", entities))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("drop_date", "entity")
    per_run = merged.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_read", "n_cleaned", "n_loaded")])
    so_far = F.sum("n_loaded").over(Window.partitionBy("entity").orderBy("drop_date"))
    loaded = F.when(F.col("entity") == "orders", F.col("n_loaded")).otherwise(so_far)
    return (
        per_run.withColumn("n_loaded", loaded)
        .join(guards.select("drop_date", "passed"), "drop_date", "left")
        .select(
            F.to_date("drop_date").alias("drop_date"),
            "entity",
            "n_read",
            "n_cleaned",
            F.when(F.col("passed"), F.col("n_loaded")).otherwise(0).alias("n_loaded"),
        )
    )


_DIMENSION_RUNS = """
  SELECT a.drop_date, '{kind}' AS entity, (SELECT count(*) FROM {record}_records r WHERE r.drop_date = a.drop_date) AS n_read,
         (SELECT count(DISTINCT {record}_id) FROM {kind}_q q WHERE q.drop_date = a.drop_date AND {rule}) AS n_cleaned,
         (SELECT count(DISTINCT {record}_id) FROM {kind}_q q WHERE q.drop_date <= a.drop_date AND {rule}) AS n_loaded
  FROM all_drops a"""

DAILY_INGEST_AUDIT_SQL = with_silver(
    """
SELECT CAST(r.drop_date AS DATE) AS drop_date, entity, n_read, n_cleaned, CASE WHEN g.passed THEN r.n_loaded ELSE 0 END AS n_loaded
FROM runs r LEFT JOIN guards g ON g.drop_date = CAST(r.drop_date AS DATE)
""",
    GUARDS_CTE
    + """,
all_drops AS (
  SELECT drop_date FROM order_records UNION SELECT drop_date FROM seller_records
  UNION SELECT drop_date FROM product_records UNION SELECT drop_date FROM customer_records),
runs AS (
  SELECT a.drop_date, 'orders' AS entity, (SELECT count(*) FROM order_records r WHERE r.drop_date = a.drop_date) AS n_read,
         coalesce(g.n_valid, 0) AS n_cleaned, coalesce(g.n_loaded, 0) AS n_loaded
  FROM all_drops a LEFT JOIN guard_counts g USING (drop_date) UNION ALL"""
    + " UNION ALL".join(
        _DIMENSION_RUNS.format(kind=f"{record}s", record=record, rule=rule)
        for record, rule in (("seller", "TRUE"), ("product", "(_price IS NULL OR _price >= 0)"), ("customer", "TRUE"))
    )
    + ")",
)


# ------------------------------------------------------------ daily ingest


def check_guards(firsts: DataFrame, n_loaded: int, day: str) -> int:
    """Raise ``BatchGuardError`` when a guard of the drop fails; returns the number of valid orders.

    ``firsts`` are the drop's valid orders, one row each, and ``n_loaded`` of them pass the key check.
    """
    future = F.count_if(F.col("order_date") > F.lit(day).cast("date"))
    n_valid, n_future = firsts.agg(F.count("*"), future).first()
    if n_valid == 0:
        raise BatchGuardError(f"drop {day}: no valid order")
    if n_future > 0:
        raise BatchGuardError(f"drop {day}: {n_future} order(s) dated after the drop")
    if n_loaded == 0:
        raise BatchGuardError(f"drop {day}: no order survives the key check")
    return n_valid


def _merged_up_to(spark: SparkSession, lake_path: str, day: str) -> str | None:
    """The drop before ``day`` up to which the lake's dimensions are complete; None if they must be rebuilt."""
    state = lake.read_existing(spark, f"{lake_path}/dimensions_as_of")
    as_of = state and state.first()[0]
    return as_of if as_of and as_of < day else None


def _stage_dimensions(spark: SparkSession, bronze_path: str, lake_path: str, day: str) -> dict[str, DataFrame]:
    """Silver dimensions as of drop ``day``, staged."""
    since = _merged_up_to(spark, lake_path, day)
    envelopes = bronze.read_envelopes(spark, bronze_path).where(F.col("drop_date") <= day)
    if since:
        envelopes = envelopes.where(F.col("drop_date") > since)
    dims = {}
    for kind in DIMENSIONS:
        existing = lake.read_existing(spark, f"{lake_path}/{kind}") if since else None
        dims[kind] = lake.stage(merge_dimension(existing, bronze.unpack(envelopes, kind), kind), lake_path, kind)
    return dims


def _stage_orders(
    spark: SparkSession, lake_path: str, fresh: DataFrame, superseded: DataFrame, cleared: tuple[dt.date, ...] = ()
) -> list[dt.date]:
    """Stage the new contents of all order dates that change, and return these dates.

    ``fresh`` rows come in. Rows of orders in ``superseded`` go, whatever their date, and so
    do all rows of the ``cleared`` dates.
    """
    dates = fresh.select("order_date")
    existing = lake.read_existing(spark, f"{lake_path}/orders")
    if existing is not None:
        ids = superseded.select("order_id")
        dates = dates.union(existing.join(ids, "order_id", "left_semi").select("order_date"))
    touched = sorted({r[0] for r in dates.distinct().collect()} | {*cleared})
    if existing is not None:
        others = existing.where(F.col("order_date").isin([d for d in touched if d not in cleared]))
        fresh = fresh.unionByName(others.select(*cleaning.ORDER_COLUMNS).join(ids, "order_id", "left_anti"))
    lake.stage(fresh, lake_path, "orders")
    return touched


def run_daily_ingest(spark: SparkSession, bronze_path: str, lake_path: str, day: str) -> dict[str, int]:
    """Bronze to Silver for drop ``day``: guard, reload the orders, replace the dimensions.

    The kept orders replace everything dated ``day`` and all earlier versions of themselves.
    The dimensions of an earlier run are merged with the envelopes landed since; without
    one, and when ``day`` has been run before, they are rebuilt from all envelopes up to
    ``day``, so that corrected ones take effect. The tables change together, after the guards.

    Returns how many records of the drop were read and cleaned, and how many rows each
    table got (for orders: how many were kept), and writes these counts to an audit table.
    """
    lake.finish_change(spark, lake_path)
    envelope = bronze.read_envelopes(spark, bronze_path, [day])
    records = {kind: bronze.unpack(envelope, kind) for kind in bronze.ENTITIES}
    dims = _stage_dimensions(spark, bronze_path, lake_path, day)
    firsts = cleaning.first_in_drop(cleaning.valid_orders(records["orders"], exclude_after_drop=False))
    kept = cleaning.enforce_keys(firsts, dims["sellers"], dims["products"], dims["customers"])
    kept = lake.stage(kept.select(*cleaning.ORDER_COLUMNS), lake_path, "kept")
    counts = {f"{kind}_read": df.count() for kind, df in records.items()}
    counts["orders_loaded"] = kept.count()
    counts["orders_cleaned"] = check_guards(firsts, counts["orders_loaded"], day)
    for kind, (key, _, qualify, _) in DIMENSIONS.items():
        counts[f"{kind}_cleaned"] = qualify(records[kind]).select(key).distinct().count()
        counts[f"{kind}_loaded"] = dims[kind].count()

    dates = _stage_orders(spark, lake_path, kept, kept, (dt.date.fromisoformat(day),))
    lake.stage(spark.createDataFrame([(day,)], "as_of string"), lake_path, "dimensions_as_of")
    lake.change_together(spark, lake_path, [*DIMENSIONS, "dimensions_as_of"], dates)
    audit = [(*name.split("_"), n, dt.date.fromisoformat(day)) for name, n in counts.items()]
    audit = spark.createDataFrame(audit, "entity string, stage string, n_rows long, drop_date date")
    lake.overwrite_partitions(audit, f"{lake_path}/audit", "drop_date")
    return counts


def _max_passed_drop(spark: SparkSession, landing_dir: str) -> str:
    row = batch_guards(spark, landing_dir).where("passed").agg(F.max("drop_date")).first()[0]
    if row is None:
        raise BatchGuardError("no drop passes the ingest guards")
    return str(row)


def bronze_to_silver_daily(spark: SparkSession, landing_dir: str, day: str | None = None, lake_path: str | None = None) -> DataFrame:
    """Daily ingest of drop ``day`` (default: the latest drop that passes its guards).

    Lands the drop's envelope, and the dimension records that the lake's dimensions lack, in
    a Bronze store inside ``lake_path``, runs the ingest and returns the orders it loaded.
    """
    day = day or _max_passed_drop(spark, landing_dir)
    lake_path = lake_path or scratch_lake(spark, "daily")
    bronze_path, silver_path = f"{lake_path}/bronze", f"{lake_path}/silver"
    lake.finish_change(spark, silver_path)
    earlier = F.col("drop_date").between(_merged_up_to(spark, silver_path, day) or "", _previous_day(day))
    dimensions = {feed: landing.read_feed(spark, landing_dir, feed).where(earlier) for _, feed, _, _ in DIMENSIONS.values()}
    bronze.write_envelopes(bronze.envelope_slices(dimensions), bronze_path)
    land_bronze(spark, landing_dir, bronze_path, [day])
    run_daily_ingest(spark, bronze_path, silver_path, day)
    loaded = spark.read.parquet(f"{silver_path}/orders").select(*cleaning.ORDER_COLUMNS)
    return loaded.join(spark.read.parquet(f"{silver_path}/staged/kept").select("order_id"), "order_id", "left_semi")


BRONZE_TO_SILVER_DAILY_SQL = with_silver(
    """
SELECT f.order_id, f.seller_id, f.customer_id, f.product_id, f.order_date, f.quantity, f.total_amount, f.status
FROM drop_first f JOIN seller_since s USING (seller_id) JOIN product_since p USING (product_id)
     JOIN customer_since c USING (customer_id)
WHERE CAST(f.drop_date AS DATE) = (SELECT max(drop_date) FROM guards WHERE passed)
  AND s.since <= f.drop_date AND p.since <= f.drop_date AND c.since <= f.drop_date
""",
    GUARDS_CTE,
)


# ------------------------------------------------------- incremental merge

DIMENSIONS = {
    "sellers": ("seller_id", landing.SELLER_RECORDS, cleaning.qualified_sellers, cleaning.SELLER_COLUMNS),
    "products": ("product_id", landing.PRODUCT_RECORDS, cleaning.qualified_products, cleaning.PRODUCT_COLUMNS),
    "customers": ("customer_id", landing.CUSTOMER_RECORDS, cleaning.qualified_customers, cleaning.CUSTOMER_COLUMNS),
}


def merge_dimension(existing: DataFrame | None, records: DataFrame, kind: str) -> DataFrame:
    """Upsert one dimension: a new qualifying record (later drops) replaces the key's row."""
    key, _, qualify, columns = DIMENSIONS[kind]
    fresh = cleaning.pick_latest(qualify(records), key, columns + ["landing_seq"]).select(*columns)
    if existing is None:
        return fresh
    return existing.select(*columns).join(fresh.select(key), key, "left_anti").unionByName(fresh)


def _stage_landed_dimensions(spark: SparkSession, landing_dir: str, lake_path: str, as_of: str, last_drop: str) -> dict[str, DataFrame]:
    """Stage the dimensions with the records that landed after ``as_of``, up to ``last_drop``."""
    dims = {}
    for kind, (_, feed, _, _) in DIMENSIONS.items():
        landed = (F.col("drop_date") > as_of) & (F.col("drop_date") <= last_drop)
        records = landing.read_feed(spark, landing_dir, feed).where(landed)
        existing = lake.read_existing(spark, f"{lake_path}/{kind}")
        dims[kind] = lake.stage(merge_dimension(existing, records, kind), lake_path, kind)
    lake.stage(spark.createDataFrame([(max(as_of, last_drop),)], "as_of string"), lake_path, "dimensions_as_of")
    return dims


def merge_drops(
    spark: SparkSession, landing_dir: str, lake_path: str, first_drop: str | None, last_drop: str
) -> None:
    """Merge the drops ``first_drop..last_drop`` into the Silver state at ``lake_path``.

    The state holds the orders table (partitioned by order date), the three
    dimensions and ``pending``: winning records whose keys were missing, kept
    so that a dimension record landing later lets the order in. Dimension
    records are applied first: all that landed since the drop up to which the
    dimensions are complete, whether or not it brought orders. Records of the merged drops
    supersede earlier versions of their orders. Only the order dates that
    change are rewritten, and merging the same drops again changes nothing.
    All tables change together: after a stop, the next merge finds them as they
    were or completes the change.
    """
    lake.finish_change(spark, lake_path)
    pending = lake.read_existing(spark, f"{lake_path}/pending")
    upto = F.col("drop_date") <= last_drop
    merged = upto if first_drop is None else upto & (F.col("drop_date") >= first_drop)
    state = lake.read_existing(spark, f"{lake_path}/dimensions_as_of")
    as_of = state.first()[0] if state is not None and pending is not None else ""
    dims = _stage_landed_dimensions(spark, landing_dir, lake_path, as_of, last_drop)

    candidates = cleaning.winning_valid_orders(landing.order_records(spark, landing_dir).where(merged))
    candidates = candidates.select(F.lit(True).alias("landed"), *cleaning.ORDER_COLUMNS)
    if pending is not None:
        waiting = pending.select(F.lit(False).alias("landed"), *cleaning.ORDER_COLUMNS)
        row = F.max(F.struct("landed", *cleaning.ORDER_COLUMNS)).alias("row")
        candidates = candidates.unionByName(waiting).groupBy("order_id").agg(row).select("row.*")
    flagged = cleaning.with_key_flags(candidates, dims["sellers"], dims["products"], dims["customers"])
    flagged = lake.stage(flagged, lake_path, "candidates")
    passes = F.col("has_seller") & F.col("has_product") & F.col("has_customer")
    dates = _stage_orders(spark, lake_path, flagged.where(passes).select(*cleaning.ORDER_COLUMNS), flagged.where("landed"))
    lake.stage(flagged.where(~passes).select(*cleaning.ORDER_COLUMNS), lake_path, "pending")
    lake.change_together(spark, lake_path, [*DIMENSIONS, "pending", "dimensions_as_of"], dates)


def silver_backfill(
    spark: SparkSession,
    landing_dir: str,
    first_drop: str | None = None,
    last_drop: str | None = None,
    lake_path: str | None = None,
    chunks: int = 2,
) -> DataFrame:
    """Rebuild Silver for drops ``first_drop..last_drop`` (default: all) in ``chunks`` consecutive merges.

    Drops count even if they hold dimension records only. Any split gives the same tables.
    Records dated after their drop are left out and written to an
    ``after_drop`` report beside the tables. Returns the orders table.
    """
    landed = [r.drop_date for r in landing.drop_dates(spark, landing_dir).orderBy("drop_date").collect()]
    drops = [d for d in landed if (first_drop is None or d >= first_drop) and (last_drop is None or d <= last_drop)]
    lake_path = lake_path or scratch_lake(spark, "backfill")
    size = max(1, -(-len(drops) // max(1, chunks)))
    for i in range(0, len(drops), size):
        part = drops[i : i + size]
        merge_drops(spark, landing_dir, lake_path, part[0], part[-1])
    if drops:
        typed = cleaning.typed_orders(
            landing.order_records(spark, landing_dir).where(F.col("drop_date").between(drops[0], drops[-1]))
        )
        lake.replace_table(typed.where(F.col("reason") == "after_drop").drop("reason"), f"{lake_path}/after_drop")
    return spark.read.parquet(f"{lake_path}/orders").select(*cleaning.ORDER_COLUMNS)


SILVER_BACKFILL_SQL = with_silver("SELECT * FROM silver_orders")


def order_merge_incremental(spark: SparkSession, landing_dir: str, day: str | None = None, lake_path: str | None = None) -> DataFrame:
    """Build Silver from the drops before ``day`` (default: the last drop), merge ``day`` into it, return the orders."""
    day = day or _last_drop(spark, landing_dir)
    lake_path = lake_path or scratch_lake(spark, "merge")
    merge_drops(spark, landing_dir, lake_path, None, _previous_day(day))
    merge_drops(spark, landing_dir, lake_path, day, day)
    return spark.read.parquet(f"{lake_path}/orders").select(*cleaning.ORDER_COLUMNS)


ORDER_MERGE_INCREMENTAL_SQL = with_silver("SELECT * FROM silver_orders")


def dimension_merge_incremental(spark: SparkSession, landing_dir: str, day: str | None = None, lake_path: str | None = None) -> DataFrame:
    """Dimensions from the drops before ``day`` (default: the last that brought any), then ``day``'s records merged.

    Returns the customers. The three tables change together, and merging a drop again changes nothing.
    """
    feeds = [landing.read_feed(spark, landing_dir, feed).select("drop_date") for _, feed, _, _ in DIMENSIONS.values()]
    day = day or reduce(DataFrame.union, feeds).agg(F.max("drop_date")).first()[0]
    lake_path = lake_path or scratch_lake(spark, "dim-merge")
    for last_drop in (_previous_day(day), day):
        lake.finish_change(spark, lake_path)
        state = lake.read_existing(spark, f"{lake_path}/dimensions_as_of")
        _stage_landed_dimensions(spark, landing_dir, lake_path, state.first()[0] if state is not None else "", last_drop)
        lake.change_together(spark, lake_path, [*DIMENSIONS, "dimensions_as_of"], [])
    return spark.read.parquet(f"{lake_path}/customers").select(*cleaning.CUSTOMER_COLUMNS)


DIMENSION_MERGE_INCREMENTAL_SQL = with_silver("SELECT * FROM silver_customers")


def date_partition_reload(spark: SparkSession, landing_dir: str, day: str | None = None, lake_path: str | None = None) -> DataFrame:
    """Write Silver orders by order date, reload ``day`` (default: the latest order date) with no rows, return the table."""
    orders = silver(spark, landing_dir).orders
    day = day or str(orders.agg(F.max("order_date")).first()[0])
    lake_path = lake_path or scratch_lake(spark, "reload")
    path = f"{lake_path}/orders"
    lake.overwrite_partitions(orders, path)
    lake.reload_dates(spark, orders.limit(0), path, "order_date", [day])
    return spark.read.parquet(path).select(*cleaning.ORDER_COLUMNS)


DATE_PARTITION_RELOAD_SQL = with_silver(
    "SELECT * FROM silver_orders WHERE order_date <> (SELECT max(order_date) FROM silver_orders)"
)
