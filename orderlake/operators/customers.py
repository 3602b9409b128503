"""Customer analytics: metrics, modal country, profile, country and monthly
KPIs, interquartile outliers and the top countries.

"Revenue" here counts orders of every status (cancelled and pending too).
Global scalars (the latest order date, the spend median, quartiles) are
computed once and joined back as one broadcast row or a literal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parsing import money
from orderlake.operators import versions
from orderlake.operators.quantiles import exact_median, exact_quantiles
from orderlake.session import require_checkpoint_dir

PROFILE_COLUMNS = [
    "customer_id",
    "email",
    "city",
    "signup_date",
    "country",
    "total_spend",
    "purchase_frequency",
    "avg_order_value",
    "unique_products",
    "recency",
    "tenure",
    "total_quantity",
    "avg_quantity_per_order",
    "high_value_customer",
]
METRICS = [
    "total_spend",
    "purchase_frequency",
    "avg_order_value",
    "unique_products",
    "recency",
    "total_quantity",
    "avg_quantity_per_order",
]


def latest_order_date(orders: DataFrame) -> DataFrame:
    """One row ``last_order_date``: the latest order date over all orders."""
    return orders.agg(F.max("order_date").alias("last_order_date"))


def _metric_columns() -> list[Column]:
    """The customer metrics from the sums over a customer's orders; NULL means and recency without orders."""
    orders = F.nullif("purchase_frequency", F.lit(0))
    return [
        money(F.col("_spend")).alias("total_spend"),
        F.col("purchase_frequency"),
        (F.col("_spend").cast("double") / orders).alias("avg_order_value"),
        F.col("unique_products"),
        F.datediff("last_order_date", "_last").alias("recency"),
        F.col("total_quantity"),
        (F.col("total_quantity") / orders).cast("double").alias("avg_quantity_per_order"),
    ]


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Per customer with orders: spend, orders, mean order value, products, recency, quantities.

    Silver orders hold one row per order, so counting rows counts orders.
    """
    per = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("_spend"),
        F.count(F.lit(1)).alias("purchase_frequency"),
        F.countDistinct("product_id").alias("unique_products"),
        F.max("order_date").alias("_last"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )
    return per.crossJoin(F.broadcast(latest_order_date(orders))).select("customer_id", *_metric_columns())


def with_seller_country(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach the seller's country."""
    return orders.join(sellers.select("seller_id", "country"), "seller_id", "left")


def customer_modal_country(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """The seller country each customer ordered from most; ties go to the smallest value."""
    counted = (
        with_seller_country(orders, sellers)
        .where(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counted.groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "country")).alias("_b"))
    return best.select("customer_id", F.col("_b.country").alias("country"))


def _profile_columns() -> list[Column]:
    """The profile's columns but for the flag; a customer without orders has 0 in every metric."""
    zero = {
        "total_spend": F.lit(0).cast("decimal(18,2)"),
        "purchase_frequency": F.lit(0).cast("long"),
        "avg_order_value": F.lit(0.0),
        "unique_products": F.lit(0).cast("long"),
        "recency": F.lit(0),
        "total_quantity": F.lit(0).cast("long"),
        "avg_quantity_per_order": F.lit(0.0),
    }
    return [
        *map(F.col, ("customer_id", "email", "city", "signup_date", "country")),
        *[F.coalesce(F.col(m), zero[m]).alias(m) for m in METRICS[:5]],
        F.datediff("last_order_date", "signup_date").alias("tenure"),
        *[F.coalesce(F.col(m), zero[m]).alias(m) for m in METRICS[5:]],
    ]


def profile_base(customers: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customer profile without the high-value flag."""
    metrics = customer_metrics(orders)
    modal = customer_modal_country(orders, sellers)
    joined = customers.join(metrics, "customer_id", "left").join(modal, "customer_id", "left")
    return joined.crossJoin(F.broadcast(latest_order_date(orders))).select(*_profile_columns())


def flag_above(df: DataFrame, column: str, threshold: float | None, name: str) -> DataFrame:
    """``name`` = 1 when ``column`` is strictly above ``threshold``, else 0."""
    if threshold is None:
        return df.withColumn(name, F.lit(0))
    return df.withColumn(name, (F.col(column).cast("double") > F.lit(float(threshold))).cast("int"))


def customer_profile(customers: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per customer with metrics (0 without orders), tenure and the high-value flag.

    The flag compares total spend with the exact median over all profile rows,
    computed by distributed selection; the base profile is checkpointed for the
    passes that selection makes.
    """
    require_checkpoint_dir(orders.sparkSession)
    base = profile_base(customers, orders, sellers).checkpoint()
    median = exact_median(base, "total_spend")
    return flag_above(base, "total_spend", median, "high_value_customer").select(*PROFILE_COLUMNS)


def _metric_changes(orders: DataFrame, run_dates: list[str]) -> DataFrame:
    """What each run date changed in the sums over a customer's orders, from the versions of the orders.

    ``last_kept`` is the latest date of the orders that came and stay, ``last_passing`` that of
    the versions that hold at the run date and end later.
    """
    change = F.col("change")
    by_product = (
        versions.run_date_changes(orders, run_dates)
        .groupBy("customer_id", "product_id", "run_date")
        .agg(
            F.sum(change).alias("n"),
            F.sum(F.col("total_amount") * change).alias("spend"),
            F.sum(F.col("quantity").cast("long") * change).alias("quantity"),
            F.max(F.when(F.col("lasts"), F.col("order_date"))).alias("last_kept"),
            F.max(F.when(change == 0, F.col("order_date"))).alias("last_passing"),
        )
    )
    held = F.sum("n").over(Window.partitionBy("customer_id", "product_id").orderBy("run_date"))
    products = (held > 0).cast("int") - (held > F.col("n")).cast("int")
    return (
        by_product.withColumn("products", products)
        .groupBy("customer_id", "run_date")
        .agg(*[F.sum(c).alias(c) for c in ("n", "spend", "quantity", "products")],
             *[F.max(c).alias(c) for c in ("last_kept", "last_passing")])
    )


def _country_changes(orders: DataFrame, sellers: DataFrame, run_dates: list[str]) -> DataFrame:
    """Per customer and run date the most frequent seller country among counts that came then.

    ``most_kept`` is taken over the counts that never fall again, so the best one up to a run
    date still holds there; ``most_passing`` over those that fall later, at each run date that
    they hold. Both are a struct that is smallest for the most orders, then the smallest country.
    """
    span = {"known_from": F.greatest("known_from", "_from"), "known_until": F.least("known_until", "_until")}
    countries = versions.country_versions(sellers).withColumnsRenamed({"known_from": "_from", "known_until": "_until"})
    placed = (
        orders.select("customer_id", "seller_id", "known_from", "known_until")
        .join(countries.where("country IS NOT NULL"), "seller_id")
        .select("customer_id", "country", *[c.alias(name) for name, c in span.items()])
    )
    by_time = Window.partitionBy("customer_id", "country").orderBy("run_date")
    counts = (
        versions.run_date_changes(placed, run_dates)
        .groupBy("customer_id", "country", "run_date")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .withColumn("n", F.sum("change").over(by_time))
        .withColumn("fewest_later", F.min("n").over(by_time.rowsBetween(1, Window.unboundedFollowing)))
        .withColumn("known_until", F.when(F.col("fewest_later") < F.col("n"), F.lead("run_date").over(by_time)))
        .where("n > 0")
    )
    most = F.struct((-F.col("n")).alias("neg_n"), "country")
    return (
        versions.run_date_changes(counts.select("customer_id", most.alias("most"), F.col("run_date").alias("known_from"), "known_until"), run_dates)
        .groupBy("customer_id", "run_date")
        .agg(F.min(F.when(F.col("lasts"), F.col("most"))).alias("most_kept"),
             F.min(F.when(F.col("change") == 0, F.col("most"))).alias("most_passing"))
    )


def profile_snapshots(customers: DataFrame, orders: DataFrame, sellers: DataFrame, run_dates: list[str]) -> DataFrame:
    """The customer profile at every run date, with that date's own median, from the versions of the three tables.

    An order counts once, at the run date that brings it, and is carried on from there by
    running sums over the customer's snapshots, so the work follows the orders and the
    snapshots' rows, not the orders times the run dates.
    """
    require_checkpoint_dir(orders.sparkSession)
    key = ["customer_id", "run_date"]
    known = versions.at_run_dates(customers, run_dates)
    known = known.join(_metric_changes(orders, run_dates), key, "left").join(_country_changes(orders, sellers, run_dates), key, "left")
    by_time = Window.partitionBy("customer_id").orderBy("run_date")
    so_far = lambda column: F.coalesce(F.sum(column).over(by_time), F.lit(0))
    base = known.select(
        *key,
        "email",
        "city",
        "signup_date",
        F.least(F.min("most_kept").over(by_time), "most_passing")["country"].alias("country"),
        so_far("spend").alias("_spend"),
        so_far("n").alias("purchase_frequency"),
        so_far("products").alias("unique_products"),
        F.greatest(F.max("last_kept").over(by_time), "last_passing").alias("_last"),
        so_far("quantity").alias("total_quantity"),
    ).checkpoint()
    last = base.groupBy("run_date").agg(F.max("_last").alias("last_order_date"))
    base = base.join(F.broadcast(last), "run_date")
    base = base.select("run_date", "customer_id", "email", "city", "signup_date", "country", "last_order_date", *_metric_columns())
    base = base.select("run_date", *_profile_columns())
    medians = F.lit(None).cast("double")
    for (day,) in base.select("run_date").distinct().collect():
        on_day = F.col("run_date") == F.lit(day)
        medians = F.when(on_day, F.lit(exact_median(base.where(on_day), "total_spend"))).otherwise(medians)
    high = F.coalesce((F.col("total_spend").cast("double") > medians).cast("int"), F.lit(0))
    return base.withColumn("high_value_customer", high).select("run_date", *PROFILE_COLUMNS)


def approx_high_value_flag(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """High-value flag with the spend median from a rank-bounded sketch (error n / accuracy)."""
    median = profile.agg(F.percentile_approx(F.col("total_spend").cast("double"), 0.5, accuracy).alias("m")).first().m
    flagged = flag_above(profile, "total_spend", median, "high_value_customer")
    return flagged.select(
        "customer_id",
        "total_spend",
        "high_value_customer",
        F.lit(median).cast("double").alias("median_used"),
    )


def kpi_country_by_customer(profile: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Country KPIs from the profile, one row per non-NULL country."""
    return (
        profile.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            money(F.sum("total_spend")).alias("total_revenue"),
            F.avg("avg_order_value").alias("avg_order_value"),
            F.avg(F.col("recency").cast("double")).alias("avg_recency_days"),
            (F.avg((F.col("high_value_customer") == 1).cast("double")) * 100).alias("pct_high_value"),
        )
        .withColumn("run_date", F.lit(str(run_date)).cast("date"))
    )


def kpi_country_by_seller(orders: DataFrame, sellers: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Country KPIs by seller country: distinct customers, revenue, mean amount."""
    return (
        with_seller_country(orders, sellers)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.countDistinct("customer_id").alias("n_customers"),
            money(F.sum("total_amount")).alias("total_revenue"),
            (F.sum("total_amount").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        )
        .select(
            "country",
            "n_customers",
            "total_revenue",
            "avg_order_value",
            F.lit(0.0).alias("avg_recency_days"),
            F.lit(0.0).alias("pct_high_value"),
            F.lit(str(run_date)).cast("date").alias("run_date"),
        )
    )


def kpi_monthly(orders: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Orders, customers and revenue per calendar month of order date.

    Silver orders hold one row per ``order_id``, so counting rows counts
    distinct orders without a second distinct aggregation.
    """
    out = (
        orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.countDistinct("customer_id").alias("n_customers"),
            money(F.sum("total_amount")).alias("total_revenue"),
        )
    )
    if run_date is not None:
        out = out.withColumn("run_date", F.lit(str(run_date)).cast("date"))
    return out


def approx_distinct_monthly(orders: DataFrame, log_buckets: int = 15) -> DataFrame:
    """Monthly distinct orders and customers from HyperLogLog sketches of 2 ** ``log_buckets`` buckets.

    Such a sketch keeps the hashes themselves while they are few, so counts of up to
    a few hundred are exact; large ones carry a relative error of about 0.6 %.
    Revenue is exact.
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, log_buckets))
    return orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        distinct("order_id").alias("approx_orders"),
        distinct("customer_id").alias("approx_customers"),
        money(F.sum("total_amount")).alias("total_revenue"),
    )


def iqr_fence(df: DataFrame, column: str, k: float = 1.5) -> float | None:
    """Upper interquartile fence Q3 + k (Q3 - Q1), exact quartiles."""
    q1, q3 = exact_quantiles(df, column, [0.25, 0.75])
    if q1 is None:
        return None
    return q3 + k * (q3 - q1)


def iqr_outliers(df: DataFrame, column: str, anomaly_type: str, k: float = 1.5) -> DataFrame:
    """Rows strictly above the upper fence of ``column``, with the fence."""
    fence = iqr_fence(df, column, k)
    value = F.col(column).cast("double")
    if fence is None:
        return df.sparkSession.createDataFrame(
            [], "customer_id string, anomaly_type string, metric_value double, threshold_value double"
        )
    return df.where(value > F.lit(fence)).select(
        "customer_id",
        F.lit(anomaly_type).alias("anomaly_type"),
        value.alias("metric_value"),
        F.lit(fence).cast("double").alias("threshold_value"),
    )


def customer_anomalies(profile: DataFrame, detected_at: dt.datetime | str) -> DataFrame:
    """Spend and mean-order-value outliers, stacked and stamped with ``detected_at``."""
    spend = iqr_outliers(profile, "total_spend", "total_spend_outlier")
    aov = iqr_outliers(profile, "avg_order_value", "avg_order_value_outlier")
    return spend.unionByName(aov).withColumn("detected_at", F.lit(str(detected_at)).cast("timestamp_ntz"))


def approx_spend_outliers(profile: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Total-spend outliers with sketch quartiles (rank error n / accuracy)."""
    q = profile.agg(
        F.percentile_approx(F.col("total_spend").cast("double"), [0.25, 0.75], accuracy).alias("q")
    ).first().q
    value = F.col("total_spend").cast("double")
    if q is None:
        return profile.sparkSession.createDataFrame([], "customer_id string, metric_value double, threshold_value double")
    fence = q[1] + k * (q[1] - q[0])
    return profile.where(value > F.lit(fence)).select(
        "customer_id", value.alias("metric_value"), F.lit(fence).cast("double").alias("threshold_value")
    )


def top_countries(profile: DataFrame, n: int = 10) -> DataFrame:
    """Countries by summed spend, keeping every group with fewer than n strictly larger.

    Ranking runs over the already grouped rows (one per country), so the
    unpartitioned window sees only the number of distinct countries.
    """
    totals = profile.groupBy("country").agg(money(F.sum("total_spend")).alias("total_revenue"))
    ranked = totals.withColumn("_rank", F.rank().over(Window.orderBy(F.desc("total_revenue"))))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by first-order month (cohort) and months since it, counting those who ordered.

    Every status counts as activity. One row per cohort and month offset with
    at least one active customer; ``cohort_size`` is the cohort's customer
    count and ``retention`` the active share. Each customer-month is reduced
    to one row before the cohort join, so a busy customer adds no skew.
    """
    month = F.trunc("order_date", "month")
    active = orders.select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    tagged = active.join(first, "customer_id")
    offset = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = tagged.groupBy("cohort", offset.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
