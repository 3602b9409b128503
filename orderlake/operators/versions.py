"""Orders as they were known after each drop.

Silver changes with every drop: late orders come in, re-delivered ones replace
their older version, and an order waits until its seller, product and customer
have landed. ``order_versions`` states all of this in one table with a span of
drops per version, so that any earlier state is a filter and any change over
time a sum, without building Silver once per drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parsing import money
from orderlake.operators import cleaning
from orderlake.operators.sales import is_completed


def first_qualifying_drop(qualified: DataFrame, key: str) -> DataFrame:
    """Per key the first drop with a qualifying record, as ``<key>_since``."""
    return qualified.groupBy(key).agg(F.min("drop_date").alias(f"{key}_since"))


def order_versions(orders: DataFrame, sellers: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every version of every order that Silver held, from landed records of the four feeds.

    ``known_from`` is the first drop after which Silver holds the version and
    ``known_until`` the drop that replaces it (NULL: none yet). The window sees
    one order's deliveries, at most one a drop.
    """
    delivered = cleaning.first_in_drop(cleaning.valid_orders(orders))
    following = F.lead("drop_date").over(Window.partitionBy("order_id").orderBy("drop_date"))
    versions = delivered.withColumn("known_until", following)
    for qualified, key in (
        (cleaning.qualified_sellers(sellers), "seller_id"),
        (cleaning.qualified_products(products), "product_id"),
        (cleaning.qualified_customers(customers), "customer_id"),
    ):
        versions = versions.join(first_qualifying_drop(qualified, key), key)
    known_from = F.greatest("drop_date", "seller_id_since", "product_id_since", "customer_id_since")
    return (
        versions.withColumn("known_from", known_from)
        .where(F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until")))
        .select(*cleaning.ORDER_COLUMNS, "known_from", "known_until")
    )


def dimension_versions(qualified: DataFrame, key: str) -> DataFrame:
    """Every version of a dimension's rows, from its qualifying records, with the span of drops that it held."""
    rest = [c for c in qualified.columns if c not in (key, "drop_date", "landing_seq")]
    landed = qualified.groupBy(key, "drop_date").agg(F.min_by(F.struct(*rest), "landing_seq").alias("row"))
    following = F.lead("drop_date").over(Window.partitionBy(key).orderBy("drop_date"))
    return landed.select(key, "row.*", F.col("drop_date").alias("known_from"), following.alias("known_until"))


def at_run_dates(versions: DataFrame, run_dates: list[str]) -> DataFrame:
    """The versions that held at each run date, with ``run_date`` in place of their span."""
    held = lambda day: (F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day))
    days = F.filter(F.array(*map(F.lit, run_dates)), held)
    return versions.withColumn("run_date", F.explode(days)).drop("known_from", "known_until")


def run_date_changes(versions: DataFrame, run_dates: list[str]) -> DataFrame:
    """The versions at the run dates that bring or end them, so that sums over time count each where it held.

    ``change`` is 1 at the first run date that holds a version and -1 at the first that no
    longer does. A largest or smallest value can't be taken back like a sum, so a version that
    ends (``lasts`` is false) is also listed with a ``change`` of 0 at each run date that holds it.
    """
    days = F.array(*map(F.lit, run_dates))
    reached = lambda column: F.array_min(F.filter(days, lambda day: day >= F.col(column)))
    spans = versions.withColumns({"_first": reached("known_from"), "_after": reached("known_until")})
    held = F.filter(days, lambda day: (day >= F.col("_first")) & (day < F.col("_after")))
    at = lambda day, change: F.struct(day.alias("run_date"), F.lit(change).alias("change"))
    moments = F.concat(F.array(at(F.col("_first"), 1), at(F.col("_after"), -1)), F.transform(held, lambda day: at(day, 0)))
    return (
        spans.where("_first IS NOT NULL AND (_after IS NULL OR _first < _after)")
        .select(*versions.drop("known_from", "known_until").columns, F.col("_after").isNull().alias("lasts"), F.inline(moments))
        .where("run_date IS NOT NULL")
    )


def country_versions(sellers: DataFrame) -> DataFrame:
    """The spans over which each seller had one country, from the versions of the sellers' rows."""
    by_time = Window.partitionBy("seller_id").orderBy("known_from")
    moved = sellers.withColumn("_before", F.lag(F.struct("country")).over(by_time))
    moved = moved.where(~F.struct("country").eqNullSafe(F.col("_before")))
    return moved.select("seller_id", "country", "known_from", F.lead("known_from").over(by_time).alias("known_until"))


def order_changes(versions: DataFrame) -> DataFrame:
    """Each version twice: ``change`` is 1 at the drop that brings it and -1 at the one that replaces it."""
    moments = F.array(
        F.struct(F.col("known_from").alias("drop_date"), F.lit(1).alias("change")),
        F.struct(F.col("known_until").alias("drop_date"), F.lit(-1).alias("change")),
    )
    return versions.select(*cleaning.ORDER_COLUMNS, F.inline(moments)).where(F.col("drop_date").isNotNull())


def daily_revenue_revisions(versions: DataFrame) -> DataFrame:
    """Order count and completed revenue of each order date after every drop that changed them."""
    revenue = F.when(is_completed(), F.col("total_amount") * F.col("change")).otherwise(0)
    changed = (
        order_changes(versions)
        .groupBy("order_date", "drop_date")
        .agg(F.sum("change").alias("orders_change"), money(F.sum(revenue)).alias("revenue_change"))
        .where("orders_change != 0 OR revenue_change != 0")
    )
    by_drop = Window.partitionBy("order_date").orderBy("drop_date")
    return changed.select(
        "order_date",
        F.to_date("drop_date").alias("drop_date"),
        F.row_number().over(by_drop).alias("revision"),
        F.sum("orders_change").over(by_drop).alias("total_orders"),
        money(F.sum("revenue_change").over(by_drop)).alias("total_revenue"),
        "revenue_change",
    )


def seller_settlement(versions: DataFrame, commission: str = "0.10") -> DataFrame:
    """Monthly statement per seller: sales of the month, corrections of earlier months, commission and payout.

    A statement holds what the month's drops changed, so it never moves afterwards. Orders
    are never dated after their drop, which leaves the month itself and earlier ones.
    """
    same_month = F.date_format("order_date", "yyyy-MM") == F.col("year_month")
    amount = F.col("total_amount") * F.col("change")
    totals = (
        order_changes(versions.where(is_completed()))
        .withColumn("year_month", F.substring("drop_date", 1, 7))
        .groupBy("seller_id", "year_month")
        .agg(
            money(F.sum(F.when(same_month, amount).otherwise(0))).alias("sales"),
            money(F.sum(F.when(same_month, 0).otherwise(amount))).alias("corrections"),
        )
        .where("sales != 0 OR corrections != 0")
    )
    due = F.col("sales") + F.col("corrections")
    return totals.withColumn("commission", money(due * F.lit(commission).cast("decimal(3,2)"))).withColumn(
        "payout", money(due - F.col("commission"))
    )
