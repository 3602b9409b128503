"""Exploration and hypothesis tests: histograms, correlations, a simple
regression and Welch's t-test.

Each statistic is one or two aggregation passes on the executors; only the
one-row summaries reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.distributions import t_quantile, t_two_sided_p, t_two_sided_p_col
from orderlake.operators.quantiles import exact_median
from orderlake.operators.sales import is_completed

HISTOGRAM_COLUMNS = ["purchase_frequency", "recency", "tenure"]
LOG_HISTOGRAM_COLUMNS = ["total_spend", "avg_order_value"]
CORRELATION_COLUMNS = [
    "total_spend",
    "purchase_frequency",
    "avg_order_value",
    "unique_products",
    "recency",
    "tenure",
    "total_quantity",
]


def _long_values(df: DataFrame, columns: list[str], log10: bool) -> DataFrame:
    """Stack the columns into (column_name, x), non-NULL values only (log10 of positives)."""
    items = []
    for c in columns:
        v = F.col(c).cast("double")
        if log10:
            v = F.when(v > 0, F.log10(v))
        items.append(F.struct(F.lit(c).alias("column_name"), v.alias("x")))
    return df.select(F.explode(F.array(*items)).alias("_v")).select("_v.column_name", "_v.x").where(F.col("x").isNotNull())


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 30, log10: bool = False) -> DataFrame:
    """Equal-width bins centred on the minimum and the maximum, closed on the right.

    With w = (max - min) / (bins - 1), bin i covers
    (min - w/2 + i w, min + w/2 + i w]; every bin is listed, empty ones with
    n = 0. A constant column gives one bin with lo = hi = the value.
    """
    columns = columns or HISTOGRAM_COLUMNS
    values = _long_values(df, columns, log10)
    stats = values.groupBy("column_name").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = stats.withColumn("nb", F.when(F.col("mx") > F.col("mn"), F.lit(bins)).otherwise(F.lit(1)))
    stats = stats.withColumn("w", F.when(F.col("nb") > 1, (F.col("mx") - F.col("mn")) / F.lit(bins - 1)).otherwise(F.lit(0.0)))
    stats = F.broadcast(stats)  # one row per column
    # One division of whole numbers, so that a whole value on an edge stays in the bin it closes.
    spread = F.col("mx") - F.col("mn")
    raw_bin = F.ceil(((F.col("x") - F.col("mn")) * (2 * (bins - 1)) - spread) / (2 * spread))
    binned = values.join(stats, "column_name").select(
        "column_name",
        F.when(F.col("nb") == 1, F.lit(0))
        .otherwise(F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = stats.crossJoin(spark.range(bins).select(F.col("id").cast("int").alias("bin"))).where(F.col("bin") < F.col("nb"))
    lo = F.col("mn") - F.col("w") / 2 + F.col("bin") * F.col("w")
    hi = F.col("mn") + F.col("w") / 2 + F.col("bin") * F.col("w")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        F.when(F.col("nb") == 1, F.col("mn")).otherwise(lo).alias("lo"),
        F.when(F.col("nb") == 1, F.col("mx")).otherwise(hi).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def log_histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 50) -> DataFrame:
    """``histogram`` of log10 of the strictly positive values."""
    return histogram(df, columns or LOG_HISTOGRAM_COLUMNS, bins, log10=True)


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations in one pass, NULL for zero variance.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` uses only rows where both values
    are present; ``try_divide`` turns a zero variance into NULL instead of an
    error.
    """
    columns = columns or CORRELATION_COLUMNS
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"{a}|{b}"))
    row = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"{a}|{b}" if i <= j else f"{b}|{a}"
            cells.append(F.struct(F.lit(a).alias("row_name"), F.lit(b).alias("col_name"), F.col(f"`{name}`").alias("r")))
    return row.select(F.explode(F.array(*cells)).alias("_c")).select("_c.row_name", "_c.col_name", "_c.r")


def correlation_wide(long: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The long matrix as one row per variable and one column per variable, in variable order."""
    columns = columns or CORRELATION_COLUMNS
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("row_name"))
    wide = long.groupBy("row_name").pivot("col_name", columns).agg(F.first("r"))
    return wide.orderBy(order).select("row_name", *columns)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def simple_regression(orders: DataFrame, run_date: dt.date | str) -> DataFrame:
    """OLS of total_amount on quantity over completed orders, with t-test p-values and R squared.

    Everything is computed from one aggregation row with column expressions;
    when quantity is constant the slope, its p-value and R squared are NULL
    and the intercept is the mean amount.
    """
    done = orders.where(is_completed()).select(
        F.col("quantity").cast("double").alias("x"), F.col("total_amount").cast("double").alias("y")
    )
    s = done.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    n, sxx, syy, sxy, mx, my = (F.col(c) for c in ("n", "sxx", "syy", "sxy", "mx", "my"))
    has_slope = sxx > 0
    slope = F.when(has_slope, sxy / sxx)
    intercept = F.when(has_slope, my - slope * mx).otherwise(my)
    df_fit = F.when(has_slope, n - 2).otherwise(n - 1).cast("double")
    sse = F.when(has_slope, F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))).otherwise(syy)
    s2 = F.when(df_fit > 0, sse / df_fit)
    se_slope = F.sqrt(s2 / sxx)
    se_int = F.when(has_slope, F.sqrt(s2 * (F.lit(1.0) / n + mx * mx / sxx))).otherwise(F.sqrt(s2 / n))
    r2 = F.when(has_slope & (syy > 0), sxy * sxy / (sxx * syy)).when(has_slope, F.lit(1.0))

    def p_of(est, se):
        t = F.try_divide(est, se)
        return F.when(se == 0, F.when(est != 0, F.lit(0.0))).otherwise(t_two_sided_p_col(t, df_fit))

    rows = s.select(
        F.explode(
            F.array(
                F.struct(F.lit("(Intercept)").alias("variable"), intercept.alias("coefficient"), p_of(intercept, se_int).alias("p_value")),
                F.struct(
                    F.lit("quantity").alias("variable"),
                    slope.alias("coefficient"),
                    F.when(has_slope, p_of(slope, se_slope)).alias("p_value"),
                ),
            )
        ).alias("_r"),
        r2.alias("r_squared"),
    )
    return rows.select(
        "_r.variable",
        "_r.coefficient",
        "_r.p_value",
        "r_squared",
        F.lit(str(run_date)).cast("date").alias("analysis_date"),
    )


WELCH_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in ("mean_high", "mean_low", "t", "df", "p_value", "ci_low", "ci_high")]
)


def median_split(orders: DataFrame) -> tuple[DataFrame, float | None]:
    """Completed orders labelled 'Low quantity' (<= median quantity) or 'High quantity'."""
    done = orders.where(is_completed())
    median = exact_median(done, "quantity")
    group = F.when(F.col("quantity") <= F.lit(median), F.lit("Low quantity")).otherwise(F.lit("High quantity"))
    return done.withColumn("quantity_group", group), median


def welch_t_test(orders: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Welch's two-sided t-test of completed amounts, High minus Low quantity groups."""
    spark: SparkSession = orders.sparkSession
    split, median = median_split(orders)
    if median is None:
        return spark.createDataFrame([tuple([None] * 7)], WELCH_SCHEMA)
    amount = F.col("total_amount").cast("double")
    high = F.col("quantity_group") == "High quantity"
    row = split.agg(
        F.count_if(high).alias("nh"),
        F.count_if(~high).alias("nl"),
        F.avg(F.when(high, amount)).alias("mh"),
        F.avg(F.when(~high, amount)).alias("ml"),
        F.var_samp(F.when(high, amount)).alias("vh"),
        F.var_samp(F.when(~high, amount)).alias("vl"),
    ).first()
    t = df = p = lo = hi = None
    if row.nh >= 2 and row.nl >= 2:
        a, b = row.vh / row.nh, row.vl / row.nl
        se = math.sqrt(a + b)
        diff = row.mh - row.ml
        if se > 0:
            t = diff / se
            df = (a + b) ** 2 / (a * a / (row.nh - 1) + b * b / (row.nl - 1))
            p = t_two_sided_p(t, df)
            q = t_quantile(1 - (1 - confidence) / 2, df)
            lo, hi = diff - q * se, diff + q * se
    values = (row.mh, row.ml, t, df, p, lo, hi)
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in values)], WELCH_SCHEMA)
