"""Gold jobs: the scheduled customer analytics run, the daily sales run, the
model tables and the dashboard's reads of them.

Gold tables keyed by run date are written with ``write_by_run_date``: only
the run dates present in the new rows are replaced, older runs are kept and
an empty frame changes nothing. Tables reloaded by order date use static
partition overwrite, so an empty reload clears the date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators import customers as cust_ops
from orderlake.operators import sales as sales_ops
from orderlake.operators import stats as stat_ops
from orderlake.operators.ordering import with_global_position
from orderlake.plans import models as model_plans
from orderlake.plans.common import profile, run_stamp, scratch_lake, silver, written_silver
from orderlake.plans.sql_text import with_silver
from orderlake.sources import lake

SUMMARY_SCHEMA = "table_name string, n_rows bigint"


def write_by_run_date(df: DataFrame, path: str, run_date_col: str = "run_date", replace_all: bool = False) -> None:
    """Replace the run dates present in ``df`` and keep the others; ``replace_all`` replaces the table."""
    if replace_all or run_date_col not in df.columns:
        lake.replace_table(df, path)
        return
    lake.overwrite_partitions(df, path, run_date_col)


def _summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).select(F.lit(name).alias("table_name")) for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))


def customer_analytics_job(
    spark: SparkSession,
    landing_dir: str,
    run_date: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    lake_path: str | None = None,
) -> DataFrame:
    """Profile, country and monthly KPIs, customer outliers, exploration tables and both models, written by run date.

    Returns the row count of every table written, read back from the lake.
    """
    stamp_date, stamp_ts = run_stamp(spark, landing_dir)
    run_date = str(run_date or stamp_date)
    run_ts = run_ts or stamp_ts
    lake_path = lake_path or scratch_lake(spark, "gold")
    folder = written_silver(spark, landing_dir, lake_path)
    s = silver(spark, folder)
    prof = profile(spark, folder)
    coefficients, metrics = model_plans.model_tables(spark, folder, run_date, prof)
    paths = {name: f"{lake_path}/{name}" for name in (
        "kpi_country", "kpi_monthly", "customer_anomalies", "top_countries", "histogram", "log_histogram",
        "correlation", "model_coefficients", "model_metrics",
    )}
    write_by_run_date(cust_ops.kpi_country_by_seller(s.orders, s.sellers, run_date), paths["kpi_country"])
    write_by_run_date(cust_ops.kpi_monthly(s.orders, run_date), paths["kpi_monthly"])
    write_by_run_date(cust_ops.customer_anomalies(prof, run_ts), paths["customer_anomalies"], replace_all=True)
    lake.replace_table(cust_ops.top_countries(prof), paths["top_countries"])
    lake.replace_table(stat_ops.histogram(prof), paths["histogram"])
    lake.replace_table(stat_ops.log_histogram(prof), paths["log_histogram"])
    corr = stat_ops.correlation_matrix(prof)
    lake.replace_table(corr, paths["correlation"])
    stat_ops.write_single_csv(stat_ops.correlation_wide(corr), f"{lake_path}/correlation_csv")
    write_by_run_date(coefficients, paths["model_coefficients"])
    write_by_run_date(metrics, paths["model_metrics"])
    return _summary(spark, paths)


def daily_sales_job(spark: SparkSession, landing_dir: str, day: dt.date | str | None = None, lake_path: str | None = None) -> DataFrame:
    """Revenue, seller ranking, category sales, revenue-drop flags and the regression for order date ``day``.

    ``day`` defaults to the latest order date. Each table's ``day`` partition
    is reloaded; the revenue-drop baselines use the whole history before the
    date filter. Returns the row count of every table written.
    """
    s = silver(spark, landing_dir)
    day = str(day or s.orders.agg(F.max("order_date")).first()[0])
    lake_path = lake_path or scratch_lake(spark, "daily-sales")
    on_day = F.col("order_date") == F.lit(day).cast("date")
    sales = sales_ops.seller_daily_sales(s.orders)
    tables = {
        "revenue_analysis": (sales_ops.daily_revenue(s.orders, day), "order_date"),
        "seller_analysis": (sales_ops.seller_daily_rank(sales.where(on_day), s.sellers), "order_date"),
        "category_analysis": (sales_ops.category_daily_sales(s.orders.where(on_day), s.products), "order_date"),
        "anomaly_results": (sales_ops.revenue_drop_anomalies(sales).where(on_day), "order_date"),
        "regression_results": (stat_ops.simple_regression(s.orders, day), "analysis_date"),
    }
    paths = {}
    for name, (df, col) in tables.items():
        paths[name] = f"{lake_path}/{name}"
        lake.reload_dates(spark, df, paths[name], col, [day])
    return _summary(spark, paths)


def model_results(
    spark: SparkSession,
    landing_dir: str,
    run_date: dt.date | str | None = None,
    lake_path: str | None = None,
    prof: DataFrame | None = None,
) -> DataFrame:
    """Write both models' coefficients and metrics for the run date; return the coefficient table read back.

    ``prof`` is the customer profile where it has been built before.
    """
    run_date = str(run_date or run_stamp(spark, landing_dir)[0])
    lake_path = lake_path or scratch_lake(spark, "models")
    coefficients, metrics = model_plans.model_tables(spark, landing_dir, run_date, prof)
    write_by_run_date(coefficients, f"{lake_path}/model_coefficients")
    write_by_run_date(metrics, f"{lake_path}/model_metrics")
    return spark.read.parquet(f"{lake_path}/model_coefficients").where(F.col("run_date") == F.lit(run_date).cast("date")).select(
        "model_name", "term", "estimate", "std_error", "statistic", "p_value", "run_date"
    )


def latest_run(df: DataFrame, run_date_col: str = "run_date") -> DataFrame:
    """Rows of the table's greatest run date (taken over the whole table)."""
    latest = df.agg(F.max(run_date_col).alias(run_date_col))
    return df.join(F.broadcast(latest), run_date_col, "left_semi")


# Headline metrics of the model dashboard and the decimals they are shown with.
HEADLINE_METRICS = {"auc": 3, "r_squared": 3, "rmse": 2}


def metric_lookup(metrics: DataFrame, names: dict[str, int] | None = None) -> DataFrame:
    """First case-insensitive match of each headline metric in the latest run, rounded; absent gives NULL."""
    names = names or HEADLINE_METRICS
    latest = latest_run(metrics)
    found = latest.groupBy(F.lower("metric_name").alias("metric")).agg(
        F.min_by("metric_value", "model_name").alias("metric_value"), F.min("model_name").alias("model_name")
    )
    spark = metrics.sparkSession
    wanted = spark.createDataFrame([(k,) for k in names], "metric string")
    joined = wanted.join(F.broadcast(found), "metric", "left")
    rounded = None
    for metric, places in names.items():
        value = F.round("metric_value", places)
        cond = F.col("metric") == F.lit(metric)
        rounded = F.when(cond, value) if rounded is None else rounded.when(cond, value)
    return joined.select("metric", "model_name", "metric_value", rounded.alias("display_value"))


def latest_model_metrics(spark: SparkSession, landing_dir: str, lake_path: str | None = None) -> DataFrame:
    """Write the model tables for two run dates, then look up the headline metrics of the latest run.

    Both runs fit their models on one profile, as it covers all drops.
    """
    lake_path = lake_path or scratch_lake(spark, "model-metrics")
    last = run_stamp(spark, landing_dir)[0]
    earlier = last - dt.timedelta(days=1)
    prof = profile(spark, landing_dir)
    model_results(spark, landing_dir, earlier, lake_path, prof)
    model_results(spark, landing_dir, last, lake_path, prof)
    return metric_lookup(spark.read.parquet(f"{lake_path}/model_metrics"))


def gold_history_write(spark: SparkSession, landing_dir: str, lake_path: str | None = None) -> DataFrame:
    """Write the monthly KPIs for two run dates, rewrite the first, then write an empty frame; return the table.

    Both run dates remain, each with its own rows.
    """
    lake_path = lake_path or scratch_lake(spark, "history")
    path = f"{lake_path}/kpi_monthly"
    orders = silver(spark, landing_dir).orders
    last = run_stamp(spark, landing_dir)[0]
    first = last - dt.timedelta(days=1)
    write_by_run_date(cust_ops.kpi_monthly(orders, first), path)
    write_by_run_date(cust_ops.kpi_monthly(orders, last), path)
    write_by_run_date(cust_ops.kpi_monthly(orders, first), path)
    write_by_run_date(cust_ops.kpi_monthly(orders, first).limit(0), path)
    return spark.read.parquet(path).select("year_month", "n_orders", "n_customers", "total_revenue", "run_date")


GOLD_HISTORY_WRITE_SQL = with_silver(
    """
SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue, r.run_date
FROM silver_orders,
     (SELECT CAST(max(drop_date) AS DATE) AS run_date FROM order_records
      UNION ALL SELECT CAST(max(drop_date) AS DATE) - 1 FROM order_records) r
GROUP BY 1, r.run_date
"""
)


@dataclass(frozen=True)
class GoldTable:
    """A published table: its columns in order, its key, and whether every column must be filled."""

    columns: str
    key: tuple[str, ...] = ()
    all_required: bool = False
    keeps_runs: bool = False


_SALES = "total_orders long, revenue decimal(18,2), average_order_value decimal(18,2)"
_STATISTIC = "decimal(28,6)"

GOLD_TABLES = {
    "revenue_analysis": GoldTable(
        "order_date date, total_orders long, total_revenue decimal(18,2), average_order_value decimal(18,2), "
        "total_commission decimal(18,2)",
        ("order_date",),
    ),
    "seller_analysis": GoldTable(
        f"seller_id string, seller_name string, order_date date, {_SALES}, rank int", ("seller_id", "order_date")
    ),
    "category_analysis": GoldTable(f"category string, order_date date, {_SALES}", ("category", "order_date")),
    "anomaly_results": GoldTable(
        "anomaly_id long, order_date date, metric string, value decimal(18,2), expected_value decimal(18,2), "
        "threshold decimal(18,2), anomaly_type string, is_anomaly boolean",
        ("anomaly_id",),
    ),
    "regression_results": GoldTable(
        "variable string, coefficient double, p_value double, r_squared double, analysis_date date"
    ),
    "kpi_country": GoldTable(
        "country string, n_customers long, total_revenue decimal(18,2), avg_order_value decimal(18,2), "
        "avg_recency_days decimal(10,2), pct_high_value decimal(5,2), run_date date",
        ("country",),
        all_required=True,
    ),
    "kpi_monthly": GoldTable(
        "year_month string, n_orders long, n_customers long, total_revenue decimal(18,2), run_date date",
        ("year_month",),
        all_required=True,
    ),
    "customer_anomalies": GoldTable(
        "customer_id string, anomaly_type string, metric_value decimal(18,2), threshold_value decimal(18,2), "
        "detected_at timestamp_ntz",
        ("customer_id", "anomaly_type"),
        all_required=True,
    ),
    "model_coefficients": GoldTable(
        f"model_name string, term string, estimate {_STATISTIC}, std_error {_STATISTIC}, statistic {_STATISTIC}, "
        f"p_value {_STATISTIC}, run_date date",
        ("model_name", "term", "run_date"),
        keeps_runs=True,
    ),
    "model_metrics": GoldTable(
        f"model_name string, metric_name string, metric_value {_STATISTIC}, run_date date",
        ("model_name", "metric_name", "run_date"),
        keeps_runs=True,
    ),
}


def publish(df: DataFrame, name: str, lake_path: str) -> DataFrame:
    """Fit ``df`` to the Gold table ``name`` and write it; rows that break its rules go to ``refused/<name>``.

    A row is refused for a NULL in a key or required column, or for sharing its key with
    another row. Returns the fitted rows with a flag ``refused``.
    """
    table = GOLD_TABLES[name]
    schema = T.StructType.fromDDL(table.columns)
    refused = F.lit(False)
    for column in schema.names if table.all_required else table.key:
        refused = refused | F.col(column).isNull()
    if table.key:
        refused = refused | (F.count(F.lit(1)).over(Window.partitionBy(*table.key)) > 1)
    judged = lake.stage(lake.conform(df, schema).withColumn("refused", refused), lake_path, name)
    good, path = judged.where("NOT refused").drop("refused"), f"{lake_path}/{name}"
    if table.keeps_runs:
        write_by_run_date(good, path)
    else:
        lake.replace_table(good, path)
    lake.replace_table(judged.where("refused").drop("refused"), f"{lake_path}/refused/{name}")
    return judged


def gold_publish(
    spark: SparkSession,
    landing_dir: str,
    run_date: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    lake_path: str | None = None,
) -> DataFrame:
    """Publish the results of the sales and the customer analysis, over all order dates, as the ten Gold tables.

    Returns per table how many rows were written and how many its rules refused.
    """
    stamp_date, stamp_ts = run_stamp(spark, landing_dir)
    run_date, run_ts = str(run_date or stamp_date), run_ts or stamp_ts
    lake_path = lake_path or scratch_lake(spark, "published")
    folder = written_silver(spark, landing_dir, lake_path)
    s = silver(spark, folder)
    sales = sales_ops.seller_daily_sales(s.orders)
    prof = profile(spark, folder)
    coefficients, metrics = model_plans.model_tables(spark, folder, run_date, prof)
    results = {
        "revenue_analysis": sales_ops.daily_revenue(s.orders),
        "seller_analysis": sales_ops.seller_daily_rank(sales, s.sellers),
        "category_analysis": sales_ops.category_daily_sales(s.orders, s.products),
        "anomaly_results": sales_ops.revenue_drop_anomalies(sales),
        "regression_results": stat_ops.simple_regression(s.orders, run_date),
        "kpi_country": cust_ops.kpi_country_by_seller(s.orders, s.sellers, run_date),
        "kpi_monthly": cust_ops.kpi_monthly(s.orders, run_date),
        "customer_anomalies": cust_ops.customer_anomalies(prof, run_ts),
        "model_coefficients": coefficients,
        "model_metrics": metrics,
    }
    counts = [
        publish(df, name, lake_path).agg(
            F.lit(name).alias("table_name"), F.count_if(~F.col("refused")).alias("n_written"), F.count_if("refused").alias("n_bad")
        )
        for name, df in results.items()
    ]
    return reduce(DataFrame.union, counts)


# The dashboard's reads: the Gold table of each and the order of its rows.
GOLD_REPORTS = {
    "countries": ("kpi_country", ["total_revenue DESC", "country"]),
    "months": ("kpi_monthly", ["year_month"]),
    "anomalies": ("customer_anomalies", ["detected_at DESC", "customer_id", "anomaly_type"]),
    "coefficients": ("model_coefficients", ["run_date DESC", "model_name", "term"]),
    "metrics": ("model_metrics", ["run_date DESC", "model_name", "metric_name"]),
}


def gold_report_rows(spark: SparkSession, gold_path: str) -> DataFrame:
    """The rows of the five dashboard reads: report, position in its order, and the row as JSON.

    Months carry the date of their first day besides their name.
    """
    reports = []
    for report, (table, order) in GOLD_REPORTS.items():
        rows = spark.read.parquet(f"{gold_path}/{table}")
        if report == "months":
            rows = rows.withColumn("month_start", F.to_date(F.concat("year_month", F.lit("-01"))))
        by = [F.desc(c.removesuffix(" DESC")) if c.endswith(" DESC") else F.asc(c) for c in order]
        row = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row")
        reports.append(with_global_position(rows, by).select(F.lit(report).alias("report"), "position", row))
    return reduce(DataFrame.union, reports)


def gold_reports(spark: SparkSession, landing_dir: str, lake_path: str | None = None) -> DataFrame:
    """Publish the Gold tables, then return the rows of the dashboard's five sorted reads of them."""
    lake_path = lake_path or scratch_lake(spark, "gold-reports")
    gold_publish(spark, landing_dir, lake_path=lake_path)
    return gold_report_rows(spark, lake_path)
