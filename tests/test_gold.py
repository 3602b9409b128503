"""Published Gold tables, the dashboard's reads of them, and profile snapshots."""

import json

import pytest
from pyspark.sql import functions as F

from orderlake.operators.customers import customer_profile
from orderlake.plans import customers, gold, history, sales
from orderlake.plans.common import build_silver, profile, written_silver
from tests.compare import data_dir, diff_rows


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """A lake with Gold tables published for two run dates, and the counts of the second."""
    lake = str(tmp_path_factory.mktemp("gold"))
    gold.gold_publish(spark, data_dir("sf0.001"), "2026-06-29", lake_path=lake)
    counts = gold.gold_publish(spark, data_dir("sf0.001"), "2026-06-30", lake_path=lake)
    return lake, {row.table_name: row for row in counts.collect()}


def test_published_tables_hold_the_good_rows(spark, published):
    lake, counts = published
    assert set(counts) == set(gold.GOLD_TABLES)
    expected = sales.category_daily_sales(spark, data_dir("sf0.001"))
    n_bad = expected.where("category IS NULL").count()
    assert (counts["category_analysis"].n_written, counts["category_analysis"].n_bad) == (expected.count() - n_bad, n_bad)
    written = spark.read.parquet(f"{lake}/category_analysis")
    assert not diff_rows(written.collect(), expected.where("category IS NOT NULL").select(*written.columns).collect())
    assert spark.read.parquet(f"{lake}/refused/category_analysis").count() == n_bad


def test_model_tables_keep_earlier_runs(spark, published):
    lake, counts = published
    for name in ("model_coefficients", "model_metrics"):
        per_run = {str(r.run_date): r["count"] for r in spark.read.parquet(f"{lake}/{name}").groupBy("run_date").count().collect()}
        assert per_run == {"2026-06-29": counts[name].n_written, "2026-06-30": counts[name].n_written}
    assert {str(r.run_date) for r in spark.read.parquet(f"{lake}/kpi_monthly").collect()} == {"2026-06-30"}


def test_rows_sharing_a_key_or_lacking_a_value_are_refused(spark, tmp_path):
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", None)]
    df = spark.createDataFrame(rows, "year_month string, n_orders long").selectExpr(
        "*", "1L AS n_customers", "1.005 AS total_revenue", "DATE'2026-01-01' AS run_date"
    )
    judged = gold.publish(df, "kpi_monthly", str(tmp_path))
    assert [r.year_month for r in judged.where("NOT refused").collect()] == ["b"]
    assert str(spark.read.parquet(f"{tmp_path}/kpi_monthly").first().total_revenue) == "1.01"


def test_dashboard_reads_are_ordered(spark, published):
    lake, _ = published
    rows = sorted(gold.gold_report_rows(spark, lake).collect())
    reports = {name: [json.loads(r.row) for r in rows if r.report == name] for name in gold.GOLD_REPORTS}
    for name in reports:
        assert [r.position for r in rows if r.report == name] == [*range(1, len(reports[name]) + 1)]
    revenues = [r["total_revenue"] for r in reports["countries"]]
    assert revenues == sorted(revenues, reverse=True)
    assert all(r["month_start"] == r["year_month"] + "-01" for r in reports["months"])
    assert reports["metrics"][0]["run_date"] == "2026-06-30" and reports["metrics"][-1]["run_date"] == "2026-06-29"


def test_profile_snapshots(spark, tmp_path):
    folder = data_dir("sf0.001")
    dates = ["2025-07-31", "2026-06-30"]
    snapshots = history.customer_profile_history(spark, folder, dates, str(tmp_path))
    for day in dates:
        known = build_silver(spark, folder, last_drop=day)
        assert same(snapshots.where(F.col("run_date") == day), customer_profile(known.customers, known.orders, known.sellers))
    movement = history.high_value_segment(snapshots).groupBy("run_date").agg(
        F.sum("n_high_value").alias("size"), F.sum("n_entered").alias("entered"), F.sum("n_left").alias("gone")
    )
    first, second = sorted(movement.collect())
    assert (first.size, first.gone) == (first.entered, 0)
    assert second.size == first.size + second.entered - second.gone

    before = sorted(map(str, snapshots.collect()))
    again = history.customer_profile_history(spark, folder, dates[:1], str(tmp_path))
    assert sorted(map(str, again.collect())) == before


def same(found, expected):
    """No difference between two tables' rows, over the columns of the second."""
    return not diff_rows(found.select(*expected.columns).collect(), expected.collect())


@pytest.fixture(scope="module")
def silver_lake(spark, tmp_path_factory):
    return written_silver(spark, data_dir("sf0.001"), str(tmp_path_factory.mktemp("silver")))


def test_daily_sales_job_writes_the_results_of_its_day(spark, silver_lake, tmp_path):
    day = "2026-03-10"
    for _ in range(2):
        counts = {r.table_name: r.n_rows for r in gold.daily_sales_job(spark, silver_lake, day, str(tmp_path)).collect()}
    written = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    on_day = F.col("order_date") == day
    assert (counts["revenue_analysis"], counts["regression_results"]) == (1, 2) and counts["seller_analysis"] > 3
    assert same(written("revenue_analysis"), sales.daily_revenue(spark, silver_lake).where(on_day))
    assert same(written("seller_analysis"), sales.seller_daily_rank(spark, silver_lake).where(on_day))
    assert same(written("category_analysis"), sales.category_daily_sales(spark, silver_lake).where(on_day))
    assert same(written("anomaly_results").drop("anomaly_id"), sales.revenue_drop_anomalies(spark, silver_lake).where(on_day).drop("anomaly_id"))


def test_metric_lookup_reads_the_latest_run(spark):
    rows = [("linear", "R_Squared", 0.87654, "2026-01-02"), ("linear", "r_squared", 0.1, "2026-01-01"), ("logit", "AUC", 0.5, "2026-01-01")]
    metrics = spark.createDataFrame(rows, "model_name string, metric_name string, metric_value double, run_date string")
    found = {r.metric: (r.metric_value, r.display_value) for r in gold.metric_lookup(metrics).collect()}
    assert found == {"r_squared": (0.87654, 0.877), "auc": (None, None), "rmse": (None, None)}
