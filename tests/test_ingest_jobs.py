"""Writing jobs: envelopes, daily ingest, merges, backfill and reloads against their reference SQL."""

import datetime as dt

import pytest

from orderlake.plans import ingest
from orderlake.sources import bronze, landing
from tests.compare import compare, data_dir, duckdb_for

JOBS = [
    "bronze_landing",
    "bronze_to_silver_daily",
    "silver_backfill",
    "order_merge_incremental",
    "dimension_merge_incremental",
    "date_partition_reload",
]


@pytest.fixture(scope="module")
def con():
    return duckdb_for(data_dir("sf0.001"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, con, tmp_path, name):
    df = getattr(ingest, name)(spark, data_dir("sf0.001"), lake_path=str(tmp_path / "lake")) if name != "bronze_landing" else ingest.bronze_landing(spark, data_dir("sf0.001"), str(tmp_path / "bronze"))
    problems = compare(df, con, getattr(ingest, name.upper() + "_SQL"), rel=1e-9, abs_tol=1e-9)
    assert not problems, problems


def test_merging_the_same_drop_twice_changes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    lake = str(tmp_path / "lake")
    first = ingest.order_merge_incremental(spark, folder, lake_path=lake)
    before = sorted(map(tuple, first.collect()))
    day = ingest._last_drop(spark, folder)
    ingest.merge_drops(spark, folder, lake, day, day)
    after = sorted(map(tuple, spark.read.parquet(f"{lake}/orders").select(*first.columns).collect()))
    assert before == after


def test_backfill_in_one_or_many_chunks_agrees(spark, tmp_path):
    folder = data_dir("sf0.001")
    one = ingest.silver_backfill(spark, folder, lake_path=str(tmp_path / "one"), chunks=1)
    many = ingest.silver_backfill(spark, folder, lake_path=str(tmp_path / "many"), chunks=5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_envelopes_take_less_room_than_their_records(spark, tmp_path):
    # Made-up sellers.
    rows = [(i, "2025-07-01", f"S{i}", f"Seller {i}", "PT", "2021-08-01") for i in range(5000)]
    sellers = spark.createDataFrame(rows, landing.SELLER_RECORD_SCHEMA)
    path = tmp_path / "bronze"
    bronze.write_envelopes(bronze.envelope_slices({landing.SELLER_RECORDS: sellers}), str(path))
    assert sum(f.stat().st_size for f in path.rglob("part-*")) < sum(len("".join(r[1:])) for r in rows)
    back = bronze.unpack(bronze.read_envelopes(spark, str(path)), "sellers")
    assert sorted(map(tuple, back.select(*sellers.columns).collect())) == rows


def test_envelope_round_trip_keeps_records_and_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    path = str(tmp_path / "bronze")
    ingest.land_bronze(spark, folder, path)
    env = bronze.read_envelopes(spark, path)
    for entity, feed in bronze.ENTITIES.items():
        back = bronze.unpack(env, entity).orderBy("landing_seq")
        original = spark.read.parquet(f"{folder}/{feed}.parquet")
        assert {*back.columns} == {*original.columns}
        assert back.collect() == original.select(*back.columns).orderBy("landing_seq").collect()
    with pytest.raises(bronze.MissingEnvelopeError):
        bronze.read_envelopes(spark, path, ["1999-01-01"])


def tables_of(spark, lake, *names):
    read = lambda name: spark.read.parquet(f"{lake}/{name}")
    return {name: sorted(map(str, read(name).select(*sorted(read(name).columns)).collect())) for name in names}


def land(spark, folder, orders, customers):
    """Write made-up feeds: orders as (drop, id, customer, date), customers as (drop, id, city)."""
    rows = {
        "order_records": [
            (i, drop, dt.datetime(2024, 1, 9), order, "s1", customer, "p1", "1", "5.00", "5.00", "Delivered", day)
            for i, (drop, order, customer, day) in enumerate(orders)
        ],
        "seller_records": [(100, "2024-01-01", "s1", "Shop", "France", "2020-01-01")],
        "product_records": [(101, "2024-01-01", "p1", "Cup", "Home", "5.00")],
        "customer_records": [
            (200 + i, drop, customer, f"{customer}@example.org", city, "2020-01-01")
            for i, (drop, customer, city) in enumerate(customers)
        ],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, landing.SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_backfill_keeps_dimension_records_of_drops_without_orders(spark, tmp_path):
    folder = str(tmp_path / "landing")
    days = [f"2024-01-0{i}" for i in range(1, 7)]
    # c2 lands between the drops with orders, c3 and a new city for c1 after the last of them.
    orders = [(days[1], "o1", "c1", days[1]), (days[1], "o2", "c2", days[1]), (days[3], "o3", "c3", days[3])]
    land(spark, folder, orders, [(days[0], "c1", "Lyon"), (days[2], "c2", "Nice"), (days[4], "c3", "Metz"), (days[5], "c1", "Lille")])
    expected = None
    for chunks in (1, 2, 3, 6):
        path = str(tmp_path / f"lake{chunks}")
        found = ingest.silver_backfill(spark, folder, lake_path=path, chunks=chunks)
        assert sorted(r.order_id for r in found.collect()) == ["o1", "o2", "o3"]
        tables = tables_of(spark, path, "orders", "sellers", "products", "customers")
        expected = expected or tables
        assert tables == expected and "Lille" in tables["customers"][0]
    # Two backfills with a drop between them that neither range starts or ends with.
    path = str(tmp_path / "twice")
    ingest.silver_backfill(spark, folder, last_drop=days[1], lake_path=path)
    ingest.silver_backfill(spark, folder, first_drop=days[3], lake_path=path)
    assert tables_of(spark, path, *expected) == expected


def test_merge_stopped_between_tables_is_completed(spark, tmp_path, monkeypatch):
    folder, whole, stopped = (str(tmp_path / name) for name in ("landing", "whole", "stopped"))
    before, last = "2024-01-02", "2024-01-03"
    # o1 moves to a later date, and o2 waits for its customer.
    orders = [(before, "o1", "c1", before), (before, "o2", "c2", before), (before, "o3", "c1", before), (last, "o1", "c1", last)]
    land(spark, folder, orders, [(before, "c1", "Lyon"), (last, "c2", "Nice")])
    for path in (whole, stopped):
        ingest.merge_drops(spark, folder, path, None, before)
    ingest.merge_drops(spark, folder, whole, last, last)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest.lake, "overwrite_partitions", stop)
        ingest.merge_drops(spark, folder, stopped, last, last)
    ingest.merge_drops(spark, folder, stopped, last, last)
    names = ("orders", "sellers", "products", "customers", "pending")
    assert tables_of(spark, stopped, *names) == tables_of(spark, whole, *names)
    stored = spark.read.parquet(f"{stopped}/orders").orderBy("order_id").collect()
    assert [(r.order_id, str(r.order_date)) for r in stored] == [("o1", last), ("o2", before), ("o3", before)]


def test_daily_rerun_repeats_all_tables_and_takes_corrections(spark, tmp_path):
    folder, path = str(tmp_path / "landing"), str(tmp_path / "lake")
    first, second = "2024-01-02", "2024-01-03"
    orders = [(first, "o1", "c1", first), (first, "o2", "c1", first), (second, "o1", "c1", second), (second, "o2", "c9", second)]
    land(spark, folder, orders, [(first, "c1", "Lyon"), (second, "c1", "Nice")])
    ingest.bronze_to_silver_daily(spark, folder, first, path)
    loaded = ingest.bronze_to_silver_daily(spark, folder, second, path).collect()
    # o1 moved to the later date; o2 was not kept again, so its earlier row stays and isn't returned.
    assert [(r.order_id, str(r.order_date)) for r in loaded] == [("o1", second)]
    silver = f"{path}/silver"
    stored = spark.read.parquet(f"{silver}/orders").orderBy("order_id").collect()
    assert [(r.order_id, str(r.order_date)) for r in stored] == [("o1", second), ("o2", first)]

    names = ("orders", "sellers", "products", "customers", "audit")
    before = tables_of(spark, silver, *names)
    ingest.bronze_to_silver_daily(spark, folder, second, path)
    assert tables_of(spark, silver, *names) == before
    land(spark, folder, orders, [(first, "c1", "Lyon"), (second, "c1", "Lille")])
    ingest.bronze_to_silver_daily(spark, folder, second, path)
    assert "Lille" in tables_of(spark, silver, "customers")["customers"][0]
    landed = bronze.read_envelopes(spark, f"{path}/bronze")
    assert bronze.unpack(landed, "orders").count() == 4


def test_reports_read_a_written_silver_lake_with_partition_pruning(spark, tmp_path):
    from orderlake.plans import sales

    folder = data_dir("sf0.001")
    lake = str(tmp_path / "lake")
    ingest.silver_backfill(spark, folder, lake_path=lake)
    from orderlake.plans import customers

    assert customers.kpi_monthly(spark, lake).count() == customers.kpi_monthly(spark, folder).count()
    from_lake = sorted(map(tuple, sales.daily_revenue(spark, lake).collect()))
    from_landing = sorted(map(tuple, sales.daily_revenue(spark, folder).collect()))
    assert from_lake == from_landing
    day = from_lake[-1][0]
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        sales.daily_revenue(spark, lake, day).explain()
    assert "PartitionFilters: [isnotnull(order_date" in buffer.getvalue()


def test_daily_runs_in_sequence_merge_dimensions_incrementally(spark, tmp_path):
    from pyspark.sql import functions as F

    from orderlake.operators import cleaning
    from orderlake.sources import landing

    folder = data_dir("sf0.001")
    passed = [str(r[0]) for r in ingest.batch_guards(spark, folder).where("passed").orderBy("drop_date").collect()]
    first, second = passed[-2], passed[-1]
    lake = str(tmp_path / "lake")
    bronze_path = str(tmp_path / "bronze")
    ingest.land_bronze(spark, folder, bronze_path)
    ingest.run_daily_ingest(spark, bronze_path, lake, first)
    ingest.run_daily_ingest(spark, bronze_path, lake, second)
    got = sorted(map(tuple, spark.read.parquet(f"{lake}/customers").select(*cleaning.CUSTOMER_COLUMNS).collect()))
    records = landing.customer_records(spark, folder).where(F.col("drop_date") <= second)
    want = sorted(map(tuple, cleaning.clean_customers(records).collect()))
    assert got == want
    audit = spark.read.parquet(f"{lake}/audit").where(F.col("entity") == "orders").count()
    assert audit > 0
