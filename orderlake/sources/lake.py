"""Lake writers: Silver and Gold tables as partitioned Parquet.

* ``reload_dates`` replaces the given partitions of a date-partitioned table
  and leaves every other partition alone; a date with no new rows is
  cleared. It uses Spark's static partition overwrite through
  ``INSERT OVERWRITE ... PARTITION``, so reruns are idempotent.
* ``overwrite_partitions`` replaces exactly the partitions present in the
  new rows (dynamic partition overwrite); an empty frame changes nothing.
* ``replace_table`` replaces a whole unpartitioned table.
* ``change_together`` changes several tables so that a job stopped at any point
  leaves either the old state or a change that ``finish_change`` completes.

Tables are registered in the session catalog under a name derived from their
location so that partition overwrites go through Spark SQL.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _table_name(path: str) -> str:
    return "lake_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def register_table(spark: SparkSession, df_schema: DataFrame, path: str, partition_col: str) -> str:
    """Create (if missing) a Parquet table at ``path`` partitioned by ``partition_col``."""
    name = _table_name(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    return name


def reload_dates(spark: SparkSession, df: DataFrame, path: str, partition_col: str, dates: list[dt.date | str]) -> None:
    """Replace partitions ``dates`` of the table at ``path`` with the matching rows of ``df``.

    Each date is overwritten statically, so a date without rows is emptied;
    rows of ``df`` outside ``dates`` are ignored.
    """
    name = register_table(spark, df, path, partition_col)
    data_cols = [c for c in df.columns if c != partition_col]
    view = f"{name}_src"
    df.createOrReplaceTempView(view)
    select_cols = ", ".join(f"`{c}`" for c in data_cols)
    for d in dates:
        day = str(d)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = DATE'{day}') "
            f"SELECT {select_cols} FROM {view} WHERE `{partition_col}` = DATE'{day}'"
        )
    spark.catalog.dropTempView(view)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "order_date") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    The rebalance hint groups rows by partition value but lets adaptive
    execution split a large value over several tasks and merge small ones,
    so one busy date is not written by a single task.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace a whole table, partitioned by ``partition_col`` if given."""
    if partition_col:
        writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    else:
        writer = df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stage(df: DataFrame, lake_path: str, name: str) -> DataFrame:
    """Write ``df`` to the lake's staging folder, where the change before it has left its rows, and read it back."""
    path = f"{lake_path}/staged/{name}"
    replace_table(df, path)
    return df.sparkSession.read.parquet(path)


def _log_change(spark: SparkSession, lake_path: str, number: int, tables: list[str], dates: list[str], done: bool) -> None:
    names = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    row = spark.range(1).select(
        F.lit(number).cast("long").alias("number"),
        names(tables).alias("tables"),
        names(dates).alias("dates"),
        F.lit(done).alias("done"),
    )
    row.coalesce(1).write.mode("append").parquet(f"{lake_path}/changes")


def _last_change(spark: SparkSession, lake_path: str):
    log = read_existing(spark, f"{lake_path}/changes")
    return log and log.orderBy(F.desc("number"), F.desc("done")).first()


def change_together(spark: SparkSession, lake_path: str, tables: list[str], dates: list[dt.date]) -> None:
    """Replace ``tables`` and the ``dates`` of the orders table by their staged rows, all or none."""
    last = _last_change(spark, lake_path)
    _log_change(spark, lake_path, last.number + 1 if last else 0, tables, [str(d) for d in dates], False)
    finish_change(spark, lake_path)


def finish_change(spark: SparkSession, lake_path: str) -> None:
    """Apply the staged rows of a change that was logged and not completed; repeating it does no harm."""
    last = _last_change(spark, lake_path)
    if not last or last.done:
        return
    for name in last.tables:
        replace_table(spark.read.parquet(f"{lake_path}/staged/{name}"), f"{lake_path}/{name}")
    if last.dates:
        orders = spark.read.parquet(f"{lake_path}/staged/orders")
        overwrite_partitions(orders, f"{lake_path}/orders")
        filled = {str(r[0]) for r in orders.select("order_date").distinct().collect()}
        emptied = [d for d in last.dates if d not in filled]
        reload_dates(spark, orders.limit(0), f"{lake_path}/orders", "order_date", emptied)
    _log_change(spark, lake_path, last.number, last.tables, last.dates, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned table back with its columns in ``columns`` order."""
    return spark.read.parquet(path).select(*columns)


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Fit rows to a table schema: its column order and types, decimals rounded half up
    to their scale, and missing columns filled from ``defaults`` (else NULL)."""
    from pyspark.sql import types as T

    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if isinstance(field.dataType, T.DecimalType):
                c = F.round(c, field.dataType.scale)
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def date_literal(d: dt.date | str):
    return F.lit(str(d)).cast("date")
