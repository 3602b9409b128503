"""Global order without a single-partition window.

A window with no PARTITION BY moves every row to one task. These helpers
rank rows and accumulate running totals over the whole table instead by
range-partitioning on the sort key (Spark samples the key and splits hot
values across ranges when the key is unique), checkpointing that layout so
both passes see the same partitions, collecting one count or sum per
partition, and adding those offsets back with a broadcast join of at most
``spark.sql.shuffle.partitions`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import require_checkpoint_dir


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order (break ties)."""
    ranged = _ranged(df, order, partitions)
    counts = sorted((r["_part"], r["c"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, running = [], 0
    for part, c in counts:
        offsets.append((part, running))
        running += c
    spark = df.sparkSession
    off = spark.createDataFrame(offsets, "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(off), "_part")
        .withColumn(name, F.col("_offset") + F.row_number().over(w))
        .drop("_part", "_offset")
    )


def with_running_totals(
    df: DataFrame, order: list[Column], values: list[str], suffix: str = "_before", partitions: int | None = None
) -> DataFrame:
    """Add ``<value><suffix>`` = sum of ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (for example distinct scores).
    """
    ranged = _ranged(df, order, partitions)
    sums = ranged.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values]).collect()
    sums = sorted(sums, key=lambda r: r["_part"])
    running = {v: 0 for v in values}
    offsets = []
    for r in sums:
        offsets.append(tuple([r["_part"]] + [running[v] for v in values]))
        for v in values:
            running[v] += r[v] or 0
    spark = df.sparkSession
    schema = "_part int, " + ", ".join(f"_off_{v} double" for v in values)
    off = spark.createDataFrame([tuple([o[0]] + [float(x) for x in o[1:]]) for o in offsets], schema)
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(off), "_part")
    for v in values:
        out = out.withColumn(v + suffix, F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(w), F.lit(0)))
    return out.drop("_part", *[f"_off_{v}" for v in values])
