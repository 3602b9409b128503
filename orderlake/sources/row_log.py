"""Tables kept as appended versions of their rows, merged on read.

Every batch adds the new versions of the rows that it changes, so that it writes in
proportion to itself. A row's latest version counts. Writing a batch again replaces what
it wrote before. Now and then the current rows are written as one merged copy, so that
readers needn't go through all batches; older files stay until the table is copied elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources import lake


def append(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Write the row versions of a batch, in place of any that it wrote before, and read them back."""
    target = f"{path}/versions/batch={batch}"
    rows.write.mode("overwrite").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def versions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All stored row versions with their ``batch``, as of the batches ``before`` one if given; None without any."""
    found = lake.read_existing(spark, f"{path}/versions")
    if found is None:
        return None
    seen = F.lit(True) if before is None else F.col("batch") < before
    merges = lake.read_existing(spark, f"{path}/merges")
    upto = merges.where(seen).agg(F.max("batch")).first()[0] if merges is not None else None
    if upto is not None:
        merged = spark.read.parquet(f"{path}/merged/batch={upto}").withColumn("batch", F.lit(upto).cast("int"))
        found = found.where(F.col("batch") > upto).unionByName(merged)
    return found.where(seen)


def current(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The latest version of every row, as of the batches ``before`` one if given; None without any."""
    found = versions(spark, path, before)
    if found is None:
        return None
    rest = [c for c in found.columns if c not in (*keys, "batch")]
    latest = F.max_by(F.struct(*rest) if rest else F.lit(True), "batch").alias("row")
    rows = found.groupBy(*keys).agg(latest)
    return rows.select(*keys, *[F.col("row")[c].alias(c) for c in rest])


def write_merged(rows: DataFrame, path: str, batch: int) -> None:
    """Store ``rows`` as what readers need of the versions up to ``batch``."""
    rows.write.mode("overwrite").parquet(f"{path}/merged/batch={batch}")
    done = rows.sparkSession.range(1).select(F.lit(batch).alias("batch"))
    done.coalesce(1).write.mode("append").parquet(f"{path}/merges")


def merge(spark: SparkSession, path: str, keys: list[str], batch: int) -> None:
    """Write the current rows up to ``batch`` as one copy that readers start from."""
    rows = current(spark, path, keys, batch + 1)
    if rows is not None:
        write_merged(rows, path, batch)
