"""Bronze envelope store: each drop date's raw records as JSON text.

An envelope is the folder ``drop_date=<date>`` of a JSON dataset, with one folder
in it for each entity. Each line holds one slice of one entity's records, in landing
order, every field kept as text. Slices hold the records whose ``landing_seq`` falls in
one block of ``slice_size`` positions, so no line (and no task building it) grows with a
whole day's volume. The files are gzipped, as the records' text is mostly repeated. Rewriting a date replaces the entities that are written, no others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.landing import RECORD_FIELDS, SCHEMAS

ENTITIES = {
    "orders": "order_records",
    "sellers": "seller_records",
    "products": "product_records",
    "customers": "customer_records",
}


def _record_type(feed: str) -> T.StructType:
    return T.StructType(
        [T.StructField("landing_seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in RECORD_FIELDS[feed]]
    )


ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("slice", T.LongType()),
        T.StructField("entity", T.StringType()),
    ]
    + [T.StructField(entity, T.ArrayType(_record_type(feed))) for entity, feed in ENTITIES.items()]
    + [T.StructField("drop_date", T.StringType())]
)


def envelope_slices(feeds: dict[str, DataFrame], slice_size: int = 50_000) -> DataFrame:
    """Pack the records of the given feeds into envelope slices: one row per drop date, entity and slice.

    Every drop date also gets an empty slice of each of these entities, which replaces what
    an earlier envelope of that date held.
    """
    dates = reduce(DataFrame.union, [df.select("drop_date") for df in feeds.values()]).distinct()
    parts = []
    for entity, feed in ENTITIES.items():
        if feed not in feeds:
            continue
        record = F.struct(F.col("landing_seq"), *[F.col(c).cast("string").alias(c) for c in RECORD_FIELDS[feed]])
        block = F.floor(F.col("landing_seq") / slice_size).cast("long").alias("slice")
        packed = feeds[feed].groupBy("drop_date", block).agg(F.sort_array(F.collect_list(record)).alias(entity))
        parts += [df.withColumn("entity", F.lit(entity)) for df in (packed, dates)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_envelopes(slices: DataFrame, path: str) -> None:
    """Write envelopes; only the drop dates and entities present are replaced."""
    (
        slices.hint("rebalance", "drop_date", "entity")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop_date", "entity")
        .json(path, compression="gzip")
    )


class MissingEnvelopeError(RuntimeError):
    """A requested drop date has no envelope in the store."""


def read_envelopes(spark: SparkSession, path: str, dates: list[str] | None = None) -> DataFrame:
    """Read envelopes with the all-text schema; a requested date without an envelope is an error."""
    env = spark.read.schema(ENVELOPE_SCHEMA).json(path)
    if dates is None:
        return env
    wanted = [str(d) for d in dates]
    env = env.where(F.col("drop_date").isin(*wanted))
    present = {r[0] for r in env.select("drop_date").distinct().collect()}
    missing = sorted(set(wanted) - present)
    if missing:
        raise MissingEnvelopeError(f"no envelope for drop date(s) {', '.join(missing)}")
    return env


def unpack(envelopes: DataFrame, entity: str) -> DataFrame:
    """The records of one entity as a flat DataFrame with ``drop_date``, in landing order per slice."""
    feed = ENTITIES[entity]
    rows = envelopes.where(F.col("entity") == entity).select("drop_date", F.explode(entity).alias("r"))
    fields = [F.col(f"r.{c}").cast(SCHEMAS[feed][c].dataType).alias(c) for c in RECORD_FIELDS[feed]]
    return rows.select("r.landing_seq", "drop_date", *fields)
