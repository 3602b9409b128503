"""Mix document sources to target weights by systematic sampling.

Every source gets a target number of words: its weight's part of the whole mix, at
most `max_repeat` times what it holds, with the excess shared again by weight. A
document's expected number of copies is its source's target divided by its size.
The expected copies are summed up along the source's documents, one random offset is
added, and a document is emitted once for every whole number its stretch crosses.

The documents of a source stand in order of size, so that short and long ones are
drawn alike. The order is cut into blocks (a band of sizes, dealt out by a hash), whose
row counts are added up first: no source, however large, is numbered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Rates and offsets are multiples of this part, so that sums over 2**32 documents stay exact.
FINENESS = float(2**20)


def source_targets(
    sources: DataFrame, weights: Sequence[float], mix_share: float, max_repeat: float
) -> DataFrame:
    """Add `target` to one row per source (`unsourced`, `origin`, `source_size`).

    Weights repeat along the sources in code-point order, the nameless source last.
    Sources fill up in order of the level at which they reach their limit; the level that
    the rest shares is then known without repeating the reshare. An empty source gets 0.
    """
    ordered = Window.orderBy("unsourced", "origin")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    full_at = F.col("limit") / F.col("weight")
    before = Window.orderBy("full_at", "unsourced", "origin").rowsBetween(Window.unboundedPreceding, -1)
    ahead = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    level = (F.col("mix_size") - ahead("limit")) / (F.col("weight_sum") - ahead("weight"))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.lit(float(max_repeat)) * F.col("source_size"))
        .withColumn("mix_size", F.lit(float(mix_share)) * F.sum("source_size").over(everything))
        .withColumn("weight_sum", F.sum("weight").over(everything))
        .withColumn("full_at", full_at)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
        .select("unsourced", "origin", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    mix_share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 17,
    salts: int = 32,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Number of copies of each document in the mix.

    `docs` needs `doc_id`, `text` and `source`; the columns named in `keep` are passed
    on within the struct `kept`. Returns doc_id, size (words; 0 for a NULL text),
    source_size, target, copies and taken (copies times size), one row per input row.
    A NULL source is a source of its own. Rows alike in size and doc_id are
    interchangeable; a rerun with the same seed gives the same copies.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        "doc_id",
        F.col("source").isNull().alias("unsourced"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("origin"),
        size.alias("size"),
        F.struct(*(keep or ["doc_id"])).alias("kept"),
    ).withColumns(
        {
            "band": F.floor(4 * F.log2(F.col("size") + 1)).cast("int"),
            "salt": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(salts)).cast("int"),
        }
    )
    block = ["unsourced", "origin", "band", "salt"]
    blocks = rows.groupBy(*block).agg(F.count("*").alias("n"), F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("unsourced", "origin").orderBy("band", "salt")
    blocks = blocks.select(
        *block,
        (F.sum("n").over(earlier) - F.col("n")).alias("rows_before"),
        F.sum("block_size").over(Window.partitionBy("unsourced", "origin")).alias("source_size"),
    )
    sources = blocks.select("unsourced", "origin", "source_size").distinct()
    rated = source_targets(sources, weights, mix_share, max_repeat).withColumns(
        {
            "rate": F.coalesce(
                F.floor(F.try_divide(F.col("target"), F.col("source_size")) * FINENESS) / FINENESS, F.lit(0.0)
            ),
            "offset": F.pmod(F.xxhash64("unsourced", "origin", F.lit(seed)), F.lit(int(FINENESS))) / FINENESS,
        }
    )
    placed = blocks.drop("source_size").join(rated, ["unsourced", "origin"])
    position = F.col("rows_before") + F.row_number().over(
        Window.partitionBy(*block).orderBy("size", F.col("doc_id").asc_nulls_first())
    )
    return (
        rows.join(placed, block)
        .withColumn("position", position)
        .withColumn("copies", crossings(F.col("position"), F.col("rate"), F.col("offset")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
            *(["kept"] if keep else []),
        )
    )


def crossings(position: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed by the stretch of the document at a 1-based position."""
    return F.floor(position * rate + offset) - F.floor((position - 1) * rate + offset)
