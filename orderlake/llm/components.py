"""Connected components of a table of links, and pairs of blocks for large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import require_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it can reach, for all nodes that aren't the smallest themselves.

    `links` has two columns of one type. Every round hangs a node's larger neighbours on
    its smallest one, then its smaller neighbours too, until all stars stay as they are:
    the number of rounds grows with the logarithm of the longest path, and the number of
    links never grows. NULL ends and loops are ignored.
    """
    require_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a) != F.col(b))
    now = now.where(now[2]).select("high", "low").distinct().checkpoint()
    mark = None
    while True:
        both = now.union(now.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        now = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        least = now.groupBy("high").agg(F.min("low").alias("least"))
        hung = now.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = hung.union(least).distinct().checkpoint()
        last, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == last:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component"))


def paired_blocks(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Cut groups into blocks and repeat each row once for every block that its own must meet.

    Adds `block`, and `first` and `second`, the two blocks that meet. A task that gets one
    group and pair of blocks holds about twice `block_rows` rows, however large the group;
    between them such tasks see every pair of members.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, group)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .drop("blocks", "other")
    )
