"""Remove byte strings that occur more than once anywhere in the corpus.

The order of suffixes is induced rather than sorted in full. In each stretch of text the
suffix at a position that its content singles out is an anchor, so that equal strings
have equal anchors. Anchors that begin alike are sorted, with the length of the prefix
that neighbours share; the suffixes further left follow from them, one byte at a time:
their order is that of the byte before and of the suffix already placed, and a shared
prefix grows by one. A string is repeated where a neighbour shares all of it.

Spark's disk-backed shuffle brings together anchors that begin alike. Stretches repeated
as a whole are settled there by name, so that only one copy of each goes on to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.components import paired_blocks
from orderlake.llm.shingles import ascending, mixed
from orderlake.session import require_checkpoint_dir

#: Bytes by which anchors are chosen and brought together.
START = 32
_CODES = np.random.default_rng(6).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(2**32 - 1)


def _codes(sums: np.ndarray, down: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return mixed((sums[high] - sums[low]) * down[low])


def stretches(data: bytes, length: int) -> dict[str, np.ndarray]:
    """Split all starts of strings of `length` bytes into runs with one anchor.

    Returns for each run its `anchor`, first (`low`) and last (`high`) start, the `key`
    of what the anchor begins with, and a `name` for its whole text and place of the anchor.
    """
    names = ("anchor", "low", "high", "key", "name")
    if len(data) < length:
        return {n: np.zeros(0, np.int64) for n in names}
    raw = np.frombuffer(data, np.uint8)
    up, down = ascending(len(raw) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * up[:-1], dtype=np.uint64)))
    at = np.arange(len(raw) - START + 1)
    begins = _codes(sums, down, at, at + START)
    least = (begins & ~_LOW) | at.astype(np.uint64)
    window, width = length - START + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = window - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchors = (least & _LOW).astype(np.int64)
    low = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    high = np.append(low[1:], len(anchors)) - 1
    anchor = anchors[low]
    place = mixed(((anchor - low).astype(np.uint64) << np.uint64(32)) | (high - low).astype(np.uint64))
    name = mixed(_codes(sums, down, low, high + length) ^ place)
    return dict(zip(names, (anchor, low, high, begins[anchor].view(np.int64), name.view(np.int64)), strict=True))


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of values[low + 1 .. high] for each pair."""
    out = np.empty(len(low), values.dtype)
    spans = high - low
    level, table = 1, values
    while len(low):
        now = (spans >= level) & (spans < 2 * level)
        out[now] = np.minimum(table[low[now] + 1], table[high[now] - level + 1])
        if not (spans >= 2 * level).any():
            return out
        table = np.minimum(table[: len(table) - level], table[level:])
        level *= 2
    return out


def induce(groups: np.ndarray, before: list[bytes], after: list[bytes], nearest: np.ndarray, length: int) -> list[np.ndarray]:
    """For each anchor, how far left of it strings start that another anchor of its group has too.

    `before` holds the bytes left of the anchors that a start may reach, `after` those from the
    anchor on (`length` at most), `nearest` the distance of the start closest to the anchor.
    """
    n = len(groups)
    order = np.array(sorted(range(n), key=lambda i: (groups[i], after[i])), np.int64)
    right = np.zeros((n, length), np.int16) - 1
    for row, i in enumerate(order):
        right[row, : len(after[i])] = np.frombuffer(after[i], np.uint8)
    unlike = right[1:] != right[:-1]
    shared = np.where(unlike.any(1), unlike.argmax(1), length)
    # shared[r]: common prefix of the suffixes in places r - 1 and r of the order.
    shared = np.concatenate(([0], np.where(groups[order[1:]] == groups[order[:-1]], shared, 0)))
    reach = np.array([len(b) for b in before])
    found: list[list[int]] = [[] for _ in range(n)]
    step = 0
    while len(order):
        most = np.maximum(shared, np.append(shared[1:], 0))
        for i in order[(most >= length) & (nearest[order] <= step)]:
            found[i].append(step)
        step += 1
        stay = np.flatnonzero(reach[order] >= step)
        byte = np.array([before[i][-step] for i in order[stay]], np.int64)
        new = np.lexsort((stay, byte, groups[order[stay]]))
        places, byte = stay[new], byte[new]
        group = groups[order[places]]
        joined = np.flatnonzero((byte[1:] == byte[:-1]) & (group[1:] == group[:-1])) + 1
        grown = np.zeros(len(places), np.int64)
        least = _least_between(shared, places[joined - 1], places[joined])
        grown[joined] = np.where(least > 0, least + 1, 0)
        order, shared = order[places], grown
        # A suffix that shares nothing with a neighbour won't do so further left.
        alive = (shared > 0) | (np.append(shared[1:], 0) > 0)
        order, shared = order[alive], shared[alive]
    return [np.array(f, np.int64) for f in found]


def remove_repeats(docs: DataFrame, length: int = 200, block_rows: int = 4096, task_rows: int = 30_000) -> DataFrame:
    """Each text without the bytes that belong to a string of `length` bytes which also starts elsewhere.

    `docs` needs `doc_id` (distinct and filled; other rows are left out) and `text`, taken as
    UTF-8. Strings never cross documents, may repeat within one, and are judged on the input.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_bytes; a NULL text is empty.
    """
    require_checkpoint_dir(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))

    def split(batches: Iterator[pd.DataFrame], once: bool = False) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(raw, length) for raw in batch["raw"]]
            columns = {n: np.concatenate([f[n] for f in found]) for n in found[0]} if found else {}
            rows = pd.DataFrame({"doc_id": np.repeat(batch["doc_id"], [len(f["low"]) for f in found]), **columns})
            if once and len(rows):
                _, first, copies = np.unique(rows["name"], return_index=True, return_counts=True)
                rows = rows.iloc[first].assign(copies=copies)
            yield rows

    place = ["doc_id", "anchor", "low", "high"]
    runs_of = "doc_id long, anchor long, low long, high long, key long, name long"
    # Each batch brings a stretch once. All with one key come together, so that stretches met nowhere else end here.
    firsts = texts.mapInPandas(lambda batches: split(batches, once=True), f"{runs_of}, copies long")
    named = firsts.repartition("key").groupBy("key", "name").agg(F.sum("copies").alias("copies"), *[F.first(c).alias(c) for c in place])
    named = named.withColumn("names", F.count("*").over(Window.partitionBy("key"))).where("copies > 1 OR names > 1").checkpoint()
    repeated = named.where("copies > 1").select("key", "name")
    runs = texts.mapInPandas(split, runs_of).select("doc_id", "low", "high", "key", "name")
    whole = runs.join(repeated, ["key", "name"]).select("doc_id", "low", (F.col("high") + length).alias("end"))

    contested = paired_blocks(named.where("names > 1").drop("names"), "key", "name", block_rows).checkpoint()
    tasks = max(1, -(-contested.count() // task_rows))
    sides = contested.join(texts, "doc_id").select(
        *place,
        "copies",
        F.xxhash64("key", "first", "second").alias("group"),
        F.expr("substring(raw, CAST(low + 1 AS int), CAST(anchor - low AS int))").alias("before"),
        F.expr(f"substring(raw, CAST(anchor + 1 AS int), {length})").alias("after"),
    )

    def settle(cell: pd.DataFrame) -> pd.DataFrame:
        anchor = cell["anchor"].to_numpy()
        groups = np.unique(cell["group"], return_inverse=True)[1]
        steps = induce(groups, [*cell["before"]], [*cell["after"]], anchor - cell["high"].to_numpy(), length)
        rows = []
        for doc_id, at, copies, found in zip(cell["doc_id"], anchor, cell["copies"], steps, strict=True):
            if copies == 1 and len(found):
                for part in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1):
                    rows.append((doc_id, at - part[-1], at - part[0] + length))
        return pd.DataFrame(rows, columns=["doc_id", "low", "end"])

    partly = (
        sides.withColumn("task", F.pmod("group", F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(settle, "doc_id long, low long, end long")
    )
    spans = whole.union(partly).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("low", "end"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, raw, found in zip(batch["doc_id"], batch["raw"], batch["spans"], strict=True):
                kept, at, removed, count = [], 0, 0, 0
                for span in found if found is not None else ():
                    low, end = span["low"], span["end"]
                    if low > at or not count:
                        kept.append(raw[at:low])
                        count += 1
                        at = low
                    if end > at:
                        removed += end - at
                        at = end
                rows.append((doc_id, len(raw), removed, count, b"".join([*kept, raw[at:]])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return texts.join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )
