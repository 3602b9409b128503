"""Near-duplicate documents by an inverted join on MinHash signatures.

A signature holds the smallest hash of a document's shingles under each of many hash
functions. Documents are posted under each pair of a coordinate and its value. Two
documents alike enough agree in at least `matches` coordinates, so

* a document with fewer values that occur elsewhere is skipped;
* the others need posting only under their rarest values: all but `matches` - 1.

Documents that meet in a posting list are compared there by a byte for each coordinate, and
come together in a cluster if enough of these agree. So a shingle that many unrelated texts hold
doesn't join them. In a cluster the collisions of each document are counted by merging its short
posting lists and skipping the long ones, and pairs at the threshold are confirmed on the full
shingle sets. Documents with equal sets are one from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components, paired_blocks
from orderlake.llm.shingles import many_shingles
from orderlake.session import require_checkpoint_dir


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest 64-bit hash of the shingles for each factor; documents agree only where they share a shingle."""
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048] * factors[:, None]).min(1), out=least)
    return least.view(np.int64)


def _factors(coordinates: int) -> np.ndarray:
    return np.random.default_rng(3).integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(docs: DataFrame, k: int, coordinates: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_code` (equal for equal sets, NULL for empty ones), `signature` and a byte of each value."""
    factors = _factors(coordinates)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in many_shingles(batch["text"], k):
                code = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                rows.append((len(s), code, signature(s, factors) if len(s) else None))
            counts, codes, signatures = zip(*rows, strict=True) if rows else ((), (), ())
            # The lowest hashes are small numbers, so their upper bytes say little.
            marks = [None if s is None else (s >> 32).astype(np.uint8).tobytes() for s in signatures]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": counts, "set_code": codes, "signature": signatures, "marks": marks}
            )

    schema = "doc_id long, n_shingles long, set_code binary, signature array<long>, marks binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(measure, schema)


def postings(signatures: DataFrame, matches: int) -> DataFrame:
    """`doc_id` and `token` for the coordinate-value pairs under which a document must be posted."""
    tokens = signatures.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", F.xxhash64("coordinate", "value").alias("token")
    )
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (
        tokens.join(shared, "token")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("tokens"))
        .where(F.size("tokens") >= matches)
    )
    rarest = F.slice("tokens", F.lit(1), F.size("tokens") - (matches - 1))
    return ranked.select("doc_id", F.explode(rarest["token"]).alias("token"))


def _joined(cells: np.ndarray, marks: np.ndarray, matches: int) -> np.ndarray:
    """For each row the first one of its cell that it is connected with by rows agreeing in `matches` marks.

    Equal cells stand together. Every row is compared with the next one, then with the one
    after that, and so on to the end of the cell, unless the two are connected already.
    """
    ends = np.searchsorted(cells, cells, side="right")
    root, rows, step = np.arange(len(cells)), np.arange(len(cells)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < ends[rows]]
        apart = rows[root[rows] != root[rows + step]]
        alike = apart[np.count_nonzero(marks[apart] == marks[apart + step], axis=1) >= matches]
        for pair in zip(alike.tolist(), (alike + step).tolist(), strict=True):
            low, high = sorted(_top(root, i) for i in pair)
            root[high] = low
        while len(alike) and (root != root[root]).any():
            root = root[root]
    return root


def _top(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = int(root[i])
    return i


def clusters(classes: DataFrame, matches: int, list_rows: int = 4096) -> DataFrame:
    """`doc_id` and `cluster` of the documents that collisions in at least `matches` coordinates connect.

    `classes` needs `doc_id`, `signature` and `marks`. A long posting list is compared in blocks of `list_rows`.
    """
    posted = postings(classes, matches).join(classes.select("doc_id", "marks"), "doc_id").checkpoint()
    cells = paired_blocks(posted, "token", "doc_id", list_rows).select(
        F.xxhash64("token", "first", "second").alias("cell"), "doc_id", "marks"
    )

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            ids = rows["doc_id"].to_numpy()
            marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1)
            found = pd.DataFrame({"doc_id": ids, "other": ids[_joined(rows["cell"].to_numpy(), marks, matches)]})
            return found[found["doc_id"] != found["other"]].drop_duplicates()

        # The last cell of a batch may go on in the next one.
        begun = None
        for batch in batches:
            rows = batch if begun is None else pd.concat((begun, batch))
            if len(rows):
                last = rows["cell"] == rows["cell"].iloc[-1]
                begun = rows[last]
                if not last.all():
                    yield links(rows[~last])
        if begun is not None:
            yield links(begun)

    met = components(
        cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(meet, "doc_id long, other long")
    )
    return met.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).union(
        met.select("component", "component").distinct()
    )


class _Postings:
    """The rows of a cell under each of their coordinate-value pairs, to count in how many two rows collide."""

    def __init__(self, signs: np.ndarray, matches: int) -> None:
        self.signs, self.matches = signs, matches
        places = [np.unique(column, return_inverse=True)[1] for column in signs.T]
        first = np.cumsum([0, *(p.max() + 1 for p in places)])
        self.tokens = np.column_stack(places) + first[:-1]
        self.rows = np.argsort(self.tokens, axis=None, kind="stable") // signs.shape[1]
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(self.tokens.ravel(), minlength=first[-1]))))

    def colliding(self, row: int, wanted: np.ndarray) -> np.ndarray:
        """Rows among those `wanted` (a mask) that collide with this one in at least `matches` coordinates.

        Such a row stands in one of the shortest lists, all but `matches` - 1. Only these are
        merged; the long ones are skipped, and looked at just for the rows found so far.
        """
        if not wanted.any():
            return np.zeros(0, np.int64)
        tokens = self.tokens[row]
        sizes = self.ends[tokens + 1] - self.ends[tokens]
        prefix = tokens[np.argsort(sizes, kind="stable")[: len(tokens) - self.matches + 1]]
        met = np.zeros(len(self.signs), bool)
        for token in prefix[self.ends[prefix + 1] - self.ends[prefix] > 1]:
            met[self.rows[self.ends[token] : self.ends[token + 1]]] = True
        found = np.flatnonzero(met & wanted)
        return found[(self.signs[found] == self.signs[row]).sum(1) >= self.matches]


def _confirmed(
    ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], signs: np.ndarray, matches: int, percent: int
) -> list[tuple[int, int]]:
    """Links that hold together all documents that true pairs connect; pairs already connected are passed over.

    Where two blocks meet, pairs within one of them are left to the task that has that block alone.
    """
    alone = len(set(blocks)) == 1
    postings = _Postings(signs, matches)
    root, row = np.arange(len(ids)), np.arange(len(ids))
    for i in range(1, len(ids)):
        for j in postings.colliding(i, (row < i) & (root != root[i]) & (alone | (blocks != blocks[i]))):
            if root[i] == root[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if i != r]


def near_duplicates(
    docs: DataFrame, k: int = 5, percent: int = 75, coordinates: int = 64, matches: int = 24, block_rows: int = 1024
) -> DataFrame:
    """Groups of documents linked by sets of `k`-word shingles that share `percent` % of their union.

    `docs` needs `doc_id` and `text`. Returns doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether the document is that one). A text
    with fewer words is one shingle; one without words is linked with nothing. Rows that
    share a doc_id are kept or dropped together; a row without one is kept and linked with nothing.

    Two documents at the limit of 75 % agree in fewer than 24 of 64 coordinates, and so stay
    apart, in about 5 of 100 billion cases; all other steps are exact.
    """
    require_checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs, k, coordinates).checkpoint()
    named = sets.where("doc_id IS NOT NULL AND set_code IS NOT NULL")
    classes = named.groupBy("set_code").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("marks").alias("marks")
    )
    classes = classes.checkpoint()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.join(clusters(classes, matches), "doc_id").dropDuplicates(["doc_id"])
    factors = _factors(coordinates)

    def confirm(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        found = [*many_shingles(cell["text"], k)]
        signs = np.stack([signature(s, factors) for s in found])
        links = _confirmed(cell["doc_id"].to_numpy(), cell["block"].to_numpy(), found, signs, matches, percent)
        return pd.DataFrame(links, columns=["doc_id", "other"])

    links = (
        paired_blocks(texts, "cluster", "doc_id", block_rows)
        .groupBy("cluster", "first", "second")
        .applyInPandas(confirm, "doc_id long, other long")
    )
    groups = components(links)
    smallest = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        "set_code", F.coalesce("component", "doc_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sets.drop("signature", "marks")
        .join(smallest, "set_code", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"),
        )
    )
