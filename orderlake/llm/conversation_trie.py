"""The prefixes that conversations share, by a Z-fast trie.

A node stands for a sequence of first turns and is named by a hash of it, so that the names
along a conversation give all its prefixes. Each task inserts its conversations batch by
batch into a compacted trie, which keeps only nodes where conversations part or end. A node is
filed under its handle: the name at the depth, along its edge, that is divisible by the
largest power of two. That lets a binary search over depths find the node where a
conversation leaves the trie. Edges are then expanded to one row per turn, which carry
sums over the batch, and rows of one name are added up.

Sums over subtrees need no walk: each node belongs to its smallest conversation, which owns
a last stretch of its own turns. The text before that stretch is what it shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import require_checkpoint_dir

#: Bytes of a node's name.
NAME = 16
ROOT = bytes(NAME)


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie over paths, lists of names from the root's on; `ends[i]` lists the paths that end at node i."""

    def __init__(self) -> None:
        self.paths: list[Sequence[bytes]] = [[ROOT]]
        self.depth, self.parent, self.path = [0], [-1], [0]
        self.ends: list[list[int]] = [[]]
        self.handles: dict[bytes, int] = {}
        self.below: dict[bytes, int] = {}

    def _add(self, parent: int, depth: int, path: int) -> int:
        self.depth.append(depth)
        self.parent.append(parent)
        self.path.append(path)
        self.ends.append([])
        node = len(self.depth) - 1
        self._file(node)
        return node

    def _file(self, node: int) -> None:
        above, names = self.depth[self.parent[node]], self.paths[self.path[node]]
        self.handles[names[fattest(above, self.depth[node])]] = node
        self.below[names[above + 1]] = node

    def deepest(self, path: Sequence[bytes]) -> int:
        """The last node that the path passes or ends at."""
        low, high, node = 0, len(path) - 1, 0
        while low < high:
            middle = fattest(low, high)
            met = self.handles.get(path[middle])
            if met is not None and self.depth[met] < len(path) and path[self.depth[met]] == self.name(met):
                low, node = self.depth[met], met
            else:
                high = middle - 1
        return node

    def name(self, node: int) -> bytes:
        return self.paths[self.path[node]][self.depth[node]]

    def insert(self, path: Sequence[bytes], label: int) -> None:
        node, last = self.deepest(path), len(path) - 1
        if self.depth[node] < last:
            self.paths.append(path)
            exit = self.below.get(path[self.depth[node] + 1])
            if exit is not None:
                node = self._split(exit, path)
            if self.depth[node] < last:
                node = self._add(node, last, len(self.paths) - 1)
        self.ends[node].append(label)

    def _split(self, node: int, path: Sequence[bytes]) -> int:
        """Cut the edge above a node where the path leaves it."""
        names = self.paths[self.path[node]]
        above = self.depth[self.parent[node]]
        low, high = above + 1, min(self.depth[node], len(path))
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if names[middle] == path[middle] else (low, middle)
        del self.handles[names[fattest(above, self.depth[node])]]
        fork = self._add(self.parent[node], low, self.path[node])
        self.parent[node] = fork
        self._file(node)
        return fork


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """`conv_id`, `names` of its prefixes and `sizes`, the code points up to each; from the root on."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    place = F.struct(F.col("turn").isNotNull(), "turn", "role", digest.alias("digest"), F.length("text").alias("size"))
    gathered = filled.groupBy("conv_id").agg(F.array_sort(F.collect_list(place)).alias("t"))
    gathered = gathered.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        gathered = conversations.select("conv_id").distinct().join(gathered, "conv_id", "left")

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, sizes = [], []
            for digests, lengths in zip(batch["digests"], batch["sizes"], strict=True):
                path = [ROOT]
                for digest in digests if digests is not None else ():
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=NAME).digest())
                names.append(b"".join(path))
                sizes.append(np.cumsum([0, *(lengths if lengths is not None else ())]))
            yield pd.DataFrame({"conv_id": batch["conv_id"], "names": names, "sizes": sizes})

    return gathered.mapInPandas(chain, "conv_id long, names binary, sizes array<long>")


def expanded(paths: DataFrame) -> DataFrame:
    """One row per node and batch of conversations, from paths with `shared` code points and `leaf` (1 or 0)."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trie = ZFastTrie()
            for i, names in enumerate(batch["names"]):
                trie.insert([names[at : at + NAME] for at in range(0, len(names), NAME)], i)
            yield _rows(trie, batch)

    schema = "node binary, parent binary, depth long, conv_id long, n_convs long, n_leaves long, saved_tokens long"
    return paths.select("conv_id", "names", "sizes", "shared", "leaf").mapInPandas(build, schema)


def _rows(trie: ZFastTrie, batch: pd.DataFrame) -> pd.DataFrame:
    ids, shared, leaf = (batch[c].to_numpy() for c in ("conv_id", "shared", "leaf"))
    count = len(trie.depth)
    members, leaves, text = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
    first = np.full(count, -1)
    for node in sorted(range(count), key=lambda n: -trie.depth[n]):
        for i in trie.ends[node]:
            members[node] += 1
            leaves[node] += leaf[i]
            text[node] += shared[i]
            if first[node] < 0 or ids[i] < ids[first[node]]:
                first[node] = i
        up = trie.parent[node]
        if up >= 0:
            members[up] += members[node]
            leaves[up] += leaves[node]
            text[up] += text[node]
            if first[up] < 0 or ids[first[node]] < ids[first[up]]:
                first[up] = first[node]
    out = []
    for node in range(count):
        low = trie.depth[trie.parent[node]] + 1 if node else 0
        names = trie.paths[trie.path[node]]
        depths = np.arange(low, trie.depth[node] + 1)
        before = np.asarray(batch["sizes"].iloc[first[node]])[np.maximum(depths - 1, 0)]
        own = shared[first[node]]
        saved = text[node] - own - (members[node] - 1) * before + np.maximum(own - before, 0)
        for depth, tokens in zip(depths.tolist(), saved.tolist(), strict=True):
            parent = names[depth - 1] if depth else None
            out.append((names[depth], parent, depth, ids[first[node]], members[node], leaves[node], tokens))
    return pd.DataFrame(out, columns=["node", "parent", "depth", "conv_id", "n_convs", "n_leaves", "saved_tokens"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, with the conversations that begin with it.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by number, missing ones first, then by role; a missing role or text is empty. Conversations
    listed in `conversations` count even if they have no turns.

    Returns one row per node: node and parent (names; the root has no parent), depth (turns),
    conv_id (its smallest conversation), parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children below it or itself), saved_tokens (code points that needn't be kept again
    when its subtree stores each node's last text once) and ends (conversations
    that end there, ascending). No conversations give no rows.
    """
    require_checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    unowned = paths.select("*", F.lit(0).cast("long").alias("shared"), F.lit(0).cast("long").alias("leaf"))
    nodes = expanded(unowned).groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = nodes.checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("from"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    # A conversation without nodes of its own shares all its text.
    shared = F.when(F.col("from").isNull(), F.element_at("sizes", -1)).when(F.col("from") == 0, F.lit(0))
    owned = paths.join(owners, "conv_id", "left").select(
        "conv_id",
        "names",
        "sizes",
        shared.otherwise(F.get("sizes", F.col("from").cast("int") - 1)).alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
    )
    sums = expanded(owned).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = paths.groupBy(F.expr(f"substring(names, -{NAME}, {NAME})").alias("node")).agg(F.array_sort(F.collect_list("conv_id")).alias("ends"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node")
        .join(ends, "node", "left")
        .join(above, "parent", "left")
        .select(
            "node",
            "parent",
            "depth",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends", F.array().cast("array<bigint>")).alias("ends"),
        )
    )
