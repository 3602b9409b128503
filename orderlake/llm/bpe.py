"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A piece of text starts as single bytes. A segment tree over its adjacent pairs holds
each pair's merge rank; its root is the lowest rank, the leftmost of equal ones. That
pair is merged, the leaves beside it are updated in logarithmic time, and so on until
no pair can be merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

#: Unicode white space as the tokenizers' pattern engine defines it.
SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
#: The byte-level split into words, numbers, signs and space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
STRETCHES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Encoded stretches that a worker remembers before it forgets half of them, and characters encoded at a time.
REMEMBERED, TOGETHER = 300_000, 2_000_000
NONE = 1 << 62


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Merge ranks by pair, and the merging of many pieces side by side."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]) -> None:
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array(merged, np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which two ids merge; NONE where they don't, or where one is missing (-1)."""
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (a >= 0) & (b >= 0), self.ranks[at], NONE)

    def apply(self, pieces: list[bytes], singles: np.ndarray) -> list[bytes]:
        """The packed ids of each piece (none may be empty); pieces with trees of one height are worked on together."""
        out = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        heights = np.ceil(np.log2(np.maximum(lengths - 1, 1))).astype(np.int64)
        for height in np.unique(heights):
            members = np.flatnonzero(heights == height)
            at_once = max(1, (1 << 20) >> int(height))
            for first in range(0, len(members), at_once):
                some = members[first : first + at_once]
                start = singles[np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)]
                ids = self._merge(start, lengths[some], 1 << int(height))
                packed = ids[ids >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((ids >= 0).sum(1))).tolist()
                for i, low, high in zip(some.tolist(), [0, *ends], ends, strict=False):
                    out[i] = packed[low:high]
        return out

    def _merge(self, start: np.ndarray, lengths: np.ndarray, leaves: int) -> np.ndarray:
        """Merge rows of ids, given end to end; -1 stands where an id went into another.

        One segment tree per row: a leaf holds rank and position, so that a root is the
        leftmost lowest rank.
        """
        n = len(lengths)
        # The spare places at the end stand for the ends of the piece: they are never merged.
        ids = np.full((n, leaves + 2), -1, np.int64)
        ids[np.arange(leaves + 2) < lengths[:, None]] = start
        place = np.arange(leaves)
        tree = np.full((n, 2 * leaves), NONE, np.int64)
        rank = self.rank(ids[:, :leaves], ids[:, 1 : leaves + 1])
        tree[:, leaves:] = np.where(rank < NONE, rank * leaves + place, NONE)
        level = leaves // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        # Rows lie end to end from here on: `row` and `root` are where a row of ids and its tree begin.
        width, flat, trees = leaves + 2, ids.ravel(), tree.ravel()
        after = np.tile(np.minimum(np.arange(1, leaves + 3), leaves), n)
        before = np.tile(np.concatenate(([leaves + 1], np.arange(leaves + 1))), n)
        rows = np.flatnonzero(tree[:, 1] < NONE)
        row, root = rows * width, rows * 2 * leaves
        while len(row):
            rank, left = np.divmod(trees[root + 1], leaves)
            right, previous = after[row + left], before[row + left]
            following = after[row + right]
            merged = self.merged[rank]
            flat[row + left], flat[row + right] = merged, -1
            after[row + left], before[row + following] = following, left
            # The last id of a piece has no leaf: what is set for it goes to the unused place 0.
            trees[np.where(right < leaves, root + leaves + right, root)] = NONE
            rank = self.rank(merged, flat[row + following])
            trees[root + leaves + left] = np.where(rank < NONE, rank * leaves + left, NONE)
            rank = self.rank(flat[row + previous], merged)
            spot = np.where(previous < leaves, root + leaves + previous, root)
            trees[spot] = np.where(rank < NONE, rank * leaves + previous, NONE)
            nodes = [leaves + np.minimum(p, leaves - 1) for p in (right, left, previous)]
            level = leaves
            while level > 1:
                level //= 2
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    below = root + 2 * node
                    trees[root + node] = np.minimum(trees[below], trees[below + 1])
            stay = trees[root + 1] < NONE
            row, root = row[stay], root[stay]
        return ids


class ByteTokenizer:
    """Encodes and decodes with the vocabulary of a `tokenizers` file of the byte-level BPE kind."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        as_byte = {letter: byte for byte, letter in enumerate(letters)}
        self.singles = np.array([vocab[letter] for letter in letters], np.int64)
        pairs = spec["model"]["merges"]
        self.merges = Merges([(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, i in vocab.items():
            self.pieces[i] = bytes(as_byte[c] for c in token)
        for token, i in self.added.items():
            self.pieces[i] = token.encode()
        self.known: dict[str, bytes] = {}

    def _learn(self, stretches: set[str]) -> None:
        """Encode stretches of text and remember them."""
        if len(self.known) > REMEMBERED:
            # The earliest are the most frequent ones.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        stretches = [*(stretches - self.known.keys())]
        whole = [s for s in stretches if s.isalpha() or (s[0] == " " and s[1:].isalpha())]
        mixed = {s: PIECES.findall(s) for s in set(stretches).difference(whole)}
        pieces = [*set(whole).union(*mixed.values())]
        packed = dict(zip(pieces, self.merges.apply([p.encode() for p in pieces], self.singles), strict=True))
        self.known.update({s: packed[s] for s in whole})
        self.known.update({s: b"".join([packed[p] for p in parts]) for s, parts in mixed.items()})

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        The split never joins a character to white space after it. So white space and
        what follows are encoded, and remembered, by themselves, for many texts at a time.
        """
        batch, size = [], 0
        for text in texts:
            batch.append(self._stretches(text or ""))
            size += len(text or "")
            if size > TOGETHER:
                yield from self._encode(batch)
                batch, size = [], 0
        yield from self._encode(batch)

    def _stretches(self, text: str) -> list[str]:
        if self.added and any(token in text for token in self.added):
            parts = re.split("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")", text)
            return [s for part in parts for s in ([part] if part in self.added else STRETCHES.findall(part))]
        return STRETCHES.findall(text)

    def _encode(self, batch: list[list[str]]) -> Iterator[bytes]:
        self._learn(set().union(*batch) - self.added.keys())
        for token, i in self.added.items():
            self.known[token] = i.to_bytes(4, "little")
        for stretches in batch:
            yield b"".join(map(self.known.__getitem__, stretches))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def _mapped(docs: DataFrame, source: str, added: StructType, compute) -> DataFrame:
    names = [f.name for f in added]
    kept = docs.select(*[c for c in docs.columns if c not in names])
    schema = StructType([*kept.schema.fields, *added.fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**compute(batch[source]))

    return kept.mapInPandas(run, schema)


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `ids` (packed little-endian unsigned 32-bit integers) and `n_tokens` to the documents.

    A NULL text counts as empty and has no tokens. The vocabulary file is read where the
    job is planned and goes out with it. Columns called `ids` or `n_tokens` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_path))

    def compute(texts: pd.Series) -> dict[str, list]:
        ids = [*shared.value.encode(texts)]
        return {"ids": ids, "n_tokens": [len(i) // 4 for i in ids]}

    return _mapped(docs, text, StructType().add("ids", BinaryType()).add("n_tokens", LongType()), compute)


def decode(tokens: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the text of the packed ids; NULL ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_path))

    def compute(packed: pd.Series) -> dict[str, list]:
        return {"decoded": [shared.value.decode(i) if i else "" for i in packed]}

    return _mapped(tokens, ids, StructType().add("decoded", StringType()), compute)
