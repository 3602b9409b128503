"""Passages that documents share, also where words were changed.

Seeds are runs of words picked alike in every document. A seed found in several
places is matched with the first of them. Where neighbouring seeds have their first
places apart, longer keys over several seeds are matched with their own first place, so
that texts sharing a long stretch meet although parts of it occur earlier elsewhere. The
matches of two documents are chained in order: a chain gains the words it covers and pays
for gaps, and a Fenwick tree over the positions in the other document gives the best
chain to continue. Each chain is then aligned word by word, which sets its ends and the
share of words that agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shingles import runs, words

#: Words in a seed, and of how many neighbouring runs one is picked.
SEED, PICK = 4, 4
#: Neighbouring seeds in the longer keys.
KEY_SEEDS = (2, 4, 8, 16)
GAP_COST = 0.1
#: Words between two matches of a chain at most; beyond them a new passage begins.
WIDEST_GAP = 50
#: Words that a passage may go on before its first and after its last match.
REACH = 200


def seeds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and word positions of the seeds: of `PICK` neighbouring runs the one with the smallest code."""
    codes = runs(words(text)[0], SEED)
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    if len(codes) > PICK:
        chosen = np.unique(np.lib.stride_tricks.sliding_window_view(codes, PICK).argmin(1) + np.arange(len(codes) - PICK + 1))
    else:
        chosen = np.array([codes.argmin()])
    return codes[chosen], chosen


def long_keys(at: np.ndarray, codes: np.ndarray, first: np.ndarray, first_at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys over neighbouring seeds of a document whose first places don't follow each other.

    Takes the repeated seeds in order of position, with the document and position of their
    first places. Returns the keys and the positions of their first and last seeds. Where
    the first places follow each other, that document holds the whole key, and the seeds'
    own matches lead to it.
    """
    step = np.diff(first_at)
    apart = np.concatenate(([0], np.cumsum((first[1:] != first[:-1]) | (step <= 0) | (step > WIDEST_GAP))))
    wide = np.concatenate(([0], np.cumsum(np.diff(at) > WIDEST_GAP)))
    found = []
    for n in KEY_SEEDS:
        if len(at) < n:
            break
        i = np.flatnonzero((apart[n - 1 :] > apart[: len(at) - n + 1]) & (wide[n - 1 :] == wide[: len(at) - n + 1]))
        found.append((runs(codes, n)[i], at[i], at[i + n - 1]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (codes[:0], at[:0], at[:0])


def chains(matches: np.ndarray) -> list[np.ndarray]:
    """Split matches (position here, position there) into chains that rise in both documents.

    The best chain is taken first, then the best that ends elsewhere and doesn't run into
    one taken before.
    """
    matches = matches[np.lexsort((-matches[:, 1], matches[:, 0]))]
    here, there = matches[:, 0].tolist(), matches[:, 1].tolist()
    ranks = np.searchsorted(np.unique(there), there).tolist()
    size = max(ranks) + 1
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)
    score, before = [0.0] * len(here), [-1] * len(here)
    for i, (a, b, r) in enumerate(zip(here, there, ranks, strict=True)):
        best, at = (-1e18, -1), r
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        gained = best[0] - GAP_COST * (a + b)
        score[i] = SEED + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
        entry, at = (score[i] + GAP_COST * (a + b), i), r + 1
        while at <= size:
            if tree[at] < entry:
                tree[at] = entry
            at += at & -at
    out, used = [], [False] * len(here)
    for i in sorted(range(len(here)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        whole = matches[chain[::-1]]
        breaks = np.flatnonzero((np.diff(whole, axis=0) > WIDEST_GAP).any(1)) + 1
        out += [part for part in np.split(whole, breaks) if len(part) > 1]
    return out


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Words in the longest common subsequence."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for code in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == code))
        np.maximum.accumulate(row, out=row)
    return int(row[-1])


def _run_on(a: np.ndarray, b: np.ndarray) -> int:
    """How far two texts go on alike: up to the point where agreeing words outweigh others most, twice over."""
    n = min(len(a), len(b), REACH)
    if not n:
        return 0
    gain = np.cumsum(np.where(a[:n] == b[:n], 1, -2))
    stop = np.flatnonzero(gain < np.maximum.accumulate(np.maximum(gain, 0)) - 8)
    gain = gain[: stop[0]] if len(stop) else gain
    return int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0


def _agreeing_between(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> int:
    """Agreeing words from the first to the last of the points, each stretch between two of them on its own."""
    same = 0
    shift = points[:, 1] - points[:, 0]
    for part in np.split(np.arange(len(points)), np.flatnonzero(np.diff(shift)) + 1):
        (x, y), (p, q) = points[part[0]], points[part[-1]]
        if part[0]:
            u, v = points[part[0] - 1]
            same += agreeing(a[u:x], b[v:y])
        wrong = np.concatenate(([0], np.cumsum(a[x:p] != b[y:q])))[points[part, 0] - x]
        same += int(p - x - wrong[-1])
        # One changed word is counted right by place; around more of them, words may agree across a shift.
        for i in part[:-1][np.diff(wrong) > 1]:
            (u, v), (x, y) = points[i], points[i + 1]
            same += agreeing(a[u:x], b[v:y]) - int((a[u:x] == b[v:y]).sum())
    return same


def align(chain: np.ndarray, a: np.ndarray, b: np.ndarray, min_words: int = 0) -> tuple[int, int, int, int, float]:
    """Start and end in both word lists, and the share of words that agree, for a chain of seed matches.

    The ends lie where agreement ends. A passage that is shorter than `min_words` then takes
    in the words around it, on the sides where more of them agree, as changed words at its
    ends belong to it too.
    """
    (a0, b0), (a1, b1) = chain[0], chain[-1] + SEED
    back, on = _run_on(a[:a0][::-1], b[:b0][::-1]), _run_on(a[a1:], b[b1:])
    a0, b0, a1, b1 = int(a0) - back, int(b0) - back, int(a1) + on, int(b1) + on
    same = _agreeing_between(np.vstack(([[a0, b0]], chain[1:], [[a1, b1]])), a, b)
    missing = min_words - min(a1 - a0, b1 - b0)
    if missing > 0:
        before, after = min(a0, b0, missing), min(len(a) - a1, len(b) - b1, missing)
        if before + after >= missing:
            left = np.concatenate(([0], np.cumsum((a[a0 - before : a0] == b[b0 - before : b0])[::-1])))
            right = np.concatenate(([0], np.cumsum(a[a1 : a1 + after] == b[b1 : b1 + after])))
            taken = np.arange(missing - after, before + 1)
            more = left[taken] + right[missing - taken]
            back = int(taken[more.argmax()])
            same += int(more.max())
            a0, b0, a1, b1 = a0 - back, b0 - back, a1 + missing - back, b1 + missing - back
    return a0, a1, b0, b1, same / max(a1 - a0, b1 - b0)


def shared_passages(docs: DataFrame, min_words: int = 50, min_share: float = 0.7) -> DataFrame:
    """Passages of at least `min_words` words that occur in several places, in one document or in several.

    `docs` needs `doc_id` (distinct and filled; other rows are left out) and `text`. One
    row per passage and place: doc_id, start_word, end_word (end exclusive), other_id,
    other_start, other_end and share, the part of the words that agree. A passage held in many
    places is listed once for each with the first place, and for the first place
    with each; for a repeat within one document, other_id is doc_id. A stretch of 7 unchanged
    words always gives a match, and a passage needs two. Texts without words give no rows.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeds(t) for t in batch["text"]]
            if found:
                yield pd.DataFrame(
                    {
                        # 44 bits tell seeds apart, and take less room than 64 on the way.
                        "seed": (np.concatenate([c for c, _ in found]) >> np.uint64(20)).view(np.int64),
                        "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(c) for c, _ in found]),
                        "at": np.concatenate([p for _, p in found]).astype(np.int32),
                    }
                )

    placed = texts.mapInPandas(pick, "seed long, doc_id long, at int")
    first = placed.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select("seed", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"))
    repeated = placed.join(first, "seed")
    elsewhere = "doc_id != other_id OR at != other_at"
    matches = repeated.where(elsewhere).select("doc_id", "other_id", "at", "other_at")

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, *columns in batch.itertuples(index=False):
                at, codes, others, other_at = (np.asarray(c) for c in columns)
                order = at.argsort()
                keys, start, last = long_keys(at[order], codes[order].view(np.uint64), others[order], other_at[order])
                found.append((keys.view(np.int64), np.full(len(keys), doc), start, last))
            if found:
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                yield pd.DataFrame(dict(zip(("key", "doc_id", "at", "last"), columns, strict=True)))

    by_doc = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("at", "seed", "other_id", "other_at")).alias("s"))
    by_doc = by_doc.select("doc_id", "s.at", "s.seed", "s.other_id", "s.other_at")
    keys = by_doc.mapInPandas(extend, "key long, doc_id long, at int, last int")
    first_keys = keys.groupBy("key").agg(F.min(F.struct("doc_id", "at", "last")).alias("first"), F.count("*").alias("n"))
    first_keys = first_keys.where("n > 1").select(
        "key", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"), F.col("first.last").alias("other_last")
    )
    ends = F.array(F.struct("at", "other_at"), F.struct(F.col("last").alias("at"), F.col("other_last").alias("other_at")))
    matches = matches.union(keys.join(first_keys, "key").where(elsewhere).select("doc_id", "other_id", F.inline(ends)))

    pairs = (
        matches.groupBy("doc_id", "other_id")
        .agg(F.collect_list(F.struct("at", "other_at")).alias("m"))
        .where(F.size("m") > 1)
        .select("doc_id", "other_id", "m.at", "m.other_at")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, other, at, other_at in batch.itertuples(index=False):
                both = np.unique(np.asarray(at, np.int64) << 32 | np.asarray(other_at, np.int64))
                found = chains(np.column_stack((both >> 32, both & 0xFFFFFFFF)))
                if found:
                    sizes = np.array([len(c) for c in found], np.int32)
                    rows.append((doc, other, np.concatenate(found).astype(np.int32).tobytes(), sizes.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "other_id", "chains", "sizes"])

    linked = pairs.mapInPandas(link, "doc_id long, other_id long, chains binary, sizes binary")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words of the other document around the chains, so that whole texts needn't travel twice."""
        seen, codes = None, None
        for batch in batches:
            sides = []
            for other, text, linked in zip(batch["other_id"], batch["text"], batch["chains"], strict=True):
                if other != seen:
                    seen, codes = other, words(text)[0].astype(np.uint32)
                there = np.frombuffer(linked, np.int32)[1::2]
                low = max(0, int(there.min()) - REACH)
                sides.append((low, codes[low : int(there.max()) + SEED + REACH].tobytes()))
            yield batch.drop(columns="text").assign(low=[s[0] for s in sides], side=[s[1] for s in sides])

    # Both joins take the texts by the same columns, so that Spark deals them out once.
    sided = (
        linked.withColumnRenamed("doc_id", "here_id")
        .join(texts, F.col("other_id") == F.col("doc_id"))
        .drop("doc_id")
        .mapInPandas(cut, "here_id long, other_id long, chains binary, sizes binary, low long, side binary")
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, codes = None, None
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                if r.doc_id != seen:
                    seen, codes = r.doc_id, words(r.text)[0].astype(np.uint32)
                side, sizes = np.frombuffer(r.side, np.uint32), np.frombuffer(r.sizes, np.int32)
                linked = np.frombuffer(r.chains, np.int32).reshape(-1, 2).astype(np.int64) - (0, r.low)
                covered = np.zeros(len(codes) if len(sizes) > 1 else 0, bool)
                for chain in np.split(linked, np.cumsum(sizes)[:-1]):
                    # A place that a longer chain has brought into a passage with this document needs no second one.
                    if len(covered) and covered[chain[0, 0] : chain[-1, 0] + SEED].all():
                        continue
                    start, end, other, last, share = align(chain, codes, side, min_words)
                    if min(end - start, last - other) >= min_words and share >= min_share:
                        covered[start:end] = True
                        rows.append((r.doc_id, start, end, r.other_id, other + r.low, last + r.low, share))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start_word", "end_word", "other_id", "other_start", "other_end", "share"]
    schema = "doc_id long, start_word long, end_word long, other_id long, other_start long, other_end long, share double"
    found = sided.join(texts, F.col("here_id") == F.col("doc_id")).mapInPandas(measure, schema)
    sides = F.array(
        F.struct(*[F.col(c) for c in names]),
        F.struct(*[F.col(c).alias(n) for c, n in zip(names[3:6] + names[:3] + names[6:], names, strict=True)]),
    )
    return found.select(F.inline(sides))
