"""Codes for the words of a text and for runs of them, 64 bits each, the same on every machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

ROOT, BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES[_SPACE] = 0
#: Bytes worked on at a time; a block ends between words.
BLOCK = 1 << 20


def powers(root: np.uint64, n: int) -> np.ndarray:
    """1, root, root squared and so on, modulo 2**64."""
    out = np.full(n, root, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(ROOT, BLOCK), powers(BACK, BLOCK)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes one to one, so that any bits of them serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ascending(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of ROOT and of its inverse."""
    return (_UP[:n], _DOWN[:n]) if n <= BLOCK else (powers(ROOT, n), powers(BACK, n))


def _block_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    up, down = ascending(len(data))
    inside = ~_SPACE[data]
    edges = np.diff(np.concatenate(([False], inside, [False])).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up, dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts, ends


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words, and where each starts and ends in the UTF-8 bytes.

    Words are stretches without ASCII white space; A-Z count as a-z. A missing text has none.
    """
    raw = (text or "").encode("utf-8", "replace").lower()
    found, at = [], 0
    while at < len(raw):
        end = at + BLOCK
        if end < len(raw):
            breaks = [i for c in b" \n\t\r\v\f" if (i := raw.rfind(bytes([c]), at, end)) >= 0]
            if breaks:
                end = max(breaks) + 1
            else:
                breaks = [i for c in b" \n\t\r\v\f" if (i := raw.find(bytes([c]), end)) >= 0]
                end = min(breaks, default=len(raw))
        codes, starts, ends = _block_codes(np.frombuffer(raw[at:end], np.uint8))
        found.append((codes, starts + at, ends + at))
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def runs(codes: np.ndarray, k: int) -> np.ndarray:
    """A code for every run of `k` words, in order; none for fewer words."""
    n = len(codes) - k + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out ^ codes[i : n + i]) * ROOT + np.uint64(i + 1)
        out ^= out >> np.uint64(29)
    return mixed(out)


def shingles(text: str | None, k: int = 5) -> np.ndarray:
    """The text's distinct runs of `k` words, sorted; a shorter text is one run, one without words has none."""
    codes = words(text)[0]
    return np.unique(runs(codes, min(k, len(codes)))) if len(codes) else codes


def many_shingles(texts: Iterable[str | None], k: int = 5) -> Iterator[np.ndarray]:
    """`shingles` of each text, worked out for many short texts at a time."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= BLOCK // 4:
            yield from _together(batch, k)
            batch, size = [], 0
    yield from _together(batch, k)


def _together(texts: list[str], k: int) -> Iterator[np.ndarray]:
    lengths = [len(t.encode("utf-8", "replace")) + 1 for t in texts]
    codes, starts, _ = words("\n".join(texts))
    edges = np.searchsorted(starts, np.cumsum([0, *lengths]))
    all_runs = runs(codes, k)
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        n = last - first
        yield np.unique(all_runs[first : last - k + 1] if n >= k else runs(codes[first:last], max(1, n)))
