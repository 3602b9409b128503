"""Document fingerprints by winnowing.

Every run of `k` characters gets a hash, so that short texts, and those written without
spaces, have several. Of every `window` consecutive hashes the smallest is
selected, the rightmost of equal ones, and its position is kept. Two texts that share a
run of `window + k - 1` characters always share a selected hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
LAST = 2**32 - 1


def winnow(docs: DataFrame, text: str = "text", name: str = "fingerprint", k: int = 6, window: int = 5) -> DataFrame:
    """Add `name`, an array of (hash, position) in order of position, to the documents.

    Characters are code points, and a stretch of white space counts as one space, at the ends
    as none. Positions count them from 0. A text with fewer than `k` is one run; a NULL text,
    and one of white space only, has an empty fingerprint. Fewer runs than a window holds
    are one window. A column that is called `name` already is replaced.
    """
    rest = [c for c in docs.columns if c != name]
    spaced, cut, least = (f"{name} {step} {'_'.join(rest)}" for step in ("spaced", "runs", "least"))
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))
    # A run starts at every character, but not within one that takes two UTF-16 units.
    every_run = rf"(?s)(?=(.{{{k}}}))"
    matches = lambda pattern: F.regexp_extract_all(spaced, F.lit(pattern), F.lit(1))
    runs = (
        F.when(F.col(spaced) == "", F.array().cast("array<string>"))
        .when(F.length(spaced) <= k, F.array(spaced))
        .when(F.col(spaced).rlike(r"[\x{10000}-\x{10FFFF}]"), matches(every_run + r"(?![\uDC00-\uDFFF])"))
        .otherwise(matches(every_run))
    )
    # The hash stands above the position counted backwards, so that the minimum prefers the rightmost.
    keys = F.transform(cut, lambda run, i: F.xxhash64(run).bitwiseOR(F.lit(LAST)) - i)
    found = docs.withColumn(spaced, F.regexp_replace(trimmed, f"[{SPACE}]+", " ")).withColumn(cut, runs).withColumn(least, keys)
    # Minima of ever wider windows; past the end a window holds fewer hashes.
    width = 1
    while width < window:
        step = min(width, window - width)
        ahead = F.slice(least, F.lit(step + 1), F.size(least))
        found = found.withColumn(least, F.zip_with(least, ahead, lambda a, b: F.least(a, b)))
        width += step
    windows = F.greatest(F.size(least) - (window - 1), F.least(F.size(least), F.lit(1)))
    selected = lambda c: F.struct(
        F.shiftright(c, 32).cast("int").alias("hash"), (F.lit(LAST) - c.bitwiseAND(F.lit(LAST))).cast("int").alias("position")
    )
    return found.withColumn(least, F.array_distinct(F.slice(least, F.lit(1), windows))).select(
        *rest, F.transform(least, selected).alias(name)
    )


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a part of the mean number of hashes, 0 to 1; two texts without hashes are alike."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), both), F.lit(1.0))
