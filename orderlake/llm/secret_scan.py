"""Find credentials in texts: fixed patterns, and strings too random to be words.

Patterns cover assignments to telling names, cloud access keys and long hexadecimal
runs. What has no telling form is found by its randomness: over candidate strings a
window slides whose character counts are kept up to date, one character in and one
out, and whose Shannon entropy is held against a limit for the string's character
class. Strings on the allow-list are left out; of a string that a pattern has found in
part, what remains is looked at piece by piece.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Characters that a string found by its entropy has at least.
SHORTEST = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
#: Characters in the blocks that a text is cut into.
BLOCK = 1024
KINDS = ("assign", "access", "hex", "entropy")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Upper and lower case as in no word or joinedWords: a capital with a single small letter that is no short word, or two acronyms in one.
ODD_CASE = (
    r"(?:(?!A[nst]|B[ey]|Do|Go|I[dfnost]|M[cey]|No|O[fknr]|So|To|U[ps]|We)[A-Z][a-z](?![a-z])"
    r"|[A-Z]{2}[a-z][A-Za-z]*[A-Z]{2})"
)
#: Character class of a candidate and the entropy, in bits over a window of 20, that makes it a secret.
#: Numbers, and letters in the case of words, never are one: no window reaches 9 bits.
CLASS_LIMITS = (
    (r"^[0-9+/_=-]+$", 9.0),
    (rf"^(?!.*{ODD_CASE})[^0-9]+$", 9.0),
    (r"^[a-z0-9+/_=-]+$", 3.3),
    (r"^[A-Z0-9+/_=-]+$", 3.3),
    (r"", 3.6),
)
#: Random-looking strings that are no secrets: UUIDs, paths and slugs of words, dates and numbers.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^(?!.*{ODD_CASE})"
    r"[/_=-]?([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))*[/_=-]*$",
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """0, then what `join` makes of 0 and the first value, the first two, and so on up to all of them.

    An array can grow only by being copied. Values are therefore joined in blocks of about the
    square root of their number, and the blocks' own results are joined the same way.
    """
    scan = lambda block: F.aggregate(
        block, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(join(F.element_at(done, -1), v)))
    )

    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        firsts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), width)).otherwise(F.expr("CAST(array() AS array<int>)"))
        return F.transform(firsts, lambda at: scan(F.slice(values, at, width)))

    def joined(blocks: Column) -> Column:
        before = F.slice(scan(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(1), F.size(blocks))
        whole = F.zip_with(
            blocks, before, lambda block, left: F.transform(F.slice(block, F.lit(2), F.size(block)), lambda v: join(left, v))
        )
        return F.concat(F.array(F.lit(0)), F.flatten(whole))

    return _bound(_bound(values, in_blocks), joined)


def _spans(text: Column, pattern: str, matches: Column) -> Column:
    """Start and end (code points, end exclusive) of each match, from the lengths of matches and of the text between."""

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["gap"] + F.length(p["hit"])), lambda a, b: a + b)
        spans = F.zip_with(
            parts,
            F.slice(ends, F.lit(1), F.size(parts)),
            lambda p, at: F.struct(
                (at + p["gap"]).alias("start"), (at + p["gap"] + F.length(p["hit"])).alias("end"), p["hit"].alias("hit")
            ),
        )
        return spans

    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(matches))
    parts = F.zip_with(gaps, matches, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    return F.when(F.size(matches) > 0, _bound(parts, placed))


def replaced(text: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """The text with `fill` in place of its spans, which come in order of their starts and may overlap.

    `fill` gets a span and the end of all spans before it. The text is cut into blocks
    first, as finding a place in it takes time with the length of the text before that place.
    """

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        some = F.slice(blocks, first + 1, F.ceil(end / BLOCK).cast("int") - first)
        return F.when(start < end, F.substring(F.array_join(some, ""), start - first * BLOCK + 1, end - start)).otherwise("")

    def pieces(blocks: Column, spans: Column) -> Column:
        reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        piece = lambda at, s: F.concat(
            cut(blocks, at, F.coalesce(s["start"], F.size(blocks) * BLOCK)), F.coalesce(fill(s, at), F.lit(""))
        )
        return F.array_join(F.zip_with(reached, spans, piece), "")

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return _bound(blocks, lambda blocks: _bound(spans, lambda spans: pieces(blocks, spans)))


def window_entropy(value: Column, window: int) -> Column:
    """Largest Shannon entropy in bits of any window of the string; a shorter string is one window."""
    chars = F.split(value, "")
    outgoing = F.concat(F.array_repeat(F.lit(None).cast("string"), window), chars)
    slot = lambda c: F.coalesce(F.instr(F.lit(SYMBOLS), c), F.lit(0))
    pairs = F.zip_with(
        chars, F.slice(outgoing, 1, F.size(chars)), lambda c, g: F.struct(slot(c).alias("in"), slot(g).alias("out"))
    )
    start = F.struct(
        F.lit(0).alias("i"),
        F.array_repeat(F.lit(0), len(SYMBOLS)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(0.0).alias("last"),
        F.lit(0.0).alias("best"),
    )
    xlogx = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))

    def step(acc: Column, pair: Column) -> Column:
        up = F.get(acc["counts"], pair["in"] - 1)
        down = F.get(acc["counts"], pair["out"] - 1)
        gain = xlogx(up + 1) - xlogx(up) + F.coalesce(xlogx(down - 1) - xlogx(down), F.lit(0.0))
        total = acc["sum"] + F.when(pair["in"] == pair["out"], F.lit(0.0)).otherwise(gain)
        n = F.least(acc["i"] + 1, F.lit(window))
        entropy = F.log2(n) - total / n
        counts = F.transform(
            acc["counts"],
            lambda c, j: c + (j + 1 == pair["in"]).cast("int") - (j + 1 == pair["out"]).cast("int"),
        )
        return F.struct(
            (acc["i"] + 1).alias("i"),
            counts.alias("counts"),
            total.alias("sum"),
            entropy.alias("last"),
            F.when(acc["i"] + 1 >= window, F.greatest(acc["best"], entropy)).otherwise(acc["best"]).alias("best"),
        )

    return F.aggregate(pairs, start, step, lambda a: F.when(a["i"] < window, a["last"]).otherwise(a["best"]))


def _random_enough(value: Column, window: int, limits: Sequence[tuple[str, float]], allowed: Sequence[str]) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(limits):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | value.rlike(pattern)
    return F.when(listed | (limit > 8), F.lit(False)).otherwise(window_entropy(value, window) >= limit)


def find_secrets(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    window: int = 20,
    limits: Sequence[tuple[str, float]] = CLASS_LIMITS,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """Add `secrets` to the columns in `keep`: an array of (start, rank, end, hit), in order.

    `rank` numbers the kinds in KINDS. Spans of one kind never overlap; spans of
    different kinds may, but a string found only by its entropy overlaps no other.
    A NULL or empty text has an empty array.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX), strict=False))
    matches = {k: F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()}
    found = docs.select(F.struct(*keep).alias("kept"), text.alias("text"), *matches.values())
    spans = found.select("kept", "text", *[_spans(F.col("text"), p, F.col(k)).alias(k) for k, p in patterns.items()])
    value_long = lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 6
    kind = lambda name: F.coalesce(
        F.transform(
            name,
            lambda s: F.struct(s["start"], F.lit(KINDS.index(name)).alias("rank"), s["end"], s["hit"]),
        ),
        F.expr("CAST(array() AS array<struct<start:int,rank:int,end:int,hit:string>>)"),
    )
    spans = spans.withColumn("assign", F.filter("assign", value_long))
    spans = spans.select("kept", "text", F.array_sort(F.concat(kind("assign"), kind("access"), kind("hex"))).alias("base"))
    # What the patterns have found is blanked out, so that candidates are the pieces around it.
    blank = lambda s, reached: F.repeat(F.lit(" "), s["end"] - F.greatest(s["start"], reached))
    rest = F.when(F.size("base") == 0, F.col("text")).otherwise(replaced(F.col("text"), F.col("base"), blank))
    spans = spans.select("kept", "base", rest.alias("rest"))
    spans = spans.select("kept", "base", "rest", F.regexp_extract_all("rest", F.lit(CANDIDATE), F.lit(0)).alias("entropy"))
    spans = spans.select("kept", "base", _spans(F.col("rest"), CANDIDATE, F.col("entropy")).alias("entropy"))
    spans = spans.withColumn(
        "entropy", F.filter("entropy", lambda s: _random_enough(s["hit"], window, limits, allowed))
    )
    return spans.select("kept.*", F.array_sort(F.concat("base", kind("entropy"))).alias("secrets"))


def redact(docs: DataFrame, columns: Sequence[str], mask: str = "<{}>") -> DataFrame:
    """The documents with every secret replaced by its kind, and `n_chars` counted anew.

    Overlapping spans are replaced by one mask, that of the first. Documents without
    secrets, and NULL texts, stay as they are.
    """
    found = find_secrets(docs, keep=columns)
    kinds = F.array(*[F.lit(mask.format(k)) for k in KINDS])
    masked = lambda s, reached: F.when(s["start"] >= reached, F.get(kinds, s["rank"]))
    clean = F.when(F.size("secrets") == 0, F.col("text")).otherwise(replaced(F.col("text"), F.col("secrets"), masked))
    out = found.withColumn("clean", clean)
    fresh = {"text": F.col("clean"), "n_chars": F.coalesce(F.length("clean").cast("long"), F.col("n_chars"))}
    return out.select(*[fresh.get(c, F.col(c)).alias(c) for c in columns])


def written(secrets: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    part = lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(secrets, part), ",")
