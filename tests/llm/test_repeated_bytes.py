import random
from collections import Counter

from orderlake.llm.repeated_bytes import remove_repeats


def brute_force(texts, length):
    raws = {i: (t or "").encode() for i, t in texts}
    seen = Counter(r[i : i + length] for r in raws.values() for i in range(len(r) - length + 1))
    out = {}
    for doc, r in raws.items():
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone, strict=True) if not g))
    return out


def made_up_texts():
    """Made-up texts: shared passages with differing surroundings, copies with edits, periodic and short ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, whole = prose(60), prose(200)
    texts = ["", None, "short", "ab" * 300, "x" * 700, "ab" * 150, whole, whole]
    texts += [prose(rng.randint(5, 120)) + passage[rng.randint(0, 60) :] + prose(40) for _ in range(30)]
    for _ in range(12):
        cut = rng.randint(0, len(whole) - 1)
        texts.append(whole[:cut] + rng.choice("XYZ") + whole[cut + 1 :])
    texts += [passage[:199], passage[:200], passage[:201], prose(50) * 3]
    return [*enumerate(texts)]


def test_matches_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "low", 1) for i, t in texts], "doc_id long, text string, key string, high int")
    for block_rows in (4096, 5):
        rows = remove_repeats(docs, 200, block_rows=block_rows).collect()
        found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in rows}
        assert found == brute_force(texts, 200)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
