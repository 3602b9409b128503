"""The secret scan against a plain scan of each text, and its speed on texts with many matches."""

import math
import random
import re
from collections import Counter

import pytest

from orderlake.llm import secret_scan


def most_random(value, window=20):
    windows = [Counter(value[i : i + window]) for i in range(max(1, len(value) - window + 1))]
    n = min(window, len(value))
    return max(-sum(c / n * math.log2(c / n) for c in w.values()) for w in windows)


def plain_scan(text):
    base = [("assign", m) for m in re.finditer(secret_scan.ASSIGN, text) if len(m[2]) >= 6]
    base += [(kind, m) for kind in ("access", "hex") for m in re.finditer(getattr(secret_scan, kind.upper()), text)]
    free = list(text)
    for _, m in base:
        free[m.start() : m.end()] = " " * (m.end() - m.start())
    found = [(m.start(), kind, m.end()) for kind, m in base]
    for m in re.finditer(secret_scan.CANDIDATE, "".join(free)):
        limit = next(bits for pattern, bits in secret_scan.CLASS_LIMITS if re.search(pattern, m[0]))
        if not any(re.search(p, m[0]) for p in secret_scan.ALLOWED) and most_random(m[0]) >= limit:
            found.append((m.start(), "entropy", m.end()))
    return sorted(found, key=lambda s: (s[0], secret_scan.KINDS.index(s[1]), s[2]))


@pytest.fixture(scope="module")
def texts():
    """Random strings in the shape of credentials, made up for the test; many touch or overlap."""
    rng = random.Random(4)
    some = lambda chars: "".join(rng.choice(chars) for _ in range(rng.randint(3, 60)))
    shapes = ("0123456789abcdef", "ABCDEFGHIJabcdefghij0123456789+/_=-", "ABCXYZ0123456789", "abcdefghijklm")
    part = lambda: rng.choice(["token=", "é𝄞 ", "API_KEY: ", "AKIA", "TOKEN=", ""]) + some(rng.choice(shapes)) + rng.choice(["-", "", ".", "\n"])
    made = ["".join(part() for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", "word " * 5000, "".join(part() + " " for _ in range(5000)), *made]


def test_equals_a_plain_scan(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, secret_scan.KINDS[s.rank], s.end) for s in found[i]] == plain_scan(text or ""), i
        assert all(s.hit == text[s.start : s.end] for s in found[i])


def test_masks_leave_the_rest_alone(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "0L AS n_chars")
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, docs.columns).collect()}
    for i, text in enumerate(texts):
        out, at = [], 0
        for start, kind, end in plain_scan(text or ""):
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        assert clean[i] == (text and "".join(out) + text[at:])
