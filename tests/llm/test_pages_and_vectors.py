"""URL verdicts and nearest vectors over made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.neighbours import nearest
from orderlake.llm.url_filter import Rule, judge_pages

RULES = [Rule("allow", "org/"), Rule("block", "bad.org/x/")]


def test_verdicts(spark):
    urls = [
        None,
        "no scheme",
        "http://A.Bad.ORG/x/1?q#f",
        "https://bad.org/y",
        "https://notbad.org/x/",
        "ftp://host#frag",
        "http://a.org",
        "http://q.net/redirect?to=http://bad.org/x/",
    ]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, RULES).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert found[3] == ("bad.org", "/y", "org/", "allow")
    assert found[4] == ("notbad.org", "/x/", "org/", "allow")
    assert found[5][:3] == ("host", "", None)
    assert found[6][:3] == ("a.org", "", None)
    assert found[7][:3] == ("q.net", "/redirect", None)


def test_reputation_passes_to_unlabelled_pages(spark):
    rules = [Rule("block", f"www.spam{i}.com/ad") for i in range(9)] + [Rule("allow", f"www.good{i}.com/ad") for i in range(9)]
    urls = [f"http://www.{k}{i}.com/{p}{n}" for k in ("spam", "good") for i in range(9) for n in range(30) for p in ("ad", "no")]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    for r in judge_pages(pages, rules).collect():
        assert r.verdict == ("block" if "spam" in r.host else "allow")
    assert judge_pages(pages.limit(0), rules).collect() == []


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, []), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    exact = np.array([r.embedding for r in table.where("vec_id < 1000").orderBy("vec_id").collect()])
    found = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=5, part_rows=250, block_rows=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert [*found] == [*range(0, 900, 20)]
    hits = 0
    for q, near in found.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = sorted(range(900), key=lambda i: (-round(scores[i], 9), i))[:5]
        hits += len({i for _, i, _ in near} & set(best))
        assert [r for r, _, _ in near] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in near], [scores[i] for _, i, _ in near])
    assert hits >= 0.9 * 5 * len(found)
    assert {i for _, i, _ in found[320]} == {300, 301, 302, 303, 304} or exact[320] @ exact[320] < (exact @ exact[320]).max()
    few = spark.createDataFrame(rows[:1], "vec_id long, embedding array<float>")
    assert nearest(few, F.lit(True)).collect() == [] and nearest(few.limit(0), F.lit(True)).collect() == []
