"""Every stage of the corpus pipeline does its work on the documents it gets, and hands on the same columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import bpe, queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    """The documents, a copy of one, a text with a credential made up for the test, and odd rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    longest = docs.orderBy(F.desc("n_chars")).limit(1)
    changed = lambda doc_id, text: longest.withColumns({"doc_id": F.lit(doc_id).cast("long"), "text": text})
    extra = [
        changed(10**9, F.col("text")),
        changed(10**9 + 1, F.lit("the password=Zx81kQ09vvTr is here")),
        changed(10**9 + 2, F.lit(None).cast("string")),
        changed(10**9 + 3, F.lit("")),
    ]
    for rows in extra:
        docs = docs.unionByName(rows.select(*docs.columns))
    return docs


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_keeps_good_documents(spark, docs, folder):
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = set(by_id(kept))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    known = [d for d in by_id(docs) if labels.get(d) is not None]
    assert sum((d in ids) == (labels[d] == 1) for d in known) >= 0.95 * len(known)


def test_drops_copies(spark, docs, folder):
    left = corpus_pipeline.drop_copies(spark, docs, folder)
    assert left.columns == docs.columns
    before, after = by_id(docs), by_id(left)
    texts = Counter(r.text for r in after.values() if r.text and r.text.strip())
    assert set(after) <= set(before) and max(texts.values()) == 1
    assert 10**9 not in after and {10**9 + 2, 10**9 + 3} <= set(after)


def test_masks_secrets(spark, docs, folder):
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.columns == docs.columns
    before, after = by_id(docs), by_id(masked)
    assert set(before) == set(after)
    assert after[10**9 + 1].text == "the <assign> is here" and after[10**9 + 1].n_chars == 20
    assert all(r.text == before[i].text or "<" in r.text for i, r in after.items())


def test_mixes_sources(spark, docs, folder):
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns
    rows, before = mixed.collect(), by_id(docs)
    assert rows and max(Counter(r.doc_id for r in rows).values()) <= 2
    assert all(r == before[r.doc_id] for r in rows)


def test_all_stages_in_order(spark, folder):
    done = by_id(corpus_pipeline.run(spark, folder))
    texts = by_id(spark.read.parquet(f"{folder}/documents.parquet"))
    assert done and set(done) <= set(texts)
    tokens = spark.createDataFrame([*done.values()][:50])
    for r in bpe.decode(tokens, queries.tokenizer_file()).collect():
        assert r.decoded == texts[r.doc_id].text or "<" in r.decoded
