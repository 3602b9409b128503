"""Document quality by attention over passages.

Only whole documents are labelled, yet often a part of them decides. Every passage is
encoded on its own; a gated attention, learned from the document labels alone, weighs
the passages, and the weighted mean of their codes gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

#: Bytes in a passage.
PASSAGE = 1024
#: Byte classes whose share of a passage is a feature.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:'\"-()",
    b"!?",
    b"|",
    b"#$%&*@^~+=",
    b"<>/\\{}[]_",
    bytes(range(128, 256)),
)
_CLASS_OF = np.zeros(256, np.int8)
for _number, _members in enumerate(CLASSES, 1):
    _CLASS_OF[list(_members)] = _number
FEATURES = len(CLASSES) + 4


def passage_features(text: str | None) -> np.ndarray:
    """One row of features per passage of the text, float32; an empty text is one empty passage.

    Shares of byte classes, mean word length, and the shares of words that repeat the
    word before or the one before that.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros((1, FEATURES), np.float32)
    n = -(-len(data) // PASSAGE)
    classes = _CLASS_OF[data]
    place = np.arange(len(data)) // PASSAGE
    counts = np.bincount(place * (len(CLASSES) + 1) + classes, minlength=n * (len(CLASSES) + 1)).reshape(n, -1)
    length = counts.sum(1, keepdims=True)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, : len(CLASSES)] = counts[:, 1:] / length
    space = (classes == 4) | (classes == 5)
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if len(starts):
        # A word's code: the sum of its bytes, each by a weight for its place in the word.
        inside = np.where(space, 0, data).astype(np.int64)
        since = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))[-len(data) :] if starts[0] == 0 else None
        if since is None:
            first = np.zeros(len(data), np.int64)
            first[starts] = starts
            since = np.arange(len(data)) - np.maximum.accumulate(first)
        codes = np.add.reduceat(inside * (since * 2654435761 % 1000003 + 7), starts)
        words = np.bincount(starts // PASSAGE, minlength=n)
        again = lambda k: np.bincount(
            starts[k:] // PASSAGE, weights=(codes[k:] == codes[:-k]).astype(float), minlength=n
        ) / np.maximum(words, 1)
        out[:, -4] = np.minimum(length[:, 0] / np.maximum(words, 1) / 20, 5)
        out[:, -3] = again(1) if len(starts) > 1 else 0
        out[:, -2] = again(2) if len(starts) > 2 else 0
    out[:, -1] = 1 / np.sqrt(length[:, 0])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder (`encode`), the gated attention (`what`, `gate`, `weigh`) and the output (`score`)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at `starts` in the stacked features, with all steps."""
        w = self.weights
        x = np.column_stack(((features - self.mean) / self.scale, np.ones(len(features))))
        code = np.tanh(x @ w["encode"])
        what, gate = np.tanh(code @ w["what"]), _sigmoid(code @ w["gate"])
        logit = (what * gate) @ w["weigh"]
        sizes = np.diff(np.append(starts, len(x)))
        grown = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        share = grown / np.repeat(np.add.reduceat(grown, starts), sizes)
        whole = np.add.reduceat(code * share[:, None], starts)
        score = _sigmoid(whole @ w["score"][:-1] + w["score"][-1])
        return {"x": x, "code": code, "what": what, "gate": gate, "share": share, "whole": whole, "score": score, "sizes": sizes}


def fit(features: list[np.ndarray], labels: np.ndarray, width: int = 16, rounds: int = 400, seed: int = 5) -> AttentionModel:
    """Learn from whole documents by gradient descent (Adam) on the log loss."""
    stacked = np.concatenate(features).astype(float)
    starts = np.concatenate(([0], np.cumsum([len(f) for f in features])[:-1])).astype(np.int64)
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES + 1, width), "what": (width, width), "gate": (width, width), "weigh": width, "score": width + 1}
    weights = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()}
    model = AttentionModel(stacked.mean(0), stacked.std(0) + 1e-3, weights)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for t in range(1, rounds + 1):
        s = model.forward(stacked, starts)
        spread = lambda v: np.repeat(v, s["sizes"], axis=0)
        off = (s["score"] - labels) / len(labels)
        d_whole = off[:, None] * weights["score"][:-1]
        pull = (s["code"] * spread(d_whole)).sum(1)
        d_logit = s["share"] * (pull - spread(np.add.reduceat(s["share"] * pull, starts)))
        d_product = d_logit[:, None] * weights["weigh"]
        d_what = d_product * s["gate"] * (1 - s["what"] ** 2)
        d_gate = d_product * s["what"] * s["gate"] * (1 - s["gate"])
        d_code = s["share"][:, None] * spread(d_whole) + d_what @ weights["what"].T + d_gate @ weights["gate"].T
        slopes = {
            "encode": s["x"].T @ (d_code * (1 - s["code"] ** 2)),
            "what": s["code"].T @ d_what,
            "gate": s["code"].T @ d_gate,
            "weigh": (s["what"] * s["gate"]).T @ d_logit,
            "score": np.append(s["whole"].T @ off, off.sum()),
        }
        for k, slope in slopes.items():
            slope = slope + 1e-5 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] -= 0.03 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents kept apart from learning: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = 4000) -> AttentionModel:
    """Fit the model on at most `max_documents` labelled documents that are not held out, chosen by a hash.

    Labels other than 0 and 1 and ids without a document are ignored. Without any label
    every document scores one half.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [passage_features(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": packed})

    rows = texts.mapInPandas(measure, "doc_id long, label double, features binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["features"])))
    if not rows:
        zero = {k: np.zeros(s) for k, s in {"encode": (FEATURES + 1, 1), "what": (1, 1), "gate": (1, 1), "weigh": 1, "score": 2}.items()}
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), zero)
    features = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(features, np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1, higher is better) to the documents; a column of that name is replaced.

    Every passage of the whole text counts. A NULL text scores like an empty one.
    """
    kept = docs.select(*[c for c in docs.columns if c != "score"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [passage_features(t) for t in batch[text]]
            scores = np.zeros(0)
            if features:
                starts = np.concatenate(([0], np.cumsum([len(f) for f in features])[:-1])).astype(np.int64)
                scores = model.forward(np.concatenate(features).astype(float), starts)["score"]
            yield batch.assign(score=scores)

    return kept.mapInPandas(run, StructType([*kept.schema.fields]).add("score", DoubleType()))
