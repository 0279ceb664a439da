"""Score documents for toxicity from the character n-grams they contain.

Method: a linear classifier whose features are scaled by naive Bayes log-count
ratios. Each document is the set of its hashed character n-grams (4 to 6 code
points, lower case). For every n-gram the log ratio of its smoothed frequency
in toxic and other documents is its feature value where present; a logistic
regression over the n-grams that tell the classes apart best gives the score.

The classifier learns from at most about ``TRAINING_ROWS`` labelled documents,
drawn by a hash of their id; n-gram counts are taken by Spark and only
``FEATURES`` of them, and the training rows' hits among these, reach the
driver. Scoring reads every whole text and nothing but the text.

Defined results: a null or empty text scores as a document without n-grams; a
null id is scored like any other row and never trained on; repeated rows score
alike; labels without a value are ignored; without labels of both kinds every
score is the share of toxic ones (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables

SIZES = (4, 5, 6)
BUCKETS = 1 << 22
FEATURES = 4096
TRAINING_ROWS = 30_000
THRESHOLD = 0.7

_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None) -> np.ndarray:
    """The hash bucket of every character n-gram of a text, repeats included."""
    letters = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found, value = [], np.zeros(len(letters), np.uint64)
    for i in range(max(SIZES)):
        if len(letters) <= i:
            break
        value = value[: len(letters) - i] * _STEP + letters[i:] + np.uint64(1)
        if i + 1 in SIZES:
            found.append((value * _STEP >> np.uint64(42)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, np.int64)


@dataclass
class Model:
    """Weights of the chosen n-gram buckets (sorted), for n-grams that are present."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def positions(self) -> np.ndarray:
        """For every bucket its place among the chosen ones plus one, or 0."""
        places = np.zeros(BUCKETS, np.int16)
        places[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return places

    def score(self, hits: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[hits].sum()))))


def _hits(places: np.ndarray, text: str | None) -> np.ndarray:
    found = places[ngrams(text)]
    return np.unique(found[found > 0]).astype(np.int64) - 1


def _class_counts(rows: DataFrame) -> DataFrame:
    """``bucket, toxic, other``: how many documents of each class hold an n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label, np.unique(ngrams(text))] += 1
        seen = np.flatnonzero(counts.any(0))
        for part in np.array_split(seen, len(seen) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int64()), pa.array(counts[1, part], pa.int64()), pa.array(counts[0, part], pa.int64())],
                names=["bucket", "toxic", "other"],
            )

    parts = rows.mapInArrow(count, "bucket long, toxic long, other long")
    return parts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _telling(counts: DataFrame, toxic: int, other: int, features: int) -> DataFrame:
    """The n-grams that tell the classes apart best, with their log-count ratio."""
    p, q = (F.col("toxic") + 1) / (toxic + 2), (F.col("other") + 1) / (other + 2)
    both = (F.col("toxic") + F.col("other")) / (toxic + other)
    spread = toxic * F.pow(p - both, 2) + other * F.pow(q - both, 2)
    ranked = counts.where("toxic + other >= 3").select("bucket", F.log(p / q).alias("ratio"), (spread / (both * (1.001 - both))).alias("gain"))
    return ranked.orderBy(F.desc("gain"), "bucket").limit(features)


def _logistic(rows: np.ndarray, features: np.ndarray, ratios: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent over (row, feature) pairs of present n-grams."""
    weights, bias, n = np.zeros(len(ratios)), float(np.log(labels.mean() / (1 - labels.mean()))), len(labels)
    values = ratios[features]
    # the largest squared row norm bounds the curvature of the loss
    rate = 4 / (np.bincount(rows, values**2, n).mean() * 8 + 1)
    ahead, last, momentum = weights, weights, 1.0
    for _ in range(500):
        margin = bias + np.bincount(rows, values * ahead[features], n)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        last, weights = weights, ahead - rate * (np.bincount(features, values * error[rows], len(ratios)) / n + penalty * ahead)
        bias -= error.mean()
        momentum, before = (1 + (1 + 4 * momentum**2) ** 0.5) / 2, momentum
        ahead = weights + (before - 1) / momentum * (weights - last)
    return weights * ratios, bias


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> Model:
    """Learn from ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label`` 0 or 1) marks."""
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int")).distinct()
    total = labels.count()
    share = min(1.0, rows / max(total, 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = tables.keep(docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "label"), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        rate = min(max(toxic / max(toxic + other, 1), 1e-9), 1 - 1e-9)
        return Model(np.empty(0, np.int64), np.empty(0), float(np.log(rate / (1 - rate))))
    chosen = _telling(_class_counts(sample), toxic, other, features).toPandas().sort_values("bucket")
    model = Model(chosen["bucket"].to_numpy(np.int64), chosen["ratio"].to_numpy(), 0.0)
    present = _present(sample, model).toPandas()
    hits = present["hits"].to_numpy()
    pairs = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    model.weights, model.bias = _logistic(pairs, np.concatenate(hits).astype(np.int64), model.weights, present["label"].to_numpy(float))
    return model


def _present(sample: DataFrame, model: Model) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.positions()
        for batch in batches:
            hits = [_hits(places, text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.int32())), batch.column("label")], names=["hits", "label"])

    return sample.mapInArrow(find, "hits array<int>, label int")


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.positions()
        for batch in batches:
            values = [model.score(_hits(places, text.as_py())) for text in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], names=["doc_id", "score"])

    return rows.mapInArrow(scores, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the ids (by checksum) is never learnt from."""
    docs, labels = tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
