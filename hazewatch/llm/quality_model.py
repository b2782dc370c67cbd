"""A text-quality classifier learned from trusted good texts and unlabelled ones.

Bad texts are rarely labelled and come in ever new kinds. So the classifier only sees
positives and unlabelled texts, of which a known share (the class prior) is good: the risk of
the negatives is the unlabelled texts' risk less that of the positives among them. That
difference cannot truly be below zero; where it would be, learning steps back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch import session
from hazewatch.llm.text import Words, mixed, rolling, utf8

_PART_BYTES = 2 << 20
_BINS = 12
# Bytes by class; shares of a text that each class makes up are features.
BYTE_CLASSES = {
    "lower": range(97, 123),
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "symbol": b"#*$%&|<>@_=+/\\~^{}[]",
    "line": b"\n",
    "beyond_ascii": range(128, 256),
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; null and empty texts give zeros."""
    data, bounds = utf8(texts)
    words = Words(data, bounds)
    hashes, count = words.hashes(), np.diff(words.first)
    size = np.maximum(np.diff(bounds), 1)
    columns = []
    for members in BYTE_CLASSES.values():
        marks = np.zeros(256, dtype=bool)
        marks[list(members)] = True
        columns.append(np.diff(np.concatenate([[0], np.cumsum(marks[data])])[bounds]) / size)
    owner = np.repeat(np.arange(len(count)), count)
    for run in (1, 3):  # share of distinct words, and of distinct runs of three
        valid = np.flatnonzero(words.within(run))
        keys = mixed(rolling(hashes, run)[valid] + owner[valid].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, first = np.unique(keys, return_index=True)
        distinct = np.bincount(owner[valid][first], minlength=len(count))
        columns.append(distinct / np.maximum(np.bincount(owner[valid], minlength=len(count)), 1))
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    columns.append(np.diff(lengths[words.first]) / np.maximum(count, 1))
    columns.append(np.log1p(count))
    return np.stack(columns, axis=1)


def feature_table(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns `id` and `features`, one row per input row."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = utf8(batch.column(1))[1][1:]
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + _PART_BYTES)))
                some = batch.slice(low, high - low)
                rows = text_features(some.column(1))
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))], ["id", "features"])
                low = high

    picked = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    return picked.mapInArrow(describe, f"id {kind}, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """An additive model: each feature's value falls into a bin, and bins have weights."""

    edges: np.ndarray
    weights: np.ndarray
    offset: float

    def places(self, rows: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(edge, column, "right") + k * (_BINS + 1) for k, (edge, column) in enumerate(zip(self.edges, rows.T))]
        return np.stack(found, axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _logistic(self.weights[self.places(rows)].sum(1) + self.offset)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def fit_model(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000, decay: float = 1e-5) -> QualityModel:
    """Minimises the non-negative unbiased risk of positives and unlabelled rows."""
    edges = np.quantile(np.concatenate([positives, unlabelled]), np.arange(1, _BINS + 1) / (_BINS + 1), axis=0).T
    model = QualityModel(edges, np.zeros(len(edges) * (_BINS + 1)), 0.0)
    good, mixed_ones = model.places(positives), model.places(unlabelled)
    weights, offset = model.weights, float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        p_good = _logistic(weights[good].sum(1) + offset)
        p_mixed = _logistic(weights[mixed_ones].sum(1) + offset)
        negative_risk = -np.log1p(-np.minimum(p_mixed, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        # Slopes of the two parts of the risk; a negative second part is climbed back alone.
        first, second_good, second_mixed = -prior * (1 - p_good) / len(good), -prior * p_good / len(good), p_mixed / len(mixed_ones)
        if negative_risk >= 0:
            own, others = first + second_good, second_mixed
        else:
            own, others = -second_good, -second_mixed
        slope = np.bincount(good.ravel(), np.repeat(own, good.shape[1]), len(weights))
        slope += np.bincount(mixed_ones.ravel(), np.repeat(others, good.shape[1]), len(weights)) + decay * weights
        slope = np.append(slope, own.sum() + others.sum())
        moments = np.stack([0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2])
        change = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights, offset = weights - change[:-1], offset - change[-1]
    return QualityModel(edges, weights, float(offset))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    most_rows: int = 10_000,
    prior: float | None = None,
) -> DataFrame:
    """How likely each whole text is good, from 0 to 1, as `labels` marks good texts.

    `labels` has `doc_id` and `quality` (1: good) for documents that may be learned from. The model is
    fitted on at most `most_rows` good documents and as many documents of any kind, those with
    the smallest hashes of their ids. `prior` is the share of good documents; without it,
    the share among the labelled ones is taken.

    Returns one row per input row: `doc_id` (under its own name) and `score`. Null and empty texts are
    scored too, as texts without words. Labels that are null or name no document do not count;
    without any good one, every score is 0.5. An empty table gives an empty result. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    folder = session.work_dir(spark, "quality_model")
    feature_table(docs, doc_id, text).write.parquet(folder)
    described = spark.read.parquet(folder)
    marks = labels.select(F.col(doc_id).alias("marked"), F.col(quality).alias("quality")).where("quality is not null")

    def sample(rows: DataFrame) -> np.ndarray:
        chosen = rows.orderBy(F.xxhash64("id"), "id").limit(most_rows).select("features").toArrow().column(0)
        return np.array(chosen.to_pylist(), dtype=float)

    good = sample(described.join(marks.where("quality = 1"), F.col("id") == F.col("marked"), "left_semi"))
    if not len(good):
        return described.select(F.col("id").alias(doc_id), F.lit(0.5).alias("score"))
    if prior is None:
        prior = marks.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    model = fit_model(good, sample(described), min(max(prior, 0.01), 0.99))
    kind = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), dtype=float).reshape(batch.num_rows, -1)
            found = model.scores(rows) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "score"])

    return described.select("id", "features").mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", doc_id)
