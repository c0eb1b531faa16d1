"""Scoring text quality by compression.

Two Zstandard dictionaries are built, from good and from bad labelled text. A text like the good
examples compresses better with the good dictionary. The difference of the two compressed sizes,
divided by the text's size, becomes a probability through a logistic curve fitted on labelled
texts that the dictionaries have not seen. Texts are compressed in short pieces, since in a long
one the text itself would soon outweigh the dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .tables import documents

EXAMPLES = 2000            # labelled texts per class that a model is fitted on, at most
DICTIONARY_BYTES = 110_000
PIECE = 1024               # bytes compressed at once
LEVEL = 3
ACCEPTED = 0.3             # least score of a text that is kept


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


@lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    found = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_checksum=False,
                                              write_content_size=False, write_dict_id=False))
    return found


def _features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """A constant, the normalised size difference and the compressed share of the text."""
    data = (text or "").encode()
    pieces = [data[k:k + PIECE] for k in range(0, len(data), PIECE)]
    with_good, with_bad = (sum(len(c.compress(p)) for p in pieces) for c in _compressors(good, bad))
    size = max(1, len(data))
    return 1.0, (with_bad - with_good) / size, min(1.0, with_good / size)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a slight pull of the weights to zero."""
    w = np.zeros(x.shape[1])
    pull = np.diag([1e-6] + [1e-3] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def _examples(docs: DataFrame, labels: DataFrame, most: int) -> tuple[dict[int, list[str]], dict[int, int]]:
    """Whole texts of up to ``most`` documents per label, in the order of their ids' hashes, and all counts.

    The documents are chosen by their ids alone, so that only the chosen texts are moved.
    """
    labels = materialize(labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
                         .groupBy("doc_id").agg(F.min("quality").alias("quality"))
                         .join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("place", F.xxhash64("doc_id")))
    totals = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    chosen = []
    for label, total in totals.items():
        # The first hashes lie below a share of all hashes; a margin makes up for their uneven spread.
        share = min(1.0, 1.5 * (most + 50) / total)
        first = labels.where((F.col("quality") == label) & (F.col("place") <= min(int((2 * share - 1) * 2 ** 63), 2 ** 63 - 1)))
        chosen.append(first.orderBy("place", "doc_id").limit(most))
    if not chosen:
        return {0: [], 1: []}, totals
    ids = chosen[0] if len(chosen) == 1 else chosen[0].union(chosen[1])
    found = (docs.join(F.broadcast(ids), "doc_id").where(F.length("text") > 0)
             .groupBy("quality", "place", "doc_id").agg(F.min("text").alias("text")).collect())
    found.sort(key=lambda r: (r.place, r.doc_id))
    return {label: [r.text for r in found if r.quality == label] for label in (0, 1)}, totals


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Fit a model on the ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) covers.

    Only a bounded sample is used and reaches the driver: the whole texts of up to ``examples``
    documents per class. Half of it builds the dictionaries and half fits the curve. A class
    without text leaves every score at the share of good labels. Null and empty texts, null ids
    and other labels are ignored; of rows that share an id, one counts.
    """
    sample, totals = _examples(docs.select("doc_id", "text"), labels.select("doc_id", "quality"), examples)
    n_bad, n_good = len(sample[0]), len(sample[1])
    dictionaries = []
    for label in (1, 0):
        seen = [t.encode() for t in sample[label][::2]]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, seen).as_bytes())
        except (zstandard.ZstdError, ValueError):       # too little text to choose from: take all
            dictionaries.append(b"\n".join(seen)[:DICTIONARY_BYTES] or b"-" * 8)
    if n_bad < 2 or n_good < 2:
        return QualityModel(*dictionaries, (float(np.log((n_good + 1) / (n_bad + 1))), 0.0, 0.0))
    # The curve sees the classes as often as they occur, not as they were sampled.
    rest = [(t, label) for label in (0, 1) for t in sample[label][1::2]]
    x = np.array([_features(t, *dictionaries) for t, _ in rest])
    y = np.array([label for _, label in rest], float)
    weights = _fit_curve(x, y)
    prior = np.log(totals[1] / totals[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(*dictionaries, (weights[0] + float(prior), *weights[1:]))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """How likely each whole text is good, from 0 to 1; a null text scores as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([_features(t.as_py(), model.good, model.bad) for t in texts]).reshape(-1, 3)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))
    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of documents that are not held out."""
    return labels.where(~held_out(F.col("doc_id")))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth is held out from fitting to measure accuracy.

    Null and empty texts get the score of a text that tells nothing.
    """
    docs = documents(spark, data_dir)
    model = fit_quality(docs, training_labels(read_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
