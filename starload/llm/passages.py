"""Removing passages that repeat across documents.

A window is ``size`` consecutive words of one document. A word goes when a window covering it
also starts in a document with a smaller id, so the first document keeps the passage. Every
window gets a rolling (Rabin-Karp) hash, and Spark counts in which documents each hash occurs.

Nearly all windows of a corpus are unique, and counting those would shuffle a row per word.
Each window therefore names an anchor: the smallest hash among its runs of ``GRAM`` words.
Equal windows have equal anchors, so a window whose anchor occurs in one document only cannot
repeat. About one anchor per twenty words is counted first, and full window hashes only where
the anchor is shared. This drops no repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from . import words
from .tables import documents

WINDOW = 50
GRAM = 8

ANCHORS = "doc_id long, anchor long, first int, last int"
WINDOWS = "doc_id long, start int, hash long, check int"
CUTS = "doc_id long, cuts array<struct<first:int,last:int>>"
RESULT = "doc_id long, n_words long, n_removed long, kept string"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, doubling the covered range at each step."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _window_rows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window inside one row: its first word overall, its row, its start in the row."""
    row = np.repeat(np.arange(len(counts)), counts)
    if len(row) < size:
        return (np.zeros(0, np.int64),) * 3
    at = np.flatnonzero(row[:len(row) - size + 1] == row[size - 1:])
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    return at, row[at], at - first[row[at]]


def _anchors(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            for lo, hi in words.text_slices(texts):
                hashes, counts = words.word_hashes(texts.slice(lo, hi - lo))
                at, row, start = _window_rows(counts, size)
                if not len(at):
                    continue
                gram = min(GRAM, size)
                anchor = _sliding_min(words.rolling(hashes, gram), size - gram + 1)[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(at)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[lo:hi][row[begin]]), pa.array(anchor[begin].view(np.int64)),
                     pa.array(start[begin].astype(np.int32)), pa.array(start[end].astype(np.int32))],
                    ["doc_id", "anchor", "first", "last"])
    return find


def _hash_windows(size: int):
    """Hashes of the windows in the given ranges of starts; two sums make 96 bits."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, ranges = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
            for lo, hi in words.text_slices(texts):
                hashes, counts = words.word_hashes(texts.slice(lo, hi - lo))
                offset = np.concatenate([[0], np.cumsum(counts)])
                spans = ranges.slice(lo, hi - lo)
                flat = spans.flatten()
                row = np.repeat(np.arange(hi - lo), spans.value_lengths().to_numpy())
                a, b = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                length = b - a + 1
                inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                start = np.repeat(a, length) + inside
                row = np.repeat(row, length)
                at = offset[row] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[lo:hi][row]), pa.array(start.astype(np.int32)),
                     pa.array(words.rolling(hashes, size)[at].view(np.int64)),
                     pa.array((words.rolling(words.mix(hashes + np.uint64(1)), size)[at]
                               >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["doc_id", "start", "hash", "check"])
    return find


def _merge(size: int):
    """Join the windows at the given starts into the longest intervals of words to remove."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for starts in batch.column(1):
                at = np.sort(starts.values.to_numpy())
                new = np.flatnonzero(np.diff(at) > size) + 1
                rows.append([{"first": int(a), "last": int(b) + size - 1} for a, b in
                             zip(at[np.append(0, new)], at[np.append(new - 1, len(at) - 1)])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                ["doc_id", "cuts"])
    return merge


def _cut():
    """Leave out the words in the given intervals."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for lo, hi in words.text_slices(texts, 8 << 20):
                removed, total, kept = [], [], []
                for text, spans in zip(texts.slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo)):
                    found = (text.as_py() or "").encode().split()
                    total.append(len(found))
                    if spans.is_valid:
                        for span in reversed(spans.as_py()):
                            del found[span["first"]:span["last"] + 1]
                    removed.append(total[-1] - len(found))
                    kept.append(b" ".join(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(total, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return cut


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The windows (doc_id, start) that also start in a document with a smaller id."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    anchors = docs.mapInArrow(_anchors(size), ANCHORS)
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .where("least < most").select("anchor"))
    ranges = (anchors.join(shared, "anchor")
              .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    windows = (docs.join(broadcast_if_small(ranges), "doc_id")
               .select("doc_id", "text", "ranges").mapInArrow(_hash_windows(size), WINDOWS))
    first = windows.groupBy("hash", "check").agg(F.min("doc_id").alias("least"),
                                                 F.max("doc_id").alias("most")).where("least < most")
    return (windows.join(first.drop("most"), ["hash", "check"]).where("least < doc_id")
            .select("doc_id", "start"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the ``kept`` words joined by one space.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A null or empty
    text has no words. Texts under ``size`` words keep all. Repeats inside one document
    stay, and so do rows that share a doc_id; rows without a doc_id are left out, as they
    have no place in the order. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    cuts = (repeated_windows(docs, size).groupBy("doc_id")
            .agg(F.collect_set("start").alias("starts")).mapInArrow(_merge(size), CUTS))
    return (docs.join(broadcast_if_small(cuts), "doc_id", "left")
            .select("doc_id", "text", "cuts").mapInArrow(_cut(), RESULT))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus documents without passages of 50 or more words seen in an earlier document."""
    return (remove_repeated_passages(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
