"""Fingerprints of documents by winnowing.

Every run of ``GRAM`` characters gets a rolling hash. Of each ``WINDOW`` hashes in a row the
smallest is chosen, the rightmost of equal ones, and kept with its position. A window's choice
depends on its own characters only, so two texts that share ``GRAM + WINDOW - 1`` characters in a
row share a chosen hash at the same place of that passage, wherever it stands in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .words import mix, powers, text_slices

GRAM = 16
WINDOW = 49
CHUNK = 1 << 18             # characters hashed at once; longer texts are taken in overlapping parts
BLOCK_BYTES = 64 << 20      # text of documents that are neighbours in one block

EDITS = """doc_id long, n_chars long, edited string, next_id long,
           marks array<struct<hash:long,at:long>>, edited_marks array<struct<hash:long,at:long>>,
           near_edited double, near_next double"""
_marks = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int64())]))

Marks = tuple[np.ndarray, np.ndarray]       # chosen hashes and their positions, by position


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * up[:len(codes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(codes) - size + 1])


def _least_of_neighbours(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def winnow(text: str) -> Marks:
    """The chosen hashes of a text and their positions.

    A text with fewer hashes than a window has one choice among them; one shorter than a run
    of ``GRAM`` characters is a single run. An empty text has no fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    gram = min(GRAM, len(codes))
    if not gram:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    window = min(WINDOW, len(codes) - gram + 1)
    hashes, places = [], []
    for at in range(0, len(codes) - gram - window + 2, CHUNK):
        found = _gram_hashes(codes[at:at + CHUNK + gram + window - 2].astype(np.uint64), gram)
        # The upper half of a hash decides; below it stands the place, counted from the right.
        right = np.arange(len(found), 0, -1, dtype=np.uint64)
        least = _least_of_neighbours(found >> np.uint64(32) << np.uint64(32) | right, window)
        chosen = len(found) - (np.unique(least & np.uint64(0xFFFFFFFF))[::-1]).astype(np.int64)
        hashes.append(found[chosen].view(np.int64))
        places.append(chosen + at)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first], places


def likeness(one: Marks, two: Marks) -> float:
    """The share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    one, two = np.unique(one[0]), np.unique(two[0])
    common = len(np.intersect1d(one, two, assume_unique=True))
    return common / (len(one) + len(two) - common) if len(one) or len(two) else 1.0


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each whole text: an array of (hash, at); empty for null and empty texts."""
    @F.arrow_udf("array<struct<hash:long,at:long>>")
    def marks(texts: pa.Array) -> pa.Array:
        return _as_lists([winnow(t.as_py() or "") for t in texts])
    return marks(text)


def _as_lists(found: list[Marks]) -> pa.Array:
    ends = np.cumsum([0] + [len(m[0]) for m in found]).astype(np.int32)
    hashes, places = (np.concatenate([m[k] for m in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)],
                                                                     fields=list(_marks.value_type)))


def in_id_order(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) in partitions where each document is followed by the next one.

    Ids are cut into blocks at ids of documents. The document that opens a block is also sent,
    marked ``borrowed``, to the end of the block before, and the first of all to the last block,
    so every text goes through the shuffle once and no task needs a neighbour's rows. Only the
    opening ids reach the driver: one for about ``block_bytes`` of text.
    """
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(64)).alias("bytes"), F.min("doc_id").alias("first")).first()
    if size.first is None:
        return docs.select("doc_id", "text", F.lit(0).alias("block"), F.lit(False).alias("borrowed"))
    cores = docs.sparkSession.sparkContext.defaultParallelism
    blocks = max(2 * cores, (size.bytes or 0) // block_bytes)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / blocks for k in range(1, blocks)], 20 * blocks)).first()[0]
    opening = np.unique([size.first, *cuts])
    last = len(opening) - 1

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(opening, ids.to_numpy(), side="right") - 1).astype(np.int32))

    @F.arrow_udf("boolean")
    def opens(ids: pa.Array) -> pa.Array:
        return pa.array(np.isin(ids.to_numpy(), opening))

    placed = docs.select("doc_id", "text", block("doc_id").alias("block"), opens("doc_id").alias("opens"))
    copies = F.when(F.col("opens"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    before = F.when(F.col("block") == 0, F.lit(last)).otherwise(F.col("block") - 1)
    return (placed.select("doc_id", "text", "block", F.explode(copies).alias("borrowed"))
            .withColumn("block", F.when(F.col("borrowed"), before).otherwise(F.col("block")))
            .repartitionById(len(opening), "block").sortWithinPartitions("block", "borrowed", "doc_id", "text"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it in its block."""
    now = None                      # the document that waits for its next: block, id, text, marks
    for batch in batches:
        for lo, hi in text_slices(batch.column("text")):
            rows = []
            for doc_id, text, block, borrowed in zip(*(batch.column(k).slice(lo, hi - lo).to_pylist() for k in range(4))):
                text = text or ""
                if borrowed and (now is None or now[0] != block):
                    continue        # a further row with a borrowed id: the first one has served
                marks = winnow(text)
                if now is not None and now[0] == block:
                    rows.append(_compare(now, doc_id, text, marks))
                now = None if borrowed else (block, doc_id, text, marks)
            if rows:
                ids, sizes, edited, next_ids, marks, edited_marks, near_edited, near_next = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(edited, pa.string()), pa.array(next_ids, pa.int64()), _as_lists(list(marks)),
                     _as_lists(list(edited_marks)), pa.array(near_edited), pa.array(near_next)],
                    ["doc_id", "n_chars", "edited", "next_id", "marks", "edited_marks", "near_edited", "near_next"])


def _compare(now: tuple, next_id: int, next_text: str, next_marks: Marks) -> tuple:
    _, doc_id, text, marks = now
    replaced = len(text) // 4
    edited = text[:len(text) - replaced] + next_text[:replaced]
    edited_marks = winnow(edited)
    return (doc_id, len(text), edited, next_id, marks, edited_marks,
            likeness(marks, edited_marks), likeness(marks, next_marks))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit, and how they tell documents apart.

    Per document of ``docs`` (doc_id, text): its fingerprint ``marks``, that of an ``edited`` text
    whose last quarter is replaced by the beginning of the document with the next id (the last
    one is followed by the first), and the likeness to the edited text and to the next document.
    Null texts count as empty. Rows without a doc_id are left out; rows that share an id follow
    each other by text. A lone document is its own next.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    return in_id_order(docs).select("doc_id", "text", "block", "borrowed").mapInArrow(_edits, EDITS)


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, written as ``hash:position`` items, and its likeness to an edited text."""
    def written(marks: str) -> Column:
        return F.array_join(F.transform(marks, lambda m: F.concat_ws(":", F.lower(F.hex(m.hash)), m.at)), ",")

    return (compare_with_edits(documents(spark, data_dir))
            .select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                    written("marks").alias("fingerprint"), written("edited_marks").alias("edited_fingerprint"),
                    "near_edited", "near_next"))
