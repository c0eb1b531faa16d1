"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into intervals. The intervals of both, sorted by start, fall
into groups: a new group opens where a start reaches the furthest end so far. Within a group every
start adds a link between the tokens that overlap there. Many texts are laid end to end and
aligned at once, since no token reaches across texts.

How often two token ids are linked across the corpus tells which of a token's counterparts is the
usual one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_run_dir
from . import words
from .tables import documents
from .token_files import Vocabulary, read_definition
from .word_cache import WordCache, gather

PIECE_FILE = "piece_bpe_32k.model"
FREQUENT = 1_000_000        # most pairs of ids that are sent to every executor

ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
             pairs array<long>, times array<int>"""


class Pieces(WordCache):
    """Ids of whole texts by a sentencepiece model; each distinct word is encoded once.

    No piece has a space after another character, so a text may be cut before each run of
    spaces. The model adds a space in front of what it encodes, which stands for the one cut off.
    """

    _runs = re.compile(r" ( *[^ ]*)").findall

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=model)
        self.space = self.model.piece_to_id("▁")
        super().__init__(self.encode_strings)

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        self.chars += len(word)
        return code

    def codes(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        found = self._runs(" " + text) if "  " in text or text[:1] == " " else text.split(" ")
        return np.fromiter(map(self.__getitem__, found), np.int32, len(found))

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [found or [self.space] for found in self.model.encode(strings, num_threads=1)]
        return np.array([i for found in ids for i in found], np.int32), np.array(list(map(len, ids)), np.int64)

    def token_bytes(self) -> list[bytes]:
        """What each id stands for; a byte piece is written <0xHH>."""
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                for p in pieces]


class TokenTable:
    """The bytes of every token id, and its decimal number before each kind of separator."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array(list(map(len, tokens)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        written = [f"{i}{mark}".encode() for i in range(len(tokens)) for mark in ",|;"]
        self.written_sizes = np.array(list(map(len, written)), np.int64)
        self.written_starts = np.cumsum(self.written_sizes) - self.written_sizes
        self.written = np.frombuffer(b"".join(written), np.uint8)

    def joined(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """The bytes of each text's tokens."""
        data = gather(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()
        ends = np.append(0, np.cumsum(self.sizes[ids]))[np.append(0, np.cumsum(counts))].tolist()
        return (data[start:end] for start, end in zip(ends, ends[1:]))


def interval_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align two lists of adjoining intervals of one or more bytes that cover the same bytes.

    Returns the group of each interval of both lists, and the links: the place in the first and
    in the second list of every two intervals that overlap.
    """
    split = len(sizes_a)
    ends = np.concatenate([np.cumsum(sizes_a), np.cumsum(sizes_b)])
    starts = ends - np.concatenate([sizes_a, sizes_b])
    order = np.lexsort((np.arange(len(starts)) >= split, starts))
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens, complete = np.ones((2, len(order)), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    # At each start, the latest interval of either list is the one that overlaps there.
    complete[:-1] = starts[1:] > starts[:-1]
    first = np.maximum.accumulate(np.where(order < split, order, 0))[complete]
    second = np.maximum.accumulate(np.where(order < split, 0, order - split))[complete]
    return groups[:split], groups[split:], first, second


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a sentencepiece model (B) and aligns both."""

    def __init__(self, definition: str, model: bytes):
        self.words, self.pieces = Vocabulary(definition), Pieces(model)
        byte_of = {char: byte for byte, char in self.words.printable.items()}
        names = {i: token for token, i in json.loads(definition)["model"]["vocab"].items()}
        self.a = TokenTable([bytes(byte_of.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)])
        self.b = TokenTable(self.pieces.token_bytes())

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` after doc_id."""
        ids_a, n_a = self.words.words.encode(" " + t if t else "" for t in texts)
        ids_b, n_b = self.pieces.encode(texts)
        exact = np.array([one == two == (" " + t if t else "").encode() for t, one, two in
                          zip(texts, self.a.joined(ids_a, n_a), self.b.joined(ids_b, n_b))], bool)
        ids_a, ids_b = ids_a[np.repeat(exact, n_a)], ids_b[np.repeat(exact, n_b)]
        n_a, n_b = n_a * exact, n_b * exact
        groups_a, groups_b, first, second = interval_groups(self.a.sizes[ids_a], self.b.sizes[ids_b])
        text_of = np.repeat(np.arange(len(texts)), n_a)
        opening = np.flatnonzero(np.diff(groups_a, prepend=-1))
        n_groups, n_links = (np.bincount(text_of[k], minlength=len(texts)) for k in (opening, first))
        written = self._written(ids_a, ids_b, groups_a, groups_b, n_a + n_b)
        pairs, times, held = self._pairs(text_of[first], ids_a[first], ids_b[second], len(texts))
        return [*(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)), pa.array(written),
                pa.ListArray.from_arrays(held, pairs), pa.ListArray.from_arrays(held, times)]

    def _written(self, ids_a, ids_b, groups_a, groups_b, counts) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        in_a, in_b = np.bincount(groups_a), np.bincount(groups_b)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (groups_a, groups_b))
        place_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[groups_a]
        place_b = np.arange(len(ids_b)) + np.cumsum(in_a)[groups_b]
        sizes = np.empty(len(ids_a) + len(ids_b), np.int64)
        starts = np.empty_like(sizes)
        for table, ids, place, mark in ((self.a, ids_a, place_a, last_a * 1), (self.b, ids_b, place_b, last_b * 2)):
            entry = ids.astype(np.int64) * 3 + mark
            sizes[place] = table.written_sizes[entry]
            starts[place] = table.written_starts[entry] + (len(self.a.written) if table is self.b else 0)
        text = gather(self.both_written, starts, sizes).tobytes()
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        return [text[start:max(start, end - 1)].decode() for start, end in zip(ends, ends[1:])]

    @cached_property
    def both_written(self) -> np.ndarray:
        return np.concatenate([self.a.written, self.b.written])

    def _pairs(self, text_of, ids_a, ids_b, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked ids of each text, how often each is linked, and where each text's begin."""
        per_text = len(self.a.sizes) * len(self.b.sizes)
        keys = text_of * per_text + ids_a * np.int64(len(self.b.sizes)) + ids_b
        keys, times = np.unique(keys, return_counts=True)
        held = np.searchsorted(keys, np.arange(texts + 1) * per_text).astype(np.int32)
        one, two = np.divmod(keys % per_text, len(self.b.sizes))
        return one << 32 | two, times.astype(np.int32), held


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` (doc_id, text).

    ``definition`` is the JSON text of a byte-level BPE tokenizer (A), ``model`` a sentencepiece
    model (B). Both read the text with a space in front; the names of special tokens in a text
    are plain text. ``groups`` lists the ids of each group, ``a1,a2|b1;a3|b2,b3``. ``pairs`` are
    the distinct linked ids (A's in the upper half of the number) and ``times`` how often each is
    linked. Null and empty texts, and texts whose bytes either tokenizer changes, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            for lo, hi in words.text_slices(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *aligner.align(texts)],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def score_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of each row are: ``row``, ``n_best`` and ``count_sum``.

    ``aligned`` has ``row`` (unique), ``pairs`` and ``times``. A pair's count is the number of rows
    that hold it. ``n_best`` counts the links whose pair has the highest count of its A id, ties
    included; ``count_sum`` adds the counts of all links. Rows without links are left out.

    A pair held by a share of 1 / ``FREQUENT`` of all pairs or more is looked up from a broadcast
    table, which therefore has at most ``FREQUENT`` rows. Only the others are joined by a shuffle,
    so that no pair of common words loads a single task.
    """
    each = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = materialize(each.groupBy("pair").agg(F.count("*").alias("held")))
    total = counts.agg(F.sum("held")).first()[0] or 0
    first_id = F.shiftright("pair", 32)
    most = counts.groupBy(first_id.alias("a")).agg(F.max("held").alias("most"))
    known = materialize(counts.join(most, first_id == F.col("a"))
                        .select("pair", "held", (F.col("held") == F.col("most")).alias("best")))
    often = F.col("held") * FREQUENT >= total
    frequent = F.broadcast(known.where(often))
    scored = [each.join(frequent, "pair"), each.join(frequent, "pair", "left_anti").join(known.where(~often), "pair")]
    sums = [part.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("held")).alias("count_sum")) for part in scored]
    return sums[0].union(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def read_pieces(folder: str | None = None) -> bytes:
    """The sentencepiece model of ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links between both tokenizers' tokens of every document, and how usual its links are.

    Documents without tokens have zeros and an empty digest.
    """
    path = new_run_dir(spark, "alignment")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    (align_documents(documents(spark, data_dir), read_definition(), read_pieces())
     .withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    aligned = spark.read.parquet(path)
    return (aligned.join(score_links(aligned), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
