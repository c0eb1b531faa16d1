"""Byte-level BPE encoding and decoding from a file of merge ranks.

Merging always takes the pair of neighbouring tokens with the lowest rank. Looking for it anew
at every merge costs the square of a piece's length, which a long run without a split makes
very slow. Here pairs wait in a queue: one bucket of positions per rank, and a bitmap of the
filled buckets in levels of 64 bits, so that a find-first-set per level gives the next rank.
Positions point into a linked list of tokens, and entries that a merge has made stale are
skipped when they come up. All pieces of a batch share one list and one queue, so that each
rank is merged everywhere at once with array operations.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .word_cache import WordCache, gather, split
from .words import text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 8 << 20       # text encoded at once


class RankQueue:
    """Arrays of positions by rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = (ranks + 63) // 64
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        edges = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1)).tolist()
        for rank, start, end in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            for words in self.levels:
                rank, bit = rank >> 6, rank & 63
                words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        rank = 0
        for words in reversed(self.levels):
            bits = words[rank]
            if not bits:
                return None
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for words in self.levels:
            at, bit = at >> 6, at & 63
            words[at] ^= 1 << bit
            if words[at]:
                break
        found = self.buckets.pop(rank)
        found = np.sort(np.concatenate(found))
        return rank, found[np.append(True, found[1:] != found[:-1])]


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(self.ranks.values()) + 1
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        joined = sorted((self.ranks[token[:cut]] * self.size + self.ranks[token[cut:]], rank)
                        for token, rank in self.ranks.items() for cut in range(1, len(token))
                        if token[:cut] in self.ranks and token[cut:] in self.ranks)
        self.pair_keys, self.pair_ranks = np.array(joined, np.int64).reshape(-1, 2).T.copy()
        tokens = dict(zip(self.ranks.values(), self.ranks))
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(self.size)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.known = self.lengths > 0
        self.words = WordCache(self.encode_strings)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens make together, or -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, joined, and where each piece starts in them."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        sizes = np.array([len(p) for p in pieces], np.int64)
        begins = np.cumsum(sizes) - sizes
        opens = np.zeros(n + 1, bool)            # where a piece starts: no pair reaches across
        opens[begins] = opens[n] = True
        token = np.append(self.single[data], 0)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        alive = np.ones(n, bool)
        waiting = np.full(n + 1, -1, np.int64)   # the rank of the pair at a position, if any
        queue = RankQueue(self.size)

        def renew(at: np.ndarray) -> None:
            rank = self.pair_rank(token[at], token[after[at]])
            waiting[at] = rank
            found = rank >= 0
            if found.any():
                queue.push(rank[found], at[found])

        renew(np.flatnonzero(~opens[1:]))
        while (entry := queue.pop()) is not None:
            rank, at = entry
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            follows = after[at[:-1]] == at[1:]
            if follows.any():                    # of overlapping pairs, every second one goes
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(False, follows), 0, place))
                at = at[(place - run) % 2 == 0]
            middle = after[at]
            end = after[middle]
            token[at], after[at], before[end] = rank, end, at
            alive[middle], waiting[middle], waiting[at] = False, -1, -1
            renew(np.concatenate([at[~opens[end]], before[at[~opens[at]]]]))
        return token[:n][alive], np.searchsorted(np.flatnonzero(alive), begins)

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of strings, joined, and the number of each."""
        pieces = [split(s) for s in strings]
        flat = [p.encode() for found in pieces for p in found]
        whole = np.array([self.ranks.get(p, -1) for p in flat], np.int64)
        rest = np.flatnonzero(whole < 0)
        ids, begins = self.merge([flat[k] for k in rest]) if len(rest) else (np.zeros(0, np.int32), rest)
        sizes = np.ones(len(flat), np.int64)
        sizes[rest] = np.diff(begins, append=len(ids))
        starts = np.arange(len(flat)) + len(ids)
        starts[rest] = begins
        joined = gather(np.concatenate([ids, whole.astype(np.int32)]), starts, sizes)
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int64)]
        return joined, np.diff(ends)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ids; an id outside the vocabulary raises ValueError."""
        if len(ids) and not (0 <= ids.min() and ids.max() < self.size and self.known[ids].all()):
            raise ValueError("a token id is not in the vocabulary")
        return gather(self.bytes, self.starts[ids], self.lengths[ids])


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(text: Column | str, rank_file: bytes) -> Column:
    """The token ids of whole texts, without special tokens; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        coder, parts = _coder(rank_file), []
        for lo, hi in text_slices(texts, SLICE_BYTES):
            ids, counts = coder.words.encode(t.as_py() or "" for t in texts.slice(lo, hi - lo))
            parts.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return token_ids(text)


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null gives null, an unknown id is an error."""
    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        coder = _coder(rank_file)
        return pa.array([coder.decode(row.values.to_numpy()).tobytes() if row.is_valid else None
                         for row in rows], pa.binary())
    return token_bytes(ids)


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = read_ranks()
    return (documents(spark, data_dir)
            .select("doc_id", encode("text", ranks).alias("ids"))
            .select("doc_id", "ids", decode("ids", ranks).alias("bytes"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("bytes", 256).alias("decoded_sha256")))
