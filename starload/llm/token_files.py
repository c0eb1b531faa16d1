"""Writing a corpus as token-id files for training, and reading them back.

Documents follow each other in ascending id order, each closed by an end token, and are cut
into sequences of equal length. A file is in the Arrow IPC file format with these columns:

* ``tokens``: fixed-size list of 16-bit ids (32-bit for larger vocabularies);
* ``mask``: fixed-size list of booleans, false on the padding after a file's last token;
* ``documents``: the ids of the documents that begin in the sequence, and where.

Equal lengths put sequence ``k`` at a fixed place of its batch's buffers, so that a memory-mapped
reader gets any sequence and mask without copying or parsing.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, new_run_dir
from . import words
from .tables import documents
from .word_cache import WordCache, split

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTH = 2048              # tokens of a sequence
BATCH = 256                # sequences of a record batch
END = 0                    # the id that closes a document

FILES = "part int, path string, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class Vocabulary:
    """Ids of whole texts by the tokenizers library; each distinct word is encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.dtype = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # The model reads bytes as printable characters; the pre-tokenizer knows which.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.printable = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(128)}
        for code in range(128, 0x800):
            pair = level.pre_tokenize_str(chr(code))[0][0]
            lead, tail = chr(code).encode()
            self.printable[lead], self.printable[tail] = pair[0], pair[1]
        for code in (*range(0xE0, 0xF5),):
            text = bytes([code, 0x90 if code == 0xF0 else 0x80 if code not in (0xE0,) else 0xA0]
                         + [0x80] * (2 if code >= 0xF0 else 1)).decode()
            self.printable[code] = level.pre_tokenize_str(text)[0][0][0]
        self.words = WordCache(self.encode_strings)

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for string in strings:
            before = len(ids)
            for piece in split(string):
                read = piece.encode().decode("latin-1").translate(self.printable)
                ids += [token.id for token in self.model.tokenize(read)]
            sizes.append(len(ids) - before)
        return np.array(ids, np.int32), np.array(sizes, np.int64)


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones with a single slash."""
    if uri.startswith("file:/"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


class _Writer:
    """Cuts a stream of ids into sequences and writes them in full batches."""

    def __init__(self, file: ipc.RecordBatchFileWriter, schema: pa.Schema, dtype, length: int):
        self.file, self.schema, self.dtype, self.length = file, schema, dtype, length
        self.ids, self.doc_ids, self.starts = [], [], []
        self.waiting = self.written = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.starts.append(self.written + self.waiting + np.cumsum(counts) - counts)
        self.ids.append(ids.astype(self.dtype))
        self.waiting += len(ids)
        if self.waiting >= self.length * BATCH:
            self.flush(self.waiting // self.length * self.length)

    def flush(self, n: int) -> None:
        """Write the first ``n`` waiting ids, padding the last sequence."""
        ids = np.concatenate(self.ids) if self.ids else np.zeros(0, self.dtype)
        doc_ids, starts = (np.concatenate(x) if x else np.zeros(0, np.int64)
                           for x in (self.doc_ids, self.starts))
        rows = -(-n // self.length)
        now = int(np.searchsorted(starts, self.written + n))
        tokens = np.zeros(rows * self.length, self.dtype)
        tokens[:n] = ids[:n]
        place = starts[:now] - self.written
        offsets = np.searchsorted(place, np.arange(rows + 1) * self.length).astype(np.int32)
        begun = pa.StructArray.from_arrays(
            [pa.array(doc_ids[:now]), pa.array((place % self.length).astype(np.int32))], ["doc_id", "at"])
        batch = pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(tokens)) < n), self.length),
             pa.ListArray.from_arrays(pa.array(offsets), begun)], schema=self.schema)
        for at in range(0, rows, BATCH):
            self.file.write_batch(batch.slice(at, BATCH))
        self.written += n
        self.waiting -= n
        self.ids, self.doc_ids, self.starts = [ids[n:]], [doc_ids[now:]], [starts[now:]]


def _write(folder: str, definition: str, length: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        item = pa.from_numpy_dtype(vocabulary.dtype)
        schema = pa.schema([
            ("tokens", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length)),
            ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())])))])
        part = TaskContext.get().partitionId()
        # A repeated attempt writes a file of its own; only files listed in the result count.
        uri = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        store, path = _open(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        with store.open_output_stream(path) as sink, ipc.new_file(sink, schema) as file:
            writer = _Writer(file, schema, vocabulary.dtype, length)
            for batch in batches:
                for lo, hi in words.text_slices(batch.column(1), 8 << 20):
                    texts = batch.column(1).slice(lo, hi - lo)
                    ids, counts = vocabulary.words.encode(t.as_py() or "" for t in texts)
                    ids = np.insert(ids, np.cumsum(counts), END)
                    writer.add(batch.column(0).slice(lo, hi - lo).to_numpy(), ids, counts + 1)
            if writer.waiting:
                writer.flush(writer.waiting)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [uri],
                                          "n_tokens": [writer.written]})
    return write


def write_tokens(docs: DataFrame, folder: str, definition: str, length: int = LENGTH) -> DataFrame:
    """Write ``docs`` (doc_id, text) into ``folder`` and return the list of files.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. ``folder`` must be on storage
    that all executors reach. Each file holds a range of document ids; ``part`` numbers them in
    order. Null and empty texts give a document of one end token, rows without a doc_id are
    left out, and an empty table gives files without sequences or none.
    """
    ordered = (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(_write(folder, definition, length), FILES))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, first in (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
        store, name = _open(path)
        with store.open_input_file(name) as source:
            file = ipc.open_file(source)
            doc_id, start, at, crc = None, 0, 0, 0      # of the document being read
            for k in range(file.num_record_batches):
                batch = file.get_batch(k)
                ids = batch.column(0).flatten().to_numpy()
                n = batch.column(1).flatten().true_count
                ids = ids[:n].astype("<u4")
                length, begun = batch.column(0).type.list_size, batch.column(2)
                row = np.repeat(np.arange(len(batch)), begun.value_lengths().to_numpy())
                docs = begun.flatten()
                places = row * length + docs.field("at").to_numpy()
                done, here = [], 0
                for new_id, place in zip(docs.field("doc_id").to_pylist(), places.tolist()):
                    if doc_id is not None:
                        done.append((doc_id, first + start, at + place - start,
                                     zlib.crc32(ids[here:place], crc)))
                    doc_id, start, here, crc = new_id, at + place, place, 0
                crc = zlib.crc32(ids[here:], crc)
                at += n
                if k == file.num_record_batches - 1 and doc_id is not None:
                    done.append((doc_id, first + start, at - start, crc))
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*done)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """Per document in the files: its first token's place in the corpus, length and CRC-32."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so this running sum is small at any corpus size.
    listed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first"))
    return (listed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
            .mapInArrow(_read, DOCUMENTS))


def read_definition(folder: str | None = None) -> str:
    """The tokenizer of ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    files = write_tokens(documents(spark, data_dir), new_run_dir(spark, "tokens"), read_definition())
    return read_documents(files)
