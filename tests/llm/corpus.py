"""Small corpus tables written by a test, and the texts they hold."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

# Made up for the tests: texts that are missing, empty, blank, long, repeated or in odd scripts.
ODD_TEXTS = [None, "", " ", "a", "  two  gaps ", "line\nbreak\tand gap", "naïve café \U0001f600", "a▁b",
             "<|endoftext|> and <s> as plain text", "word " * 3000, "x" * 5000, "日本語のテキスト", "\r\n\r\n  \n"]


def sentences(n: int, seed: int = 0, words: int = 60) -> list[str]:
    """``n`` invented texts of up to ``words`` words from a small vocabulary."""
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(300)]
    return [" ".join(rng.choices(known, k=rng.randint(1, words))) for _ in range(n)]


def write_documents(folder, texts: list[str | None], ids: list[int] | None = None, **columns) -> str:
    """Write a ``documents`` table and return its folder."""
    n = len(texts)
    table = {"doc_id": pa.array(ids or range(n), pa.int64()), "text": pa.array(texts, pa.string()),
             "lang": pa.array(["en"] * n, pa.string()), "source": pa.array(["web"] * n, pa.string()),
             "n_chars": pa.array([len(t or "") for t in texts], pa.int64())}
    return write_table(folder, "documents", table | columns)


def write_table(folder, name: str, columns: dict) -> str:
    pq.write_table(pa.table(columns), os.path.join(folder, f"{name}.parquet"))
    return str(folder)
