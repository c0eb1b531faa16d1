"""Fingerprints against plain winnowing, and the edited texts against plain slicing."""

from __future__ import annotations

import hashlib

import numpy as np

from starload.llm import fingerprints
from starload.llm.fingerprints import GRAM, WINDOW, winnow
from tests.llm.corpus import ODD_TEXTS, sentences, write_documents


def plain_places(text: str) -> list[int]:
    """Chosen positions, window by window."""
    codes = np.array([ord(c) for c in text], np.uint64)
    gram = min(GRAM, len(codes))
    hashes = [int(fingerprints._gram_hashes(codes[k:k + gram], gram)[0]) >> 32 for k in range(len(codes) - gram + 1)]
    window = min(WINDOW, len(hashes))
    return sorted({max(range(k, k + window), key=lambda i: (-hashes[i], i)) for k in range(len(hashes) - window + 1)})


def test_choices_equal_plain_winnowing(monkeypatch):
    texts = [t for t in ODD_TEXTS if t] + sentences(20)
    whole = [winnow(t) for t in texts]
    for text, (_, places) in zip(texts, whole):
        assert places.tolist() == plain_places(text)
    monkeypatch.setattr(fingerprints, "CHUNK", 100)          # long texts in parts: the same choices
    for text, (hashes, places) in zip(texts, whole):
        again = winnow(text)
        assert again[0].tolist() == hashes.tolist() and again[1].tolist() == places.tolist()


def test_a_shared_passage_shares_a_hash():
    one, two, passage = "q" * 70 + "!", "z" * 333 + "?", " ".join(sentences(9, 3))[:GRAM + WINDOW - 1]
    first, second = winnow(one + passage + two), winnow(two + passage + one)
    shift = len(two) - len(one)
    assert set(zip(first[0].tolist(), (first[1] + shift).tolist())) & set(zip(second[0].tolist(), second[1].tolist()))


def test_every_document_meets_the_next_one(spark, tmp_path):
    texts = ODD_TEXTS + sentences(150, 1) + ["same text " * 20] * 3
    ids = [7 * k - 40 for k in range(len(texts))]
    out = fingerprints.document_fingerprints_job(spark, write_documents(tmp_path, texts, ids)).toPandas().set_index("doc_id")
    assert sorted(out.index) == ids
    for k, doc_id in enumerate(ids):
        text, after = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        row = out.loc[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        marks, changed = winnow(text), winnow(edited)
        assert row.fingerprint == ",".join(f"{h % 2**64:x}:{p}" for h, p in zip(*(m.tolist() for m in marks)))
        assert row.near_edited == fingerprints.likeness(marks, changed)
        assert row.near_next == fingerprints.likeness(marks, winnow(after))
    assert out.near_next[ids[-2]] == 1


def test_odd_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b", 5), (1, "a", 6), (None, "x", 7), (2, None, 8)], "doc_id long, text string, block long")
    found = sorted((r.doc_id, r.n_chars, r.next_id) for r in fingerprints.compare_with_edits(docs).collect())
    assert found == [(1, 1, 1), (1, 1, 2), (2, 0, 1)]
    assert fingerprints.compare_with_edits(docs.where("false")).count() == 0
    assert fingerprints.document_fingerprints_job(spark, write_documents(tmp_path, ["alone"])).first().near_next == 1
    marks = docs.select(fingerprints.fingerprint("text").alias("m")).collect()
    assert [len(r.m) for r in marks] == [1, 1, 1, 0]
