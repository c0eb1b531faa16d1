"""Token alignment against an alignment of every two tokens by their bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from starload.llm import alignment
from tests.llm.corpus import ODD_TEXTS, sentences, write_documents


@pytest.fixture(scope="module")
def tokenizers_of_files():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    return one, SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))


def plain_intervals(text, one, two):
    """Ids with their byte ranges, by both libraries on the whole text."""
    size_a = alignment._aligner(alignment.read_definition(), alignment.read_pieces()).a.sizes
    found = []
    for ids, size in ((one.encode(" " + text, add_special_tokens=False).ids, lambda i: int(size_a[i])),
                      (two.encode(text), lambda i: 1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode()))):
        at, row = 0, []
        for i in ids:
            row.append((i, at, at + size(i)))
            at += size(i)
        found.append(row)
    return found


def test_groups_and_links_equal_plain_ones(spark, tmp_path, tokenizers_of_files, monkeypatch):
    texts = ODD_TEXTS + sentences(60, 2, 25) + ["the same text twice"] * 2
    plain, held = {}, Counter()
    for k, text in enumerate(texts):
        if not text or "▁" in text:
            continue
        a, b = plain_intervals(text, *tokenizers_of_files)
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] if len(a) < 4000 else None
        if links is None:                              # a long text of one repeated word: linked word by word
            links = [(i, j) for (i, s, e), (j, s2, e2) in zip(a, b) if s < e2 and s2 < e]
        common = {e for _, _, e in a} & {e for _, _, e in b}
        groups, start = [], 0
        for end in sorted(common):
            groups.append("|".join(",".join(str(i) for i, s, e in row if start <= s and e <= end) for row in (a, b))
                          if len(a) < 4000 else None)
            start = end
        plain[k] = (len(a), len(b), groups, links)
        held.update(set(links))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(most.get(i, 0), n)
    folder = write_documents(tmp_path, texts)
    for frequent in (alignment.FREQUENT, 20):          # with all pairs broadcast, and with most of them joined
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        rows = {r.doc_id: r for r in alignment.token_alignment_job(spark, folder).collect()}
        assert len(rows) == len(texts)
        for k, row in rows.items():
            n_a, n_b, groups, links = plain.get(k, (0, 0, [], []))
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links))
            assert row.count_sum == sum(held[x] for x in links)
            assert row.n_best == sum(held[x] == most[x[0]] for x in links)
            if None not in groups:
                assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (1, "a b", 4), (None, "c", 5)], "doc_id long, text string, n_a int")
    definition, model = alignment.read_definition(), alignment.read_pieces()
    found = alignment.align_documents(docs, definition, model).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_b) for r in found) == [(0, 1, 1), (1, 2, 2), (1, 2, 2)]
    assert alignment.align_documents(docs.where("false"), definition, model).count() == 0
