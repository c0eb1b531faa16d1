"""All stages of the corpus pipeline on made-up documents, odd ones included."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from starload.llm.byte_pairs import decode, read_ranks
from tests.llm.corpus import ODD_TEXTS, write_documents, write_table

KEY = "Zx81kq93LmPw77Rt"       # made up for the test


def _text(rng: random.Random, end: str = "") -> str:
    return " ".join("".join(rng.choices(["ta", "ri", "mo", "ven", "sul"], k=3)) + end for _ in range(60))


def _tables(folder, texts: dict[int, str | None], quality: dict[int, int], items: list[str]) -> str:
    # The extra columns have names that the stages use themselves.
    extra = {name: pa.array([1] * len(texts), pa.int64()) for name in ("kept", "score", "label", "item")}
    write_table(folder, "labels", {"doc_id": pa.array(quality, pa.int64()), "quality": pa.array(quality.values(), pa.int32())})
    write_table(folder, "benchmark", {"item_id": pa.array(range(len(items)), pa.int64()), "text": pa.array(items, pa.string())})
    return write_documents(folder, list(texts.values()), list(texts), **extra)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    good, bad = ({k: _text(rng, end) for k in range(start, start + 100)} for start, end in ((0, ""), (200, "$$$")))
    item = _text(rng)[:200].rsplit(" ", 1)[0]
    texts = good | bad | {500: good[0] + " more", 501: good[1], 502: f"{_text(rng)} {item} {_text(rng)}",
                          503: f"{_text(rng)} password = {KEY} {_text(rng)}"}
    texts |= dict(enumerate(ODD_TEXTS, start=1000))
    folder = _tables(tmp_path, texts, dict.fromkeys(good, 1) | dict.fromkeys(bad, 0), [item])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder)
             .withColumn("text", decode("ids", read_ranks()).cast("string")).collect()}
    assert {k for k in found if k < 1000} == {*good, 503}
    assert all(r.exact for r in found.values()) and {1000, 1001} <= set(found)
    assert all(found[k].text == text for k, text in good.items())
    assert found[503].text == texts[503].replace(f"password = {KEY}", "[secret]")


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(tmp_path, {}, {}, [])).count() == 0
