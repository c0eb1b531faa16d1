"""Generic operators: directory-tree scan, rename, filters, cleansing chain, top-k, unions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starload.operators.cleanse import (filter_equals, prepare_table, preview_table,
                                        select_rename, top_k, union_batches)
from starload.operators.writes import clear_table, insert_if_absent, merge_batch
from starload.schemas import SONGS
from starload.sources.files import read_feed_lines, scan_json_tree
from starload.sources.warehouse import TableStore


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_tree_reads_every_file_with_exact_lines(spark, scratch_dir):
    # Feed files below are made up for the test.
    root = f"{scratch_dir}/landing"
    _write(f"{root}/song_data/A/B/one.json",
           '{"song_id": "SO1", "title": "T1", "year": 1999}\n')
    _write(f"{root}/song_data/C/two.json",
           '{"song_id": "SO2"}\n{"song_id": "SO3", "year": "bad"}\n{"song_id": "SO4"}')
    _write(f"{root}/song_data/_tmp/skip.json", '{"song_id": "SKIP1"}\n')
    _write(f"{root}/song_data/.hidden.json", '{"song_id": "SKIP2"}\n')
    _write(f"{root}/song_data/notes.txt", '{"song_id": "SKIP3"}\n')
    lines = {(r.source_file, r.line_no): r.line
             for r in read_feed_lines(spark, root, "song").collect()}
    assert set(lines) == {("song_data/A/B/one.json", 1), ("song_data/C/two.json", 1),
                          ("song_data/C/two.json", 2), ("song_data/C/two.json", 3)}
    rows = scan_json_tree(spark, root, "song").collect()
    assert sorted(r.song_id for r in rows) == ["SO1", "SO2", "SO4"]


def test_select_rename_and_filter(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "p string, q int, r string")
    out = select_rename(df, {"r": "first", "p": "second"})
    assert out.columns == ["first", "second"]
    assert filter_equals(df, p="b", q=2).count() == 1
    assert filter_equals(df, p="b", q=1).count() == 0


def test_prepare_table_chain(spark):
    df = spark.createDataFrame(
        [("f2", 1, "K1", "late <b>ok</b>", float("nan")), ("f1", 1, "K1", "early & first", 1.0),
         ("f1", 2, None, "no key", 2.0), ("f1", 3, "K2", "", 3.0)],
        "source_file string, line_no int, k string, v string, d double")
    out = {r.id: r for r in prepare_table(df, {"k": "id", "v": "text", "d": "num"},
                                          ["id"]).collect()}
    assert set(out) == {"K1", "K2"}
    assert out["K1"].text == "early &amp; first" and out["K2"].text is None


def test_preview_top_k_and_union(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    assert [r.id for r in preview_table(df, ["id"], 3).collect()] == [0, 1, 2]
    assert [r.id for r in top_k(df, 2, [F.desc("id")]).collect()] == [19, 18]
    assert union_batches(df, df, df).count() == 60


def test_generic_keyed_writes(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.create(["songs"])
    schema = "source_file string, line_no int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in SONGS.schema.fields)
    batch = spark.createDataFrame(
        [("b", 1, "S1", "Later", "A", 1, 1.0), ("a", 1, "S1", "First", "A", 1, 1.0),
         ("a", 2, None, "Nokey", "A", 1, 1.0), ("a", 3, "S2", "R&B", "A", 0, float("nan"))],
        schema)
    _, n = merge_batch(store, "songs", batch, "song_id")
    assert n == 2
    got = {r.song_id: r for r in store.read("songs").collect()}
    assert got["S1"].title == "First" and got["S2"].title == "R&amp;B"
    assert got["S2"].duration is None
    assert merge_batch(store, "songs", batch, "song_id")[1] == 0
    again = store.read("songs").select(*SONGS.columns)
    assert insert_if_absent(store, "songs", again, ["song_id"]) == 0
    clear_table(store, "songs")
    assert store.count("songs") == 0
