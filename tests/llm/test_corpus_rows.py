"""Operators on metadata, vectors and tool calls."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from starload.llm import neighbours, shards, tool_calls
from starload.session import materialize


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(k, 1 + k * k % 97, None if k % 50 == 0 else float(k % 3), 0.0 if k % 3 else float("nan")) for k in range(3000)]
    df = spark.createDataFrame(rows, "id long, bytes long, a double, b double").repartition(4)
    out = shards.shard_by_metadata(df, "id", F.col("bytes"), [F.col("a"), F.col("b")], shards=4).collect()
    assert sorted(r.id for r in out) == list(range(3000))
    sizes = [sum(r["size"] for r in out if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes)
    for s in range(4):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out)))
    assert shards.shard_by_metadata(df.where("false"), "id", F.col("bytes"), [F.col("a")], shards=4).count() == 0


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((800, 12))
    x[40:60] = x[40]                                       # equal vectors: ties go to smaller ids
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12),
                                                         (903, [None] * 12), (904, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    out = neighbours.nearest(df, df.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 800, 20):
        score = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        score[q] = np.inf
        want = np.lexsort((np.arange(800), score))[:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in out if r.query_id == q)
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(abs(score[v] - s) < 1e-12 for _, v, s in got)
        hits += len({v for _, v, _ in got} & set(want.tolist()))
    assert hits >= 0.9 * 400
    assert [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == 40] == list(range(41, 51))


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # The calls are made up for the test.
    calls = spark.createDataFrame([
        (1, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, "a", "add", '{"x": 1, "y": 5}', []),
        (1, "c", "add", '{"x": "1", "z": 0}', ["b", "gone"]), (1, "d", "fly", "[1]", ["e"]), (1, "e", "add", "{broken", ["d"]),
        (2, "a", "add", None, None), (None, "a", "add", "{}", []), (1, "a", "add", '{"x": 1, "y": 5}', [])],
        "conv_id long, call_id string, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", "6"), (1, "b", 'say "3"'), (1, "c", None)],
                                    "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", True)],
                                    "tool string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (2, "a"): 0}
    assert got[1, "a"].valid and got[1, "b"].valid
    assert got[1, "b"].record == '{"arguments":{"x":1,"y":2},"id":"b","result":"say \\"3\\"","tool":"add"}'
    assert got[1, "c"].problems == ["missing y", "type of x", "unknown z"]
    assert got[1, "d"].problems == ["arguments", "circular", "no result", "unknown tool"]
    assert json.loads(got[2, "a"].record)["arguments"] is None


def test_equal_numbers_are_written_alike_and_endless_ones_reported(spark):
    # The calls are made up for the test.
    given = {"a": '{"x": 1e2, "t": "1e2 \\" 1.0"}', "b": '{"x": 100.0, "t": "1e2 \\" 1.0"}', "c": '{"x": 1e400}',
             "d": '{"x": [0.10, 1E30, -0.0, 12345678901234567890]}', "e": '{"x": [1e-1, 1000000000000000000000000000000, 0, 12345678901234567890]}'}
    calls = spark.createDataFrame([(1, k, "add", v, []) for k, v in given.items()],
                                  "conv_id long, call_id string, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, k, "6") for k in given], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "number", True)], "tool string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    arguments = {k: r.record[len('{"arguments":'):r.record.index(',"id"')] for k, r in got.items()}
    assert arguments["a"] == arguments["b"] == '{"t":"1e2 \\" 1.0","x":100}'
    assert arguments["d"] == arguments["e"] == '{"x":[0.1,1000000000000000000000000000000,0,12345678901234567890]}'
    assert got["c"].problems == ["arguments"] and arguments["c"] == "null"


def test_steps_of_long_chains_take_few_rounds(spark, monkeypatch):
    # The calls are made up for the test: a chain of 60, one that joins two parts of it, and a circle.
    after = {f"c{k}": [f"c{k - 1}"] if k else [] for k in range(60)}
    after |= {"join": ["c59", "c3"], "end": ["join"], "x": ["y"], "y": ["x"], "z": ["x"], "both": ["z", "c0"]}
    written = []
    monkeypatch.setattr(tool_calls, "materialize", lambda df: written.append(1) or materialize(df))
    calls = spark.createDataFrame([(1, k, v) for k, v in after.items()], "conv_id long, call_id string, after array<string>")
    got = {r.call_id: r.step for r in tool_calls.call_steps(calls).collect()}
    assert got == {f"c{k}": k for k in range(60)} | {"join": 60, "end": 61}
    assert len(written) < 20
