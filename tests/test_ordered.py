"""The bucketed previous-value operator equals a plain ordered scan per key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starload.operators.ordered import previous_value


def test_previous_value_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        user = rng.choice([1, 1, 1, 1, 2, 3])  # user 1 holds most rows, as a hot key would
        rows.append((user, rng.randrange(0, 10 * 3_600_000), f"f{rng.randrange(3)}", i,
                     rng.choice(["free", "paid"])))
    df = spark.createDataFrame(rows, "user_id int, ts long, source_file string, line_no int, "
                                     "level string")
    got = {(r.source_file, r.line_no): r.prev for r in previous_value(
        df, ["user_id"], F.floor(F.col("ts") / 3_600_000), ["ts", "source_file", "line_no"],
        "level").collect()}
    want = {}
    for user in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2], r[3]))
        prev = None
        for r in ordered:
            want[(r[2], r[3])] = prev
            prev = r[4]
    assert got == want


def test_empty_buckets_carry_across(spark):
    rows = [(1, 0, "a", 1, "free"), (1, 5 * 3_600_000, "a", 2, "paid"),
            (1, 9 * 3_600_000, "a", 3, "paid")]
    df = spark.createDataFrame(rows, "user_id int, ts long, source_file string, line_no int, "
                                     "level string")
    out = {r.line_no: r.prev for r in previous_value(
        df, ["user_id"], F.floor(F.col("ts") / 3_600_000), ["ts", "source_file", "line_no"],
        "level").collect()}
    assert out == {1: None, 2: "free", 3: "paid"}


def test_running_count_matches_brute_force(spark):
    from starload.operators.ordered import running_count
    rng = random.Random(11)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randrange(0, 8 * 3_600_000), f"f{rng.randrange(2)}",
             i, rng.random() < 0.3) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id int, ts long, source_file string, line_no int, "
                                     "flag boolean")
    got = {(r.source_file, r.line_no): r.running for r in running_count(
        df, ["user_id"], F.floor(F.col("ts") / 3_600_000), ["ts", "source_file", "line_no"],
        "flag").collect()}
    want = {}
    for user in {r[0] for r in rows}:
        n = 0
        for r in sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2], r[3])):
            n += int(r[4])
            want[(r[2], r[3])] = n
    assert got == want
