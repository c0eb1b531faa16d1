"""Approximate answers stay inside their error bounds; plans stay distributed and JVM-side."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from starload.plans import approx, star
from starload.plans.feeds import Feeds


def test_distinct_songs_per_month_within_bounds(spark, sf_mid):
    log = Feeds(spark, sf_mid).listen_log
    p = star.plays(log)
    t = F.timestamp_millis("ts")
    exact = {(r.y, r.m): (r.s, r.u) for r in p.groupBy(F.year(t).alias("y"), F.month(t).alias("m"))
             .agg(F.countDistinct("artist", "song", "length").alias("s"),
                  F.countDistinct(F.nullif(F.trim("userId"), F.lit(""))).alias("u")).collect()}
    est = {(r.year, r.month): (r.approx_songs, r.approx_users)
           for r in approx.approx_distinct_songs_per_month(log).collect()}
    assert set(est) == set(exact)
    for k, (s, u) in exact.items():
        assert abs(est[k][0] - s) <= 0.05 * s and abs(est[k][1] - u) <= 0.05 * u


def test_session_quantiles_within_rank_bounds(spark, sf_mid):
    log = Feeds(spark, sf_mid).listen_log
    out = {r.level: r for r in approx.approx_session_length_quantiles(log).collect()}
    rows = (log.where("sessionId is not null and ts is not null")
            .dropDuplicates(["source_file", "line_no"])
            .groupBy("sessionId").agg(
                F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
                F.max_by("level", F.struct("ts", "source_file", "line_no")).alias("level"))
            .where("plays > 0").collect())
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, []).append(r.plays)
    for level, values in by_level.items():
        values.sort()
        n = len(values)
        assert out[level].n_sessions == n
        for p, got in ((0.5, out[level].p50_plays), (0.9, out[level].p90_plays),
                       (0.99, out[level].p99_plays)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf_mid):
    log = Feeds(spark, sf_mid).listen_log
    p = star.plays(log)
    n = p.count()
    exact = {(r.artist, r.song): r.c for r in p.groupBy("artist", "song")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r.artist, r.song): r.approx_plays for r in approx.approx_top_songs(log).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.001 * n)
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0002 * n
               for k, v in got.items())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_user_dedup_is_limited_before_shuffle(spark, sf_small):
    text = Feeds(spark, sf_small).fact()._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_large_dimension_is_not_broadcast(spark):
    from starload.operators.joins import broadcast_if_small
    df = spark.range(50).withColumnRenamed("id", "k")
    big = broadcast_if_small(df, max_rows=10)
    small = broadcast_if_small(df, max_rows=100)
    left = spark.range(1000).withColumnRenamed("id", "k")
    hinted = left.join(small, "k")._jdf.queryExecution().optimizedPlan().toString()
    plain = left.join(big, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()
