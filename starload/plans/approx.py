"""Approximate analytics: distinct listeners and songs, session quantiles, heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps a small
fixed-size sketch per group and sketches merge after the shuffle, so memory does not grow
with the number of distinct values. Quantiles use ``percentile_approx``, whose summaries also
merge map-side. The relative standard deviation is set well below the tolerated error.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import valid_user_id
from ..functions.timeparts import epoch_ms_to_timestamp
from . import star

# Relative standard deviation of the HyperLogLog++ sketches: 0.5%, so 3 standard
# deviations stay inside a 5% error bound.
HLL_RSD = 0.005
# Rank accuracy of percentile_approx: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10000

# Log rows that one task sums up to sessions.
TASK_ROWS = 500_000

_WS = " \t\n\r\f\u000b"


def approx_daily_listeners(log: DataFrame) -> DataFrame:
    """Estimated distinct valid listeners per UTC day of a valid play."""
    p = (star.plays(log).where(F.col("ts").isNotNull())
         .select(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"),
                 valid_user_id("userId").alias("user_id"))
         .where(F.col("user_id").isNotNull()))
    return p.groupBy("day").agg(
        F.approx_count_distinct("user_id", HLL_RSD).cast("bigint").alias("approx_users"))


def approx_distinct_songs_per_month(log: DataFrame) -> DataFrame:
    """Estimated distinct played (artist, song, length) and distinct listeners per month."""
    p = star.plays(log).where(F.col("ts").isNotNull())
    t = epoch_ms_to_timestamp("ts")
    song = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull()
                  & F.col("length").isNotNull(),
                  F.xxhash64("artist", "song", "length"))
    user = F.nullif(F.trim(F.col("userId"), F.lit(_WS)), F.lit(""))
    return p.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.approx_count_distinct(song, HLL_RSD).cast("bigint").alias("approx_songs"),
        F.approx_count_distinct(user, HLL_RSD).cast("bigint").alias("approx_users"))


def approx_session_length_quantiles(log: DataFrame) -> DataFrame:
    """Per session level: exact session count and approximate quantiles of plays and minutes.

    A session's level is that of its last row by (ts, source_file, line_no); only sessions
    with at least one play count. Rows are dealt out by session and file, so that copies of a row
    meet and most sessions are summed up where they lie; the number of tasks grows with the log.
    """
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, ceil(log.count() / TASK_ROWS))
    rows = (log.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
            .select("sessionId", "source_file", "line_no", "ts", "page", "level")
            .repartition(tasks, "sessionId", "source_file")
            .dropDuplicates(["sessionId", "source_file", "line_no"]))
    sessions = rows.groupBy("sessionId").agg(
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("n_plays"),
        ((F.max("ts") - F.min("ts")) / F.lit(60000.0)).alias("minutes"),
        F.max_by("level", F.struct("ts", "source_file", "line_no")).alias("level"))
    played = sessions.where(F.col("n_plays") > 0)

    def q(c: str, p: float):
        return F.percentile_approx(c, p, QUANTILE_ACCURACY).cast("double")

    return played.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        q("n_plays", 0.5).alias("p50_plays"), q("n_plays", 0.9).alias("p90_plays"),
        q("n_plays", 0.99).alias("p99_plays"), q("minutes", 0.5).alias("p50_minutes"),
        q("minutes", 0.9).alias("p90_minutes"))


def approx_top_songs(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Played (artist, song) pairs holding at least ``share`` of all plays.

    The counts are combined map-side, so the shuffle carries one row per pair and task
    whatever the skew; the reported counts are exact, which is within any approximation
    bound. The total number of plays is one scalar action; the threshold is then a literal
    filter on the aggregated pairs.
    """
    p = star.plays(log)
    total = p.count()
    counts = p.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("approx_plays"))
    return counts.where(F.col("approx_plays") >= F.lit(share * total))


# ---------------------------------------------------------------- jobs over a data folder

def _log(spark, data_dir):
    from .feeds import Feeds
    return Feeds(spark, data_dir).listen_log


def approx_daily_listeners_job(spark, data_dir: str) -> DataFrame:
    return approx_daily_listeners(_log(spark, data_dir))


def approx_distinct_songs_per_month_job(spark, data_dir: str) -> DataFrame:
    return approx_distinct_songs_per_month(_log(spark, data_dir))


def approx_session_length_quantiles_job(spark, data_dir: str) -> DataFrame:
    return approx_session_length_quantiles(_log(spark, data_dir))


def approx_top_songs_job(spark, data_dir: str) -> DataFrame:
    return approx_top_songs(_log(spark, data_dir))
