"""Streaming aggregates over arriving log deliveries, exact and without watermarks.

Late rows must always count, so no watermark bounds the state. Each query first drops
repeated lines by (source_file, line_no), a key kept in Spark's state store (use the RocksDB
provider at scale), then aggregates per (group, listener) in update mode. Every micro-batch
appends the updated running totals to a Parquet table together with its batch id; the
current result reads the latest total per (group, listener). Appending totals instead of
deltas makes a replayed batch harmless: it writes the same totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ids import valid_user_id
from ..functions.timeparts import epoch_ms_to_timestamp, file_date
from ..session import new_run_dir
from ..sources.tables import stream_table

_WS = " \t\n\r\f\u000b"


def _append_totals(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .parquet(out_dir)
    return sink


def _start(agg: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (agg.writeStream.queryName(name).outputMode("update")
              .foreachBatch(_append_totals(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def unique_lines(log_stream: DataFrame) -> DataFrame:
    """Streaming rows with each (source_file, line_no) kept once, however often delivered."""
    return log_stream.dropDuplicates(["source_file", "line_no"])


def play_counts_query(log_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep running play totals per (artist, song, listener) up to date in ``out_dir``."""
    plays = unique_lines(log_stream.where(F.col("page") == "NextSong"))
    listener = F.nullif(F.trim(F.col("userId"), F.lit(_WS)), F.lit(""))
    agg = plays.groupBy("artist", "song", listener.alias("listener")).agg(
        F.count(F.lit(1)).alias("n"))
    return _start(agg, out_dir, checkpoint_dir, available_now, "play_counts")


def play_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: artist, song, n_plays and n_listeners (text as given, not cleaned)."""
    latest = (spark.read.parquet(out_dir)
              .groupBy("artist", "song", "listener").agg(F.max("n").alias("n")))
    return latest.groupBy("artist", "song").agg(
        F.sum("n").cast("bigint").alias("n_plays"),
        F.count("listener").alias("n_listeners"))


def daily_plays_query(log_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep running totals per (event day, listener) of valid plays and late plays."""
    plays = unique_lines(log_stream.where(F.col("page") == "NextSong"))
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    late = F.coalesce(file_date("source_file") > day, F.lit(False))
    valid = (plays.select(day.alias("day"), valid_user_id("userId").alias("user_id"),
                          late.alias("late"))
             .where(F.col("day").isNotNull() & F.col("user_id").isNotNull()))
    agg = valid.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("late"), 1)).alias("n_late"))
    return _start(agg, out_dir, checkpoint_dir, available_now, "daily_plays")


def daily_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: day, n_plays, n_users and n_late (plays in files dated after the day)."""
    latest = (spark.read.parquet(out_dir).groupBy("day", "user_id")
              .agg(F.max("n").alias("n"), F.max("n_late").alias("n_late")))
    return latest.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_plays"), F.count(F.lit(1)).alias("n_users"),
        F.sum("n_late").cast("bigint").alias("n_late"))


def stream_play_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts after streaming the whole listening log."""
    run = new_run_dir(spark, "stream_play_counts")
    play_counts_query(stream_table(spark, data_dir, "listen_log"), f"{run}/out",
                      f"{run}/checkpoint").awaitTermination()
    return play_counts(spark, f"{run}/out")


def stream_daily_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays after streaming the whole listening log."""
    run = new_run_dir(spark, "stream_daily_plays")
    daily_plays_query(stream_table(spark, data_dir, "listen_log"), f"{run}/out",
                      f"{run}/checkpoint").awaitTermination()
    return daily_plays(spark, f"{run}/out")


# Reference SQL (DuckDB) for the streamed results once the whole table has been read.
STREAM_PLAY_COUNTS_SQL = """
SELECT artist, song, count(*) AS n_plays, count(DISTINCT nullif(trim(userId), '')) AS n_listeners
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM listen_log WHERE page = 'NextSong')
GROUP BY ALL"""

STREAM_DAILY_PLAYS_SQL = """
WITH v AS (SELECT DISTINCT ON (source_file, line_no) * FROM listen_log
           WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) <> 0
             AND ts IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS n_plays,
       count(DISTINCT TRY_CAST(trim(userId) AS INTEGER)) AS n_users,
       count(*) FILTER (WHERE TRY_CAST(regexp_extract(source_file,
           '(?:^|/)(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE) > CAST(epoch_ms(ts) AS DATE)) AS n_late
FROM v GROUP BY ALL"""
