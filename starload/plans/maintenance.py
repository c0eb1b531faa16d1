"""Upkeep of the stored tables: matching plays again, files ordered by time, and erasing listeners."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import parse_user_id
from ..functions.text import sanitize
from ..operators.dedup import dedup_first
from ..operators.joins import broadcast_if_small
from ..operators.writes import time_bounds
from ..schemas import LISTEN_LOG, STAR_TABLES, TableSpec
from ..session import new_run_dir, store_once
from ..sources.warehouse import TableStore
from . import loads, star
from .feeds import Feeds
from .incremental import DELIVERY_KEY, incremental_store, load_deliveries

FILE_ROWS = 100_000
REPAIRED = "start_time timestamp_ntz, user_id int, song_id string, artist_id string"


def repair_unmatched_plays(store: TableStore, log: DataFrame) -> DataFrame:
    """Fill the song and artist ids of stored plays whose song was delivered after them.

    A play without a song is matched again, by title, length and artist, against the songs and
    artists stored now. Its own values come from the log row it was stored from: the first with
    its key by delivery, then by line. Only the parts of songplays that hold repaired plays are
    rewritten, and they are switched to once written in full. Returns one row per repaired play;
    a second run finds none, and plays that still match nothing keep their nulls.
    """
    key = ["start_time", "user_id"]
    unmatched = store_once(store.read("songplays").where("song_id IS NULL").select(*key))
    first, last = time_bounds(unmatched, "start_time")
    if first is None:
        return store.spark.createDataFrame([], REPAIRED)
    # Log files are few; those of the catalog, one for every song, have no plays.
    delivered = (store.read("deliveries").join(log.select("source_file").distinct(), "source_file", "left_semi")
                 .groupBy("source_file")
                 .agg(F.min(F.struct(*DELIVERY_KEY)).alias("delivery")))
    plays = (star.keyed_plays(log).where(F.col("start_time").between(first, last))
             .select("source_file", "line_no", *key, "song", "length", "artist")
             .join(broadcast_if_small(delivered), "source_file")
             .join(broadcast_if_small(unmatched, written=True), key, "left_semi"))
    lookup = star.catalog_lookup(store.read("songs"), store.read("artists"))
    repaired = store_once(
        dedup_first(plays, key, ["delivery", "line_no"])
        .select(*key, sanitize("song").alias("title"), F.col("length").alias("duration"), sanitize("artist").alias("name"))
        .join(broadcast_if_small(lookup), ["title", "duration", "name"])
        .select(*key, "song_id", "artist_id"))
    parts = store.parts_with("songplays", repaired.select(*key))
    if parts:
        ids = repaired.select(*key, F.col("song_id").alias("new_song"), F.col("artist_id").alias("new_artist"))
        rows = store.read_parts("songplays", parts).join(broadcast_if_small(ids, written=True), key, "left")
        rows = rows.withColumn("artist_id", F.when(F.col("new_song").isNotNull(), F.col("new_artist")).otherwise(F.col("artist_id")))
        store.rewrite_parts("songplays", parts, rows.withColumn("song_id", F.coalesce("song_id", "new_song")),
                            FILE_ROWS, note="repair unmatched plays")
    return repaired


def cluster_by_time(store: TableStore, target_rows: int = FILE_ROWS) -> DataFrame:
    """Rewrite the stored songplays into files that each cover their own stretch of time.

    Files have about ``target_rows`` rows; rows at one time stay together. Their ranges are
    recorded, so that readers of a time range, such as the key check of the next load, open only
    the files they need. Returns one row per file: file_no, first_start_time, last_start_time
    and n_rows.
    """
    parts = store.rewrite_parts("songplays", store.live_commits("songplays"), store.read("songplays"),
                                target_rows, note="cluster by time")
    rows = [(number, p.first_time, p.last_time, p.n_rows) for number, p in enumerate(parts, start=1)]
    return store.spark.createDataFrame(rows, "file_no int, first_start_time timestamp_ntz, "
                                             "last_start_time timestamp_ntz, n_rows bigint")


def log_store(spark: SparkSession, root: str) -> TableStore:
    """A store of the star tables and of the log they were loaded from."""
    return TableStore(spark, root, {**STAR_TABLES, "listen_log": TableSpec("listen_log", LISTEN_LOG, ())})


def erase_listeners(store: TableStore, user_ids: Collection[int]) -> DataFrame:
    """Erase listeners from the stored log, users and songplays, and times that only they played at.

    A log row belongs to a listener if its user id, without outer white space, reads as that
    number, whatever its page; rows without a readable id stay. Only parts of tables that hold
    such rows are rewritten, and one commit record switches all tables to the new parts once they
    are written in full. What is left equals a full load of the log that is left, and a second run
    erases nothing. Returns table_name, n_erased and n_left per table.

    The replaced files are no longer read but stay in storage, as they do after every rewrite;
    delete them there to complete the erasure.
    """
    ids = [int(i) for i in user_ids]
    log = store.read("listen_log")
    theirs = F.coalesce(parse_user_id("userId").isin(ids), F.lit(False))
    in_ids = F.coalesce(F.col("user_id").isin(ids), F.lit(False))
    times = broadcast_if_small(star.dim_time(log.where(theirs)).select("start_time"))
    shared = star.dim_time(log.where(~theirs)).select("start_time").join(times, "start_time", "left_semi")
    gone = broadcast_if_small(times.join(shared, "start_time", "left_anti"))
    erased = {
        "listen_log": (log.where(theirs).select("userId").distinct(), lambda rows: rows.where(~theirs)),
        "users": (store.read("users").where(in_ids).select("user_id").distinct(), lambda rows: rows.where(~in_ids)),
        "songplays": (store.read("songplays").where(in_ids).select("user_id").distinct(), lambda rows: rows.where(~in_ids)),
        "time": (gone, lambda rows: rows.join(gone, "start_time", "left_anti")),
    }
    before = {table: store.count(table) for table in erased}
    changes = []
    for table, (keys, keep) in erased.items():
        parts = store.parts_with(table, keys)
        if parts:
            part, n = store.stage(table, keep(store.read_parts(table, parts)))
            changes += [*((table, old, "remove", 0) for old in parts), (table, part, "append", n)]
    if changes:
        store.commit(changes, note="erase listeners")
    left = {table: store.count(table) for table in erased}
    return store.spark.createDataFrame([(t, before[t] - left[t], left[t]) for t in erased],
                                       "table_name string, n_erased bigint, n_left bigint")


# ---------------------------------------------------------------- jobs over a data folder

def repair_unmatched_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all deliveries in order, then matches the plays that came before their songs."""
    f = Feeds(spark, data_dir)
    store = incremental_store(spark, new_run_dir(spark, "repair"))
    load_deliveries(store, f.file_arrivals, f.song_feed, f.listen_log)
    return repair_unmatched_plays(store, f.listen_log)


def cluster_songplays_by_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the songplays fact, then rewrites it into files ordered by time."""
    store = TableStore(spark, new_run_dir(spark, "cluster"))
    store.append("songplays", Feeds(spark, data_dir).fact())
    return cluster_by_time(store)


def erase_listeners_job(spark: SparkSession, data_dir: str, user_ids: Collection[int] = (7,)) -> DataFrame:
    """Stores the log and the star tables of a full load, then erases ``user_ids`` from them."""
    f = Feeds(spark, data_dir)
    store = log_store(spark, new_run_dir(spark, "erase"))
    store.append("listen_log", f.listen_log)
    loads.run_etl(store, f.song_feed, store.read("listen_log"))
    return erase_listeners(store, user_ids)
