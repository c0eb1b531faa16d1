"""Incremental loading of feed deliveries in arrival order, with exact restart.

The defined result is that of loading deliveries one at a time, in order of
(arrived_at, arrival_id): within a file the first row per key by line wins, keys already
stored keep their stored row, a redelivered file adds nothing, and a play is matched
(strict rule) only against songs and artists stored by earlier deliveries.

Running one Spark job per delivery would not scale, so deliveries are applied in groups of
consecutive arrivals, and each group is applied set-based with rules that give exactly the
one-at-a-time result:

* each file counts once, at its first delivery; files loaded by an earlier group are skipped;
* rows are chosen per (file, key) by line, rejected for length, then per key by
  (delivery, line) — an earlier delivery's row wins, as it would have been stored first;
* a catalog row is available to a play when its song and its artist were both stored by an
  earlier delivery (or an earlier group), and several available candidates resolve to the
  smallest song_id.

Every group commits its rows in all tables and its delivery records in one commit, so a stop
at any point leaves the tables as of the last complete group, and a restart loads the
deliveries that no group has recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean, sanitize
from ..functions.timeparts import epoch_ms_to_timestamp
from ..operators.dedup import dedup_first
from ..operators.joins import broadcast_if_small
from ..operators.writes import new_keys, time_bounds
from ..schemas import ARTISTS, DELIVERIES, SONGPLAYS, SONGS, STAR_TABLES, USERS
from ..session import open_writers, store_once
from ..sources.warehouse import TableStore
from . import star

DELIVERY_KEY = ("arrived_at", "arrival_id")
DELIVERY_COLUMNS = ("arrival_id", "source_file", "arrived_at")
INCREMENTAL_TABLES = (*STAR_TABLES, "deliveries")
GROUPS_OPEN = 16    # groups whose files a task writes at once; with more, it sorts its rows by group
# What the star tables take from a play; other columns and events are not carried along.
PLAY_COLUMNS = ("source_file", "line_no", "page", "ts", "userId", "song", "length", "artist", "level", "sessionId",
                "location", "userAgent", "firstName", "lastName", "gender")


def incremental_store(spark, root: str) -> TableStore:
    """A store holding the five star tables and the record of loaded deliveries."""
    specs = dict(STAR_TABLES)
    specs["deliveries"] = DELIVERIES
    return TableStore(spark, root, specs)


def _dkey(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in DELIVERY_KEY])


def _first_delivery_rows(rows: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Rows of each file's first delivery in the group, for files not loaded before."""
    first = (rows.groupBy("source_file").agg(F.min("dkey").alias("_first"))
             .join(loaded_files, "source_file", "left_anti"))
    # One row per file: broadcast when small, so a file holding most rows is not one task.
    return (rows.join(broadcast_if_small(first), "source_file")
            .where(F.col("dkey") == F.col("_first")).drop("_first"))


def _new_plays(keyed: DataFrame, stored: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The first play by ``order`` of every fact key that is not stored.

    Only keys are counted over all plays. Those that come once stay where they lie, with all
    their text; the others, mostly few, are sorted.
    """
    key = ["start_time", "user_id"]
    several = broadcast_if_small(keyed.select(*key).unionAll(stored.select(*key)).groupBy(*key)
                                 .agg(F.count("*").alias("n")).where("n > 1").select(*key))
    first = dedup_first(keyed.join(several, key, "left_semi"), key, order)
    return keyed.join(several, key, "left_anti").unionByName(new_keys(first, stored, key))


def apply_rows(store: TableStore, song_rows: DataFrame, log_rows: DataFrame,
               delivered: DataFrame, note: str) -> dict[str, str]:
    """Apply one group of deliveries to the store in one commit.

    ``song_rows`` and ``log_rows`` are feed rows tagged with their delivery
    (``arrival_id``, ``arrived_at``); ``delivered`` lists the group's deliveries
    (arrival_id, source_file, arrived_at). Returns the commit id written per table.
    """
    loaded_files = store.read("deliveries").select("source_file").distinct()
    srows = store_once(_first_delivery_rows(song_rows.withColumn("dkey", _dkey()), loaded_files))
    lrows = _first_delivery_rows(star.plays(log_rows).select(*PLAY_COLUMNS, _dkey().alias("dkey")), loaded_files)
    order = ("dkey", "line_no")

    # Catalog: first row per (file, id) by line, length check, then first by delivery.
    songs, songs_rejected = star.split_rejected(
        star.checked_songs(srows, within=("source_file",), order=("line_no",), keep=order))
    artists, artists_rejected = star.split_rejected(
        star.checked_artists(srows, within=("source_file",), order=("line_no",), keep=order))
    stored_songs, stored_artists = store.read("songs"), store.read("artists")
    new_songs = store_once(new_keys(dedup_first(songs, ["song_id"], order), stored_songs,
                                    ["song_id"]))
    new_artists = store_once(new_keys(dedup_first(artists, ["artist_id"], order),
                                      stored_artists, ["artist_id"]))

    # Catalog candidates with the delivery after which each becomes available (null: before
    # the group).
    no_key = F.lit(None).cast("struct<arrived_at:timestamp,arrival_id:bigint>")
    all_songs = (stored_songs.select(*SONGS.columns, no_key.alias("s_av"))
                 .unionByName(new_songs.select(*SONGS.columns, F.col("dkey").alias("s_av"))))
    all_artists = (stored_artists.select("artist_id", "name", no_key.alias("a_av"))
                   .unionByName(new_artists.select("artist_id", "name",
                                                   F.col("dkey").alias("a_av"))))
    match_key = ["p_song", "p_length", "p_artist"]
    candidates = (all_songs.join(all_artists, "artist_id")
                  .where(F.col("title").isNotNull() & F.col("duration").isNotNull() & F.col("name").isNotNull())
                  .select(F.col("title").alias("p_song"), F.col("duration").alias("p_length"),
                          F.col("name").alias("p_artist"), "song_id", "artist_id",
                          F.greatest("s_av", "a_av").alias("c_av")))
    # A song is never chosen once one with a smaller id is available.
    so_far = F.min("song_id").over(Window.partitionBy(*match_key).orderBy("c_av"))
    lookup = broadcast_if_small(
        candidates.withColumn("so_far", so_far).where(F.col("song_id") == F.col("so_far")).groupBy(*match_key)
        .agg(F.collect_list(F.struct("song_id", "artist_id", "c_av")).alias("options")))

    # Plays: first per fact key by (delivery, line), not stored yet, matched as of delivery.
    # One lookup row holds all songs a play can match, so each play is joined once.
    keyed = star.keyed_plays(lrows).select("start_time", "user_id", *order, "level", "sessionId", "location",
                                           "userAgent", "song", "length", "artist")
    # Every fact and time key of the group lies in the time range of its plays.
    bounds = time_bounds(lrows.select(epoch_ms_to_timestamp("ts").alias("start_time")), "start_time")
    fresh = _new_plays(keyed, store.read("songplays", bounds), order)
    fp = fresh.select("start_time", "user_id", "dkey", clean("level").alias("level"),
                      F.col("sessionId").alias("session_id"), clean("location").alias("location"),
                      clean("userAgent").alias("user_agent"), sanitize("song").alias("p_song"),
                      F.col("length").alias("p_length"), sanitize("artist").alias("p_artist"))
    available = F.filter("options", lambda o: o.c_av.isNull() | (o.c_av < F.col("dkey")))
    best = F.array_min(F.transform(available, lambda o: F.struct(o.song_id.alias("song_id"), o.artist_id.alias("artist_id"))))
    fact = store_once(fp.join(lookup, match_key, "left").withColumn("m", best)
                      .select("start_time", "user_id", "level", F.col("m.song_id").alias("song_id"),
                              F.col("m.artist_id").alias("artist_id"), "session_id", "location",
                              "user_agent", "dkey"))

    time_rows = star.dim_time(lrows)
    time_rows = new_keys(time_rows, store.read("time", bounds), ["start_time"])
    users = new_keys(star.dim_users(lrows, "first", order=order), store.read("users"),
                     ["user_id"])

    added = [rows.groupBy(F.col("dkey.arrival_id").alias("arrival_id")).agg(F.count("*").alias(name))
             for rows, name in ((new_songs, "n_songs_added"), (fact, "n_plays_added"))]
    delivered = (delivered.join(added[0], "arrival_id", "left").join(added[1], "arrival_id", "left")
                 .fillna(0, ["n_songs_added", "n_plays_added"]))

    changes, inserted = [], {}
    for table, rows in (("songs", new_songs.select(*SONGS.columns)),
                        ("artists", new_artists.select(*ARTISTS.columns)),
                        ("time", time_rows), ("users", users.select(*USERS.columns)),
                        ("songplays", fact.select(*SONGPLAYS.columns)),
                        ("rejected_songs", songs_rejected.select(*SONGS.columns)),
                        ("rejected_artists", artists_rejected.select(*ARTISTS.columns)),
                        ("deliveries", delivered.select(*DELIVERIES.columns))):
        # Counted tables also record their range of times, for later loads to skip parts by.
        cid, n = store.stage(table, rows, count=table in ("time", "songplays"))
        changes.append((table, cid, "append", n))
        inserted[table] = cid
    store.commit(changes, note=note)
    return inserted


def _batch_bounds(arrivals: DataFrame, n_batches: int) -> list[int]:
    """Cut points (epoch microseconds of arrived_at) splitting arrivals into about
    ``n_batches`` groups of similar size; deliveries at one instant stay together."""
    if n_batches <= 1:
        return []
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = arrivals.select(F.percentile_approx(F.unix_micros("arrived_at"), probs, 10000)
                           .alias("q")).first().q
    return sorted(set(int(c) for c in (cuts or [])))


def load_deliveries(store: TableStore, file_arrivals: DataFrame, song_feed: DataFrame,
                    log: DataFrame, n_batches: int = 4, max_batches: int | None = None) -> int:
    """Load every delivery not loaded yet, in arrival order, in about ``n_batches`` groups.

    A delivery is loaded when no earlier run has recorded it, however old it is, so one that the
    listing showed late is not skipped. Deliveries of files that neither feed holds are left for
    a later run. ``max_batches`` stops after that many groups
    (a bounded run); calling again continues. Returns the number of groups applied.

    The feed rows of the deliveries to load are tagged with their delivery and group in
    one pass and written once, partitioned by group, under the store's staging folder; each
    group then reads only its own partition instead of scanning both feeds again. Log files are
    few and large: their deliveries are sent to the plays, which stay where they lie.
    """
    missing = [t for t in INCREMENTAL_TABLES if not store.exists(t)]
    if missing:
        store.create(missing)
    arrivals = (file_arrivals.select(*DELIVERY_COLUMNS)
                .join(store.read("deliveries").select("arrival_id"), "arrival_id", "left_anti"))
    cuts = _batch_bounds(arrivals, n_batches)
    micros = F.unix_micros("arrived_at")
    group = F.lit(0)
    for cut in cuts:
        group = group + (micros >= F.lit(cut)).cast("int")
    tagged = arrivals.withColumn("grp", group)
    staging = store.new_staging_dir()
    staged = {}

    def stage(name: str, df: DataFrame) -> None:
        with open_writers(store.spark, GROUPS_OPEN):
            df.write.partitionBy("grp").parquet(f"{staging}/{name}")
        staged[name] = store.spark.read.schema(df.schema).parquet(f"{staging}/{name}")

    log_files = store_once(log.select("source_file").distinct())
    found = song_feed.select("source_file").union(log_files).distinct()
    stage("deliveries", tagged.join(found, "source_file", "left_semi"))
    groups = [r.grp for r in staged["deliveries"].select("grp").distinct().orderBy("grp").collect()][:max_batches]
    tags = staged["deliveries"].where(F.col("grp").isin(groups)).select("source_file", "arrival_id", "arrived_at", "grp")
    stage("songs", song_feed.join(tags, "source_file"))
    stage("log", star.plays(log).select(*PLAY_COLUMNS)
          .join(broadcast_if_small(tags.join(log_files, "source_file", "left_semi")), "source_file"))
    applied = 0
    try:
        for g in groups:
            part = {name: df.where(F.col("grp") == g).drop("grp") for name, df in staged.items()}
            apply_rows(store, part["songs"], part["log"], part["deliveries"],
                       note=f"delivery group {g} of {staging}")
            applied += 1
    finally:
        store.drop_staging_dir(staging)
    return applied


def load_missed_deliveries(store: TableStore, file_arrivals: DataFrame, song_feed: DataFrame,
                           log: DataFrame, n_batches: int = 4) -> DataFrame:
    """Load what no run has loaded yet and report it: one row per delivery, with the rows it added.

    Columns: arrival_id, source_file, n_songs_added and n_plays_added.
    """
    before = set(store.live_commits("deliveries"))
    load_deliveries(store, file_arrivals, song_feed, log, n_batches)
    new = [part for part in store.live_commits("deliveries") if part not in before]
    return store.read_parts("deliveries", new).select("arrival_id", "source_file", "n_songs_added", "n_plays_added")


def table_key_counts(store: TableStore) -> DataFrame:
    """Rows and distinct keys per star table (they are equal when keys are unique)."""
    rows = []
    for name in ("songs", "artists", "time", "users", "songplays"):
        spec = STAR_TABLES[name]
        counts = store.read(name).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct(*spec.key)).alias("k")).first()
        rows.append((name, counts.n, counts.k))
    return store.spark.createDataFrame(rows, "table_name string, n_rows bigint, "
                                             "n_distinct_keys bigint")


# ---------------------------------------------------------------- jobs over a data folder

def _feeds(spark, data_dir):
    from .feeds import Feeds
    return Feeds(spark, data_dir)


def incremental_file_load_job(spark, data_dir: str) -> DataFrame:
    """Loads all deliveries in arrival order into a fresh store; returns songplays."""
    from ..session import new_run_dir
    f = _feeds(spark, data_dir)
    store = incremental_store(spark, new_run_dir(spark, "incremental"))
    load_deliveries(store, f.file_arrivals, f.song_feed, f.listen_log)
    return store.read("songplays")


def restart_after_stop_job(spark, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Stops an incremental load half-way, resumes it from its own records, and reports
    rows and distinct keys of the final tables."""
    from ..session import new_run_dir
    f = _feeds(spark, data_dir)
    root = new_run_dir(spark, "restart")
    first_run = incremental_store(spark, root)
    load_deliveries(first_run, f.file_arrivals, f.song_feed, f.listen_log, n_batches,
                    max_batches=n_batches // 2)
    resumed = incremental_store(spark, root)
    load_deliveries(resumed, f.file_arrivals, f.song_feed, f.listen_log, n_batches)
    return table_key_counts(resumed)
