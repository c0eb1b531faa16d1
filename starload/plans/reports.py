"""Data-quality reports and audits over the feeds and the star tables.

Each report aggregates before it joins, so the rows that cross a shuffle are per-key
summaries, and repeated lines are removed by the (source_file, line_no) key, which spreads
evenly even when one listener or one song holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (clean_sql, nan_to_null_sql, normalize_missing, sanitize,
                              sanitize_sql,
                              sanitize_strings)
from ..functions.timeparts import epoch_ms_to_timestamp, file_date
from ..operators.audit import check_primary_key, length_report
from ..operators.joins import broadcast_if_small
from ..schemas import ARTISTS, FILE_ORDER, LISTEN_LOG, SONGPLAYS, SONGS, USERS
from ..session import spread_small
from . import star
from .star import (CATALOG_LOOKUP_CTE, DIM_ARTISTS_CTE, DIM_SONGS_CTE, DIM_TIME_CTE,
                   FACT_STRICT_CTE)

CATALOG_COMPARED = ("title", "artist_id", "year", "duration", "artist_name", "artist_location",
                    "artist_latitude", "artist_longitude")


def sanitize_text(log: DataFrame) -> DataFrame:
    """Every string column of the log cleaned; other columns and row count unchanged."""
    return sanitize_strings(spread_small(log))


def normalize_missing_values(song_feed: DataFrame) -> DataFrame:
    """Empty strings and NaN doubles in the catalog feed become null."""
    return normalize_missing(song_feed)


def audit_primary_keys(songs, artists, time, users, fact, known_users, song_feed) -> DataFrame:
    """Key audit of the five built tables and two inputs, one row per table."""
    audits = [
        check_primary_key(songs, ["song_id"], "songs"),
        check_primary_key(artists, ["artist_id"], "artists"),
        check_primary_key(time, ["start_time"], "time"),
        check_primary_key(users, ["user_id"], "users"),
        check_primary_key(fact, ["start_time", "user_id"], "songplays"),
        check_primary_key(known_users, ["user_id"], "known_users"),
        check_primary_key(song_feed, ["song_id"], "song_feed"),
    ]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def validate_star_rows(song_feed: DataFrame, users: DataFrame, fact: DataFrame) -> DataFrame:
    """Length limits checked on the candidate rows, before any rejection."""
    return (length_report(star.checked_songs(song_feed), "songs", SONGS.max_lengths)
            .unionByName(length_report(star.checked_artists(song_feed), "artists", ARTISTS.max_lengths))
            .unionByName(length_report(users, "users", USERS.max_lengths))
            .unionByName(length_report(fact, "songplays", SONGPLAYS.max_lengths)))


def orphan_fact_rows(fact, users, songs, artists, time) -> DataFrame:
    """Fact rows whose user, song, artist or time has no dimension row; null ids are fine.

    Users, songs and artists are broadcast when a count proves them small; the time
    dimension grows with the fact and is joined by shuffle.
    """
    f = (fact.select("start_time", "user_id", "song_id", "artist_id")
         .join(broadcast_if_small(users.select("user_id", F.lit(True).alias("_u"))),
               "user_id", "left")
         .join(broadcast_if_small(songs.select("song_id", F.lit(True).alias("_s"))),
               "song_id", "left")
         .join(broadcast_if_small(artists.select("artist_id", F.lit(True).alias("_a"))),
               "artist_id", "left")
         .join(time.select("start_time", F.lit(True).alias("_t")), "start_time", "left"))
    flags = f.select(
        "start_time", "user_id",
        F.col("_u").isNull().alias("missing_user"),
        (F.col("song_id").isNotNull() & F.col("_s").isNull()).alias("missing_song"),
        (F.col("artist_id").isNotNull() & F.col("_a").isNull()).alias("missing_artist"),
        F.col("_t").isNull().alias("missing_time"))
    return flags.where(F.col("missing_user") | F.col("missing_song") | F.col("missing_artist")
                       | F.col("missing_time"))


def catalog_conflicts(song_feed: DataFrame) -> DataFrame:
    """Song ids whose records disagree, with the sorted names of the fields that differ."""
    rows = song_feed.where(F.col("song_id").isNotNull())
    per_song = rows.groupBy("song_id").agg(F.count(F.lit(1)).alias("n_records"),
                                          F.min("source_file").alias("first_file"))
    versions = rows.select("song_id", *CATALOG_COMPARED).distinct()
    changed = [F.when(F.size(F.collect_set(F.struct(c))) > 1, F.lit(c)) for c in CATALOG_COMPARED]
    per_version = versions.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.array_compact(F.array(*changed))).alias("changed_columns"))
    return (per_version.where(F.col("n_versions") >= 2).join(per_song, "song_id")
            .select("song_id", "n_records", "n_versions", "first_file", "changed_columns"))


def ambiguous_catalog_matches(songs: DataFrame, log: DataFrame) -> DataFrame:
    """(title, duration) pairs held by several songs, with the plays a lookup would resolve."""
    pairs = (songs.where(F.col("title").isNotNull() & F.col("duration").isNotNull())
             .groupBy("title", "duration")
             .agg(F.count(F.lit(1)).alias("n_songs"),
                  F.countDistinct("artist_id").alias("n_artists"),
                  F.min("song_id").alias("chosen_song_id"))
             .where(F.col("n_songs") >= 2))
    play_counts = (star.plays(log)
                   .groupBy(sanitize("song").alias("title"), F.col("length").alias("duration"))
                   .agg(F.count(F.lit(1)).alias("n_plays")))
    return (pairs.join(play_counts, ["title", "duration"], "left")
            .select("title", "duration", "n_songs", "n_artists", "chosen_song_id",
                    F.coalesce("n_plays", F.lit(0)).alias("n_plays")))


def late_rows_report(log: DataFrame) -> DataFrame:
    """Rows per (file day, lag in days) for rows delivered on another day than their event."""
    rows = (log.where(F.col("ts").isNotNull())
            .select(file_date("source_file").alias("file_day"),
                    F.to_date(epoch_ms_to_timestamp("ts")).alias("event_day"))
            .where(F.col("file_day").isNotNull()))
    lagged = rows.select("file_day", F.datediff("file_day", "event_day").alias("lag_days"))
    return (lagged.where(F.col("lag_days") != 0).groupBy("file_day", "lag_days")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def repeated_lines_report(log: DataFrame) -> DataFrame:
    """Lines whose whole row occurs two or more times, with the number of copies.

    The feed promises that rows equal in (source_file, line_no) are copies of one line, so
    counting per line key finds exactly the repeated rows while the shuffle carries two
    columns instead of all twenty.
    """
    return (log.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def fact_key_collisions(log: DataFrame) -> DataFrame:
    """Fact keys held by two or more plays, with the play the fact keeps."""
    p = star.keyed_plays(log)
    return (p.groupBy("start_time", "user_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct(F.struct("song", "artist", "length")).alias("n_distinct"),
        F.min(F.struct(*FILE_ORDER)).alias("k"))
        .where(F.col("n_plays") >= 2)
        .select("start_time", "user_id", "n_plays", "n_distinct",
                F.col("k.source_file").alias("kept_source_file"),
                F.col("k.line_no").alias("kept_line_no")))


def earliest_delivery(file_arrivals: DataFrame) -> DataFrame:
    """Per source_file: its earliest delivery (by arrived_at, then arrival_id) and count."""
    return file_arrivals.groupBy("source_file").agg(
        F.min_by(F.struct("feed", "n_lines", "arrived_at"),
                 F.struct("arrived_at", "arrival_id")).alias("first"),
        F.count(F.lit(1)).alias("n_deliveries"))


def file_manifest_check(log: DataFrame, file_arrivals: DataFrame,
                        feed_lines: DataFrame) -> DataFrame:
    """Parsed log files reconciled with the delivery listing."""
    parsed = log.groupBy("source_file").agg(F.countDistinct("line_no").alias("n_rows"),
                                            F.max("line_no").alias("max_line_no"))
    raw_files = feed_lines.select("source_file").distinct()
    undelivered_candidates = (file_arrivals.where(F.col("feed") == "log")
                              .select("source_file").distinct()
                              .join(raw_files, "source_file", "left_anti"))
    files = parsed.select("source_file").unionByName(undelivered_candidates).distinct()
    d = earliest_delivery(file_arrivals)
    out = (files.join(parsed, "source_file", "left").join(d, "source_file", "left")
           .select("source_file", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                   "max_line_no", F.col("first.n_lines").alias("expected_lines"),
                   F.coalesce("n_deliveries", F.lit(0)).alias("n_deliveries")))
    status = (F.when(F.col("n_deliveries") == 0, "undelivered")
              .when(F.col("n_rows") == 0, "missing_file")
              .when((F.col("n_rows") == F.col("max_line_no"))
                    & (F.col("max_line_no") == F.col("expected_lines")), "ok")
              .otherwise("mismatch"))
    return out.withColumn("status", status)


def is_feed_file(path) -> F.Column:
    """A JSON feed file: ends in '.json' and no path segment starts with '_' or '.'."""
    c = F.col(path) if isinstance(path, str) else path
    return c.endswith(".json") & ~c.rlike(r"(^|/)[_.]")


def list_feed_files(file_arrivals: DataFrame) -> DataFrame:
    d = earliest_delivery(file_arrivals.where(is_feed_file("source_file")))
    return d.select("source_file", F.col("first.feed").alias("feed"),
                    F.col("first.n_lines").alias("n_lines"),
                    F.col("first.arrived_at").alias("first_arrived_at"), "n_deliveries")


def user_profile_conflicts(log: DataFrame) -> DataFrame:
    p = star.valid_user_plays(log)
    per_user = p.groupBy("user_id").agg(
        F.countDistinct(F.struct("firstName", "lastName", "gender")).alias("n_profiles"),
        F.min_by("lastName", F.struct(*FILE_ORDER)).alias("first_last_name"),
        F.max_by("lastName", F.when(F.col("ts").isNotNull(), F.struct("ts", *FILE_ORDER)))
        .alias("latest_last_name"))
    return per_user.where(F.col("n_profiles") >= 2)


def user_sync_report(known_users: DataFrame, batch_users: DataFrame) -> DataFrame:
    """Batch users compared with stored ones: new, level_changed, profile_changed or same."""
    stored = known_users.select(
        F.col("user_id").cast("int").alias("user_id"), F.col("first_name").alias("s_first"),
        F.col("last_name").alias("s_last"), F.col("gender").alias("s_gender"),
        F.col("level").alias("stored_level"), F.lit(True).alias("_stored"))
    j = batch_users.join(stored, "user_id", "left")

    def same(a: str, b: str):
        return F.col(a).eqNullSafe(F.col(b))

    status = (F.when(F.col("_stored").isNull(), "new")
              .when(~same("level", "stored_level"), "level_changed")
              .when(~(same("first_name", "s_first") & same("last_name", "s_last")
                      & same("gender", "s_gender")), "profile_changed")
              .otherwise("same"))
    return j.select("user_id", status.alias("status"), "stored_level",
                    F.col("level").alias("batch_level"))


def play_length_mismatch(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plays naming a catalog (title, artist) whose length matches none of its durations."""
    p = (star.plays(log)
         .where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                & F.col("length").isNotNull())
         .groupBy(sanitize("song").alias("song"), sanitize("artist").alias("artist"), "length")
         .agg(F.count(F.lit(1)).alias("n_plays")))
    cands = lookup.select(F.col("title").alias("song"), F.col("name").alias("artist"),
                          "duration")
    j = p.join(cands, ["song", "artist"])
    per_play = j.groupBy("song", "artist", "length").agg(
        F.first("n_plays").alias("n_plays"),
        F.max(F.col("duration") == F.col("length")).alias("_exact"),
        F.min_by("duration", F.struct(F.abs(F.col("duration") - F.col("length")),
                                      F.col("duration"))).alias("closest_duration"))
    return (per_play.where(~F.col("_exact"))
            .select("song", "artist", "length", "n_plays", "closest_duration",
                    (F.col("length") - F.col("closest_duration")).alias("diff")))


def late_catalog_songs(song_feed: DataFrame, log: DataFrame, file_arrivals: DataFrame,
                       lookup: DataFrame) -> DataFrame:
    """Songs first delivered after a file with plays of them was delivered."""
    first_at = file_arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("file_at"))
    chosen = lookup.select("song_id").distinct()
    song_arrival = (song_feed.where(F.col("song_id").isNotNull())
                    .select("source_file", "song_id").distinct()
                    .join(first_at, "source_file")
                    .groupBy("song_id").agg(F.min("file_at").alias("song_arrival"))
                    .join(chosen, "song_id"))
    plays_per_file = (star.plays(log)
                      .groupBy(sanitize("song").alias("title"), F.col("length").alias("duration"),
                               sanitize("artist").alias("name"), "source_file")
                      .agg(F.count(F.lit(1)).alias("n"))
                      .join(first_at, "source_file"))
    keyed = (plays_per_file.join(lookup.select("title", "duration", "name", "song_id"),
                                 ["title", "duration", "name"])
             .join(song_arrival, "song_id"))
    per_song = keyed.groupBy("song_id", "song_arrival").agg(
        F.min("file_at").alias("play_arrival"),
        F.sum(F.when(F.col("file_at") < F.col("song_arrival"), F.col("n")).otherwise(0))
        .cast("bigint").alias("n_early_plays"))
    return (per_song.where(F.col("play_arrival") < F.col("song_arrival"))
            .select("song_id", "song_arrival", "play_arrival", "n_early_plays"))


def rejected_rows_report(song_feed: DataFrame) -> DataFrame:
    """Catalog rows rejected by the length limits: one row per (table, key, column) over."""
    parts = []
    for table, (_, rejected), key, limits in (
            ("songs", star.split_rejected(star.checked_songs(song_feed)), "song_id", SONGS.max_lengths),
            ("artists", star.split_rejected(star.checked_artists(song_feed)), "artist_id",
             ARTISTS.max_lengths)):
        for col, limit in limits.items():
            parts.append(rejected.where(F.char_length(col) > limit).select(
                F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                F.lit(col).alias("column_name"), F.char_length(col).alias("value_length"),
                F.lit(limit).alias("max_allowed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_lag_report(log: DataFrame, file_arrivals: DataFrame) -> DataFrame:
    """Log rows per whole day between the event and the first delivery of its file.

    The tail of this distribution is how far back an incremental load must accept rows.
    """
    first = file_arrivals.groupBy("source_file").agg(F.min("arrived_at").alias("first_at"))
    rows = (log.where(F.col("ts").isNotNull()).select("source_file", "ts", "page")
            .join(first, "source_file"))
    lag_ms = F.unix_millis("first_at") - F.col("ts")
    lagged = rows.select(F.floor(lag_ms / F.lit(86_400_000)).cast("int").alias("lag_days"),
                         (F.col("page") == "NextSong").alias("is_play"))
    return lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count(F.when(F.col("is_play"), 1)).alias("n_plays"))


# ---------------------------------------------------------------- jobs over a data folder

def _feeds(spark, data_dir):
    from .feeds import Feeds
    return Feeds(spark, data_dir)


def sanitize_text_job(spark, data_dir: str) -> DataFrame:
    return sanitize_text(_feeds(spark, data_dir).listen_log)


def normalize_missing_values_job(spark, data_dir: str) -> DataFrame:
    return normalize_missing_values(_feeds(spark, data_dir).song_feed)


def audit_primary_keys_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return audit_primary_keys(f.songs, f.artists, f.time, f.users("first"), f.fact("strict"),
                              f.known_users, f.song_feed)


def validate_star_rows_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return validate_star_rows(f.song_feed, f.users("first"), f.fact("strict"))


def orphan_fact_rows_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return orphan_fact_rows(f.fact("strict"), f.users("first"), f.songs, f.artists, f.time)


def catalog_conflicts_job(spark, data_dir: str) -> DataFrame:
    return catalog_conflicts(_feeds(spark, data_dir).song_feed)


def ambiguous_catalog_matches_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return ambiguous_catalog_matches(f.songs, f.listen_log)


def late_rows_report_job(spark, data_dir: str) -> DataFrame:
    return late_rows_report(_feeds(spark, data_dir).listen_log)


def repeated_lines_report_job(spark, data_dir: str) -> DataFrame:
    return repeated_lines_report(_feeds(spark, data_dir).listen_log)


def fact_key_collisions_job(spark, data_dir: str) -> DataFrame:
    return fact_key_collisions(_feeds(spark, data_dir).listen_log)


def file_manifest_check_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return file_manifest_check(f.listen_log, f.file_arrivals, f.feed_lines)


def list_feed_files_job(spark, data_dir: str) -> DataFrame:
    return list_feed_files(_feeds(spark, data_dir).file_arrivals)


def user_profile_conflicts_job(spark, data_dir: str) -> DataFrame:
    return user_profile_conflicts(_feeds(spark, data_dir).listen_log)


def user_sync_report_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return user_sync_report(f.known_users, f.users("last_batch"))


def play_length_mismatch_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return play_length_mismatch(f.listen_log, star.catalog_lookup(f.songs, f.artists))


def rejected_rows_report_job(spark, data_dir: str) -> DataFrame:
    return rejected_rows_report(_feeds(spark, data_dir).song_feed)


def delivery_lag_report_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return delivery_lag_report(f.listen_log, f.file_arrivals)


def late_catalog_songs_job(spark, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    return late_catalog_songs(f.song_feed, f.listen_log, f.file_arrivals,
                              star.catalog_lookup(f.songs, f.artists))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SANITIZE_TEXT_SQL = "SELECT " + ", ".join(
    f"{sanitize_sql(f.name)} AS {f.name}" if f.dataType.simpleString() == "string" else f.name
    for f in LISTEN_LOG.fields) + " FROM listen_log"

NORMALIZE_MISSING_VALUES_SQL = f"""
SELECT nullif(source_file, '') AS source_file, line_no, num_songs,
       nullif(artist_id, '') AS artist_id,
       {nan_to_null_sql('artist_latitude')} AS artist_latitude,
       {nan_to_null_sql('artist_longitude')} AS artist_longitude,
       nullif(artist_location, '') AS artist_location, nullif(artist_name, '') AS artist_name,
       nullif(song_id, '') AS song_id, nullif(title, '') AS title,
       {nan_to_null_sql('duration')} AS duration, year
FROM song_feed"""

LATE_ROWS_REPORT_SQL = """
WITH r AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE)
           AS file_day, CAST(epoch_ms(ts) AS DATE) AS event_day
  FROM listen_log WHERE ts IS NOT NULL)
SELECT file_day, CAST(file_day - event_day AS INTEGER) AS lag_days, count(*) AS n_rows
FROM r WHERE file_day IS NOT NULL AND file_day <> event_day GROUP BY ALL"""

REPEATED_LINES_REPORT_SQL = """
SELECT source_file, line_no, count(*) AS n_copies FROM listen_log
GROUP BY ALL HAVING count(*) >= 2"""

FACT_KEY_COLLISIONS_SQL = """
WITH k AS (
  SELECT *, epoch_ms(ts) AS start_time, TRY_CAST(trim(userId) AS INTEGER) AS user_id
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
    AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL)
SELECT start_time, user_id, count(*) AS n_plays, count(DISTINCT (song, artist, length)) AS n_distinct,
       arg_min(source_file, (source_file, line_no)) AS kept_source_file,
       arg_min(line_no, (source_file, line_no)) AS kept_line_no
FROM k GROUP BY start_time, user_id HAVING count(*) >= 2"""

CATALOG_CONFLICTS_SQL = """
WITH r AS (SELECT * FROM song_feed WHERE song_id IS NOT NULL),
v AS (SELECT DISTINCT song_id, title, artist_id, year, duration, artist_name, artist_location,
             artist_latitude, artist_longitude FROM r),
pv AS (
  SELECT song_id, count(*) AS n_versions,
    list_sort(list_filter([
      CASE WHEN count(DISTINCT (title,)) > 1 THEN 'title' END,
      CASE WHEN count(DISTINCT (artist_id,)) > 1 THEN 'artist_id' END,
      CASE WHEN count(DISTINCT (year,)) > 1 THEN 'year' END,
      CASE WHEN count(DISTINCT (duration,)) > 1 THEN 'duration' END,
      CASE WHEN count(DISTINCT (artist_name,)) > 1 THEN 'artist_name' END,
      CASE WHEN count(DISTINCT (artist_location,)) > 1 THEN 'artist_location' END,
      CASE WHEN count(DISTINCT (artist_latitude,)) > 1 THEN 'artist_latitude' END,
      CASE WHEN count(DISTINCT (artist_longitude,)) > 1 THEN 'artist_longitude' END],
      lambda x: x IS NOT NULL)) AS changed_columns
  FROM v GROUP BY song_id)
SELECT pv.song_id, count(*) AS n_records, pv.n_versions, min(r.source_file) AS first_file,
       pv.changed_columns
FROM pv JOIN r USING (song_id) WHERE pv.n_versions >= 2
GROUP BY pv.song_id, pv.n_versions, pv.changed_columns"""

AMBIGUOUS_CATALOG_MATCHES_SQL = f"""WITH {DIM_SONGS_CTE},
pairs AS (SELECT title, duration, count(*) AS n_songs, count(DISTINCT artist_id) AS n_artists,
                 min(song_id) AS chosen_song_id FROM dim_songs
          WHERE title IS NOT NULL AND duration IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
pc AS (SELECT {clean_sql('song')} AS title, length AS duration, count(*) AS n_plays
       FROM listen_log WHERE page = 'NextSong' GROUP BY ALL)
SELECT p.title, p.duration, n_songs, n_artists, chosen_song_id, coalesce(n_plays, 0) AS n_plays
FROM pairs p LEFT JOIN pc ON pc.title = p.title AND pc.duration = p.duration"""

LIST_FEED_FILES_SQL = """
SELECT source_file, arg_min(feed, (arrived_at, arrival_id)) AS feed,
       arg_min(n_lines, (arrived_at, arrival_id)) AS n_lines, min(arrived_at) AS first_arrived_at,
       count(*) AS n_deliveries
FROM file_arrivals
WHERE suffix(source_file, '.json') AND NOT regexp_matches(source_file, '(^|/)[_.]')
GROUP BY source_file"""

FILE_MANIFEST_CHECK_SQL = """
WITH parsed AS (SELECT source_file, count(DISTINCT line_no) AS n_rows, max(line_no) AS max_line_no
                FROM listen_log GROUP BY ALL),
files AS (SELECT source_file FROM parsed
          UNION SELECT source_file FROM file_arrivals WHERE feed = 'log'
                AND source_file NOT IN (SELECT source_file FROM feed_lines)),
d AS (SELECT source_file, arg_min(n_lines, (arrived_at, arrival_id)) AS expected_lines,
             count(*) AS n_deliveries FROM file_arrivals GROUP BY ALL),
o AS (SELECT f.source_file, coalesce(p.n_rows, 0) AS n_rows, p.max_line_no, d.expected_lines,
             coalesce(d.n_deliveries, 0) AS n_deliveries
      FROM files f LEFT JOIN parsed p USING (source_file) LEFT JOIN d USING (source_file))
SELECT *, CASE WHEN n_deliveries = 0 THEN 'undelivered' WHEN n_rows = 0 THEN 'missing_file'
               WHEN n_rows = max_line_no AND max_line_no = expected_lines THEN 'ok'
               ELSE 'mismatch' END AS status FROM o"""

USER_PROFILE_CONFLICTS_SQL = """
WITH v AS (SELECT *, TRY_CAST(trim(userId) AS INTEGER) AS user_id FROM listen_log
           WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) <> 0)
SELECT user_id, count(DISTINCT (firstName, lastName, gender)) AS n_profiles,
       arg_min_null(lastName, (source_file, line_no)) AS first_last_name,
       arg_max_null(lastName, CASE WHEN ts IS NOT NULL THEN (ts, source_file, line_no) END)
         AS latest_last_name
FROM v GROUP BY user_id HAVING count(DISTINCT (firstName, lastName, gender)) >= 2"""

USER_SYNC_REPORT_SQL = f"""WITH {star.DIM_USERS_LAST_BATCH_CTE}
SELECT b.user_id,
  CASE WHEN k.user_id IS NULL THEN 'new'
       WHEN b.level IS DISTINCT FROM k.level THEN 'level_changed'
       WHEN b.first_name IS DISTINCT FROM k.first_name OR b.last_name IS DISTINCT FROM k.last_name
         OR b.gender IS DISTINCT FROM k.gender THEN 'profile_changed'
       ELSE 'same' END AS status,
  k.level AS stored_level, b.level AS batch_level
FROM dim_users b LEFT JOIN known_users k ON k.user_id = b.user_id"""

ORPHAN_FACT_ROWS_SQL = f"""WITH {FACT_STRICT_CTE},
vp2 AS (SELECT *, TRY_CAST(trim(userId) AS INTEGER) AS user_id FROM listen_log
        WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) <> 0),
{star._dim_users_cte('first').replace('valid_plays', 'vp2')},{DIM_TIME_CTE},
o AS (SELECT f.start_time, f.user_id,
        f.user_id NOT IN (SELECT user_id FROM dim_users) AS missing_user,
        f.song_id IS NOT NULL AND f.song_id NOT IN (SELECT song_id FROM dim_songs) AS missing_song,
        f.artist_id IS NOT NULL AND f.artist_id NOT IN (SELECT artist_id FROM dim_artists)
          AS missing_artist,
        f.start_time NOT IN (SELECT start_time FROM dim_time) AS missing_time
      FROM fact_songplays f)
SELECT * FROM o WHERE missing_user OR missing_song OR missing_artist OR missing_time"""

PLAY_LENGTH_MISMATCH_SQL = f"""WITH {DIM_SONGS_CTE},{DIM_ARTISTS_CTE},{CATALOG_LOOKUP_CTE},
p AS (SELECT {clean_sql('song')} AS song, {clean_sql('artist')} AS artist, length,
             count(*) AS n_plays FROM listen_log
      WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
      GROUP BY ALL),
j AS (SELECT p.*, c.duration FROM p JOIN catalog_lookup c ON c.title = p.song AND c.name = p.artist)
SELECT song, artist, length, any_value(n_plays) AS n_plays,
       arg_min(duration, (abs(duration - length), duration)) AS closest_duration,
       length - arg_min(duration, (abs(duration - length), duration)) AS diff
FROM j GROUP BY song, artist, length HAVING NOT bool_or(duration = length)"""

REJECTED_ROWS_REPORT_SQL = f"""WITH {DIM_SONGS_CTE},{DIM_ARTISTS_CTE}
SELECT 'songs' AS table_name, song_id AS key_value, 'song_id' AS column_name,
       CAST(length(song_id) AS INTEGER) AS value_length, 64 AS max_allowed
FROM songs_c WHERE length(song_id) > 64
UNION ALL SELECT 'songs', song_id, 'title', CAST(length(title) AS INTEGER), 256
FROM songs_c WHERE length(title) > 256
UNION ALL SELECT 'songs', song_id, 'artist_id', CAST(length(artist_id) AS INTEGER), 64
FROM songs_c WHERE length(artist_id) > 64
UNION ALL SELECT 'artists', artist_id, 'artist_id', CAST(length(artist_id) AS INTEGER), 64
FROM artists_c WHERE length(artist_id) > 64
UNION ALL SELECT 'artists', artist_id, 'name', CAST(length(name) AS INTEGER), 256
FROM artists_c WHERE length(name) > 256
UNION ALL SELECT 'artists', artist_id, 'location', CAST(length(location) AS INTEGER), 256
FROM artists_c WHERE length(location) > 256"""

DELIVERY_LAG_REPORT_SQL = """
WITH f AS (SELECT source_file, min(arrived_at) AS first_at FROM file_arrivals GROUP BY 1)
SELECT CAST(floor((epoch_ms(f.first_at) - l.ts) / 86400000) AS INTEGER) AS lag_days,
       count(*) AS n_rows, count(*) FILTER (WHERE l.page = 'NextSong') AS n_plays
FROM listen_log l JOIN f USING (source_file) WHERE l.ts IS NOT NULL GROUP BY 1"""

LATE_CATALOG_SONGS_SQL = f"""WITH {DIM_SONGS_CTE},{DIM_ARTISTS_CTE},{CATALOG_LOOKUP_CTE},
fa AS (SELECT source_file, min(arrived_at) AS file_at FROM file_arrivals GROUP BY 1),
sa AS (SELECT s.song_id, min(fa.file_at) AS song_arrival
       FROM (SELECT DISTINCT source_file, song_id FROM song_feed WHERE song_id IS NOT NULL) s
       JOIN fa USING (source_file)
       WHERE s.song_id IN (SELECT song_id FROM catalog_lookup) GROUP BY 1),
pf AS (SELECT {clean_sql('song')} AS title, length AS duration, {clean_sql('artist')} AS name,
              source_file, count(*) AS n
       FROM listen_log WHERE page = 'NextSong' GROUP BY ALL),
k AS (SELECT c.song_id, sa.song_arrival, fa.file_at, pf.n
      FROM pf JOIN fa USING (source_file)
      JOIN catalog_lookup c ON c.title = pf.title AND c.duration = pf.duration
                           AND c.name = pf.name
      JOIN sa ON sa.song_id = c.song_id)
SELECT song_id, song_arrival, min(file_at) AS play_arrival,
       sum(CASE WHEN file_at < song_arrival THEN n ELSE 0 END)::BIGINT AS n_early_plays
FROM k GROUP BY song_id, song_arrival HAVING min(file_at) < song_arrival"""


def _audit_sql(name: str, source: str, key: list[str]) -> str:
    null_any = " OR ".join(f"{k} IS NULL" for k in key)
    keys = ", ".join(key)
    return f"""SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       count(*) FILTER (WHERE NOT nul) AS n_keys,
       coalesce(sum(n) FILTER (WHERE nul), 0)::BIGINT AS n_null_keys,
       count(*) FILTER (WHERE NOT nul AND n > 1) AS n_duplicate_keys
FROM (SELECT {keys}, ({null_any}) AS nul, count(*) AS n FROM {source} GROUP BY ALL)"""


AUDIT_PRIMARY_KEYS_SQL = f"""WITH {FACT_STRICT_CTE},{DIM_TIME_CTE},
{star.VALID_PLAYS_CTE},{star._dim_users_cte('first')}
{_audit_sql('songs', 'dim_songs', ['song_id'])}
UNION ALL {_audit_sql('artists', 'dim_artists', ['artist_id'])}
UNION ALL {_audit_sql('time', 'dim_time', ['start_time'])}
UNION ALL {_audit_sql('users', 'dim_users', ['user_id'])}
UNION ALL {_audit_sql('songplays', 'fact_songplays', ['start_time', 'user_id'])}
UNION ALL {_audit_sql('known_users', 'known_users', ['user_id'])}
UNION ALL {_audit_sql('song_feed', 'song_feed', ['song_id'])}"""


def _length_sql(table: str, source: str, limits: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS max_allowed, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS n_over FROM {source}"
        for c, n in limits.items())


VALIDATE_STAR_ROWS_SQL = f"""WITH {FACT_STRICT_CTE},
{star.VALID_PLAYS_CTE},{star._dim_users_cte('first')}
{_length_sql('songs', 'songs_c', SONGS.max_lengths)}
UNION ALL {_length_sql('artists', 'artists_c', ARTISTS.max_lengths)}
UNION ALL {_length_sql('users', 'dim_users', USERS.max_lengths)}
UNION ALL {_length_sql('songplays', 'fact_songplays', SONGPLAYS.max_lengths)}"""
