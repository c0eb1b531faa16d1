"""Builders of the five star tables and the catalog lookup, from the two parsed feeds.

Every builder is a lazy ``DataFrame -> DataFrame`` function. "First" always means the
smallest (source_file, line_no); exact repeated rows are interchangeable. Text is stored
cleaned (see :mod:`starload.functions.text`), with empty strings and NaN as null.

Two match rules connect plays to the catalog:

* ``strict``: title, duration and artist name must all equal the play's cleaned song,
  length and cleaned artist;
* ``title_duration``: title and duration only, the artist is ignored.

Several candidates resolve to the smallest song_id. The lookup is a plain equi-join; Spark
broadcasts the catalog only when its measured size is under the broadcast threshold and
otherwise shuffles both sides, with adaptive skew splitting for very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import parse_user_id, valid_user_id
from ..functions.text import clean, clean_sql, nan_to_null, nan_to_null_sql, sanitize
from ..functions.timeparts import calendar_parts, epoch_ms_to_timestamp
from ..operators.audit import over_limit
from ..operators.dedup import dedup_first
from ..operators.joins import broadcast_if_small
from ..schemas import ARTISTS, FILE_ORDER, SONGPLAYS, SONGS
from ..session import new_run_dir

MATCH_RULES = ("strict", "title_duration")
LEVEL_POLICIES = ("first", "last_batch")


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are song plays: page exactly 'NextSong' (case-sensitive)."""
    return log.where(F.col("page") == "NextSong")


# ---------------------------------------------------------------- catalog dimensions

def split_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a table with a ``rejected`` mark."""
    return checked.where("NOT rejected").drop("rejected"), checked.where("rejected").drop("rejected")


def write_checked(checked: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected rows in one pass, each to a folder of its own; returns the accepted.

    They lie in ``rejected=false`` and ``rejected=true`` under ``path``.
    """
    checked.write.partitionBy("rejected").parquet(path)
    return split_rejected(checked.sparkSession.read.schema(checked.schema).parquet(path))[0]


def checked_songs(song_feed: DataFrame, within: tuple[str, ...] = (),
                  order: tuple[str, ...] = FILE_ORDER, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first record per cleaned song_id, ``rejected`` if a value exceeds its length limit.

    Keeping the first row per raw id and then the first per cleaned id is the same as keeping
    the first row per cleaned id, so one shuffle suffices. A chosen row that is too long is
    rejected whole; no later record replaces it. ``within`` adds partition columns (one
    delivered file, say) and ``keep`` carries extra columns to the output.
    """
    rows = (song_feed.where(F.col("song_id").isNotNull())
            .select(*dict.fromkeys([*within, *order, *keep]), clean("song_id").alias("song_id"),
                    "title", "artist_id", "year", "duration")
            .where(F.col("song_id").isNotNull()))
    first = dedup_first(rows, [*within, "song_id"], order)
    cleaned = first.select("song_id", clean("title").alias("title"),
                           clean("artist_id").alias("artist_id"), "year",
                           nan_to_null("duration").alias("duration"), *keep)
    return cleaned.withColumn("rejected", over_limit(SONGS.max_lengths))


def dim_songs(song_feed: DataFrame) -> DataFrame:
    return split_rejected(checked_songs(song_feed))[0]


def checked_artists(song_feed: DataFrame, within: tuple[str, ...] = (),
                    order: tuple[str, ...] = FILE_ORDER, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first record per cleaned artist_id, ``rejected`` if a value exceeds its length limit."""
    rows = (song_feed.where(F.col("artist_id").isNotNull())
            .select(*dict.fromkeys([*within, *order, *keep]),
                    clean("artist_id").alias("artist_id"), "artist_name",
                    "artist_location", "artist_latitude", "artist_longitude")
            .where(F.col("artist_id").isNotNull()))
    first = dedup_first(rows, [*within, "artist_id"], order)
    cleaned = first.select(
        "artist_id", clean("artist_name").alias("name"),
        clean("artist_location").alias("location"),
        nan_to_null("artist_latitude").alias("latitude"),
        nan_to_null("artist_longitude").alias("longitude"), *keep)
    return cleaned.withColumn("rejected", over_limit(ARTISTS.max_lengths))


def dim_artists(song_feed: DataFrame) -> DataFrame:
    return split_rejected(checked_artists(song_feed))[0]


def catalog_lookup(songs: DataFrame, artists: DataFrame, song_columns: tuple[str, ...] = (),
                   artist_columns: tuple[str, ...] = ()) -> DataFrame:
    """(title, duration, name) -> the smallest song_id sharing them and that song's artist_id.

    ``song_columns`` and ``artist_columns`` of that song and artist are added.
    """
    details = (*song_columns, *artist_columns)
    joined = (songs.select("song_id", "title", "artist_id", "duration", *song_columns)
              .join(artists.select("artist_id", "name", *artist_columns), "artist_id")
              .where(F.col("title").isNotNull() & F.col("duration").isNotNull()
                     & F.col("name").isNotNull()))
    best = (joined.groupBy("title", "duration", "name")
            .agg(F.min(F.struct("song_id", "artist_id", *details)).alias("m")))
    return best.select("title", "duration", "name", "m.song_id", "m.artist_id", *(f"m.{c}" for c in details))


def title_duration_lookup(songs: DataFrame) -> DataFrame:
    """(title, duration) -> the smallest song_id sharing them and that song's artist_id."""
    best = (songs.where(F.col("title").isNotNull() & F.col("duration").isNotNull())
            .groupBy("title", "duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("m")))
    return best.select("title", "duration", "m.song_id", "m.artist_id")


# ---------------------------------------------------------------- log dimensions

def dim_time(log: DataFrame) -> DataFrame:
    """One row per distinct play time (zone-less UTC, milliseconds) with calendar parts."""
    times = (plays(log).where(F.col("ts").isNotNull())
             .select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct())
    return times.select("start_time", *calendar_parts("start_time"))


def valid_user_plays(log: DataFrame) -> DataFrame:
    """Plays whose user id is a non-zero 32-bit integer, with that id as ``user_id``."""
    return (plays(log).withColumn("user_id", valid_user_id("userId"))
            .where(F.col("user_id").isNotNull()))


def dim_users(log: DataFrame, level_policy: str = "first",
              order: tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """One row per valid listener.

    Names, gender and (policy ``first``) level come from the first play. Under
    ``last_batch`` the level is that of the first play, by line, in the last file (binary
    order) holding a play of the user: what a per-file load that updates only ``level``
    leaves behind. One aggregation per user, combined map-side before the shuffle.
    """
    if level_policy not in LEVEL_POLICIES:
        raise ValueError(f"level_policy must be one of {LEVEL_POLICIES}")
    p = valid_user_plays(log)
    aggs = [F.min_by(F.struct("firstName", "lastName", "gender", "level"),
                     F.struct(*order)).alias("f")]
    if level_policy == "last_batch":
        aggs.append(F.max_by("level", F.struct("source_file", -F.col("line_no"))).alias("lb"))
    per_user = p.groupBy("user_id").agg(*aggs)
    level = F.col("lb") if level_policy == "last_batch" else F.col("f.level")
    return per_user.select(
        "user_id", clean("f.firstName").alias("first_name"),
        clean("f.lastName").alias("last_name"), clean("f.gender").alias("gender"),
        clean(level).alias("level"))


# ---------------------------------------------------------------- fact

def keyed_plays(log: DataFrame) -> DataFrame:
    """Plays with a fact key: ``start_time`` from ts and an integer ``user_id`` (0 kept)."""
    return (plays(log)
            .where(F.col("ts").isNotNull())
            .withColumn("start_time", epoch_ms_to_timestamp("ts"))
            .withColumn("user_id", parse_user_id("userId"))
            .where(F.col("user_id").isNotNull()))


def first_plays(log: DataFrame) -> DataFrame:
    """The first play per fact key (start_time, user_id), with its cleaned lookup values."""
    p = keyed_plays(log).select(*FILE_ORDER, "start_time", "user_id", "level", "sessionId",
                                "location", "userAgent", "song", "length", "artist")
    first = dedup_first(p, ["start_time", "user_id"], FILE_ORDER)
    return first.select(
        "start_time", "user_id", clean("level").alias("level"),
        F.col("sessionId").alias("session_id"), clean("location").alias("location"),
        clean("userAgent").alias("user_agent"), sanitize("song").alias("_song"),
        F.col("length").alias("_length"), sanitize("artist").alias("_artist"))


def matched_plays(log: DataFrame, songs: DataFrame, artists: DataFrame,
                  match: str = "strict") -> DataFrame:
    """Fact rows plus the matched ``title`` and ``name``.

    Under ``strict`` the matched title and artist name equal the catalog's stored values for
    the chosen ids, so reports can group by them without joining the dimensions again.
    Under ``title_duration`` the name is looked up from ``artists``. The lookup is computed
    once; when a count proves it small it is broadcast and the plays are matched without a
    shuffle, otherwise both sides are shuffled on the lookup key.
    """
    if match not in MATCH_RULES:
        raise ValueError(f"match must be one of {MATCH_RULES}")
    fp = first_plays(log)
    if match == "strict":
        lk = broadcast_if_small(catalog_lookup(songs, artists).select(
            F.col("title").alias("_song"), F.col("duration").alias("_length"),
            F.col("name").alias("_artist"), "song_id", "artist_id",
            F.col("title"), F.col("name")))
        out = fp.join(lk, ["_song", "_length", "_artist"], "left")
    else:
        lk = broadcast_if_small(title_duration_lookup(songs).select(
            F.col("title").alias("_song"), F.col("duration").alias("_length"),
            "song_id", "artist_id", F.col("title")))
        names = broadcast_if_small(artists.select("artist_id", "name"))
        out = (fp.join(lk, ["_song", "_length"], "left")
               .join(names, "artist_id", "left"))
    return out.select(*SONGPLAYS.columns, "title", "name")


def fact_songplays(log: DataFrame, songs: DataFrame, artists: DataFrame,
                   match: str = "strict") -> DataFrame:
    """The songplays fact: one row per (start_time, user_id), ids from the catalog or null."""
    return matched_plays(log, songs, artists, match).select(*SONGPLAYS.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Views listen_log and song_feed hold the input tables. Used by tests to check the builders.

def _limits_sql(limits: dict[str, int]) -> str:
    return " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in limits.items())


DIM_SONGS_CTE = f"""
songs_r AS (
  SELECT {clean_sql('song_id')} AS song_id, source_file, line_no, title, artist_id, year,
         duration
  FROM song_feed WHERE song_id IS NOT NULL),
songs_f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id
                 ORDER BY source_file, line_no) AS rn FROM songs_r WHERE song_id IS NOT NULL)
  WHERE rn = 1),
songs_c AS (
  SELECT song_id, {clean_sql('title')} AS title, {clean_sql('artist_id')} AS artist_id,
         year, {nan_to_null_sql('duration')} AS duration
  FROM songs_f),
dim_songs AS (SELECT * FROM songs_c WHERE {_limits_sql(SONGS.max_lengths)})"""

DIM_ARTISTS_CTE = f"""
artists_r AS (
  SELECT {clean_sql('artist_id')} AS artist_id, source_file, line_no, artist_name,
         artist_location, artist_latitude, artist_longitude
  FROM song_feed WHERE artist_id IS NOT NULL),
artists_f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                 ORDER BY source_file, line_no) AS rn FROM artists_r
                 WHERE artist_id IS NOT NULL) WHERE rn = 1),
artists_c AS (
  SELECT artist_id, {clean_sql('artist_name')} AS name,
         {clean_sql('artist_location')} AS location,
         {nan_to_null_sql('artist_latitude')} AS latitude,
         {nan_to_null_sql('artist_longitude')} AS longitude
  FROM artists_f),
dim_artists AS (SELECT * FROM artists_c WHERE {_limits_sql(ARTISTS.max_lengths)})"""

CATALOG_LOOKUP_CTE = """
catalog_lookup AS (
  SELECT title, duration, name, min(song_id) AS song_id,
         arg_min_null(artist_id, song_id) AS artist_id
  FROM dim_songs JOIN dim_artists USING (artist_id)
  WHERE title IS NOT NULL AND duration IS NOT NULL AND name IS NOT NULL
  GROUP BY title, duration, name)"""

DIM_TIME_CTE = """
dim_time AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
  FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log
        WHERE page = 'NextSong' AND ts IS NOT NULL))"""

VALID_PLAYS_CTE = """
valid_plays AS (
  SELECT *, TRY_CAST(trim(userId) AS INTEGER) AS user_id FROM listen_log
  WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) <> 0)"""


def _dim_users_cte(level_policy: str) -> str:
    level = ("arg_max_null(level, (source_file, -line_no))" if level_policy == "last_batch"
             else "arg_min_null(level, (source_file, line_no))")
    return f"""
users_a AS (
  SELECT user_id, arg_min_null(firstName, (source_file, line_no)) AS firstName,
         arg_min_null(lastName, (source_file, line_no)) AS lastName,
         arg_min_null(gender, (source_file, line_no)) AS gender, {level} AS level
  FROM valid_plays GROUP BY user_id),
dim_users AS (
  SELECT user_id, {clean_sql('firstName')} AS first_name, {clean_sql('lastName')} AS last_name,
         {clean_sql('gender')} AS gender, {clean_sql('level')} AS level FROM users_a)"""


DIM_USERS_CTE = VALID_PLAYS_CTE + "," + _dim_users_cte("first")
DIM_USERS_LAST_BATCH_CTE = VALID_PLAYS_CTE + "," + _dim_users_cte("last_batch")

FIRST_PLAYS_CTE = f"""
keyed_plays AS (
  SELECT *, epoch_ms(ts) AS start_time, TRY_CAST(trim(userId) AS INTEGER) AS user_id
  FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL),
first_plays AS (
  SELECT start_time, user_id, {clean_sql('level')} AS level, sessionId AS session_id,
         {clean_sql('location')} AS location, {clean_sql('userAgent')} AS user_agent,
         {clean_sql('song')} AS _song, length AS _length, {clean_sql('artist')} AS _artist
  FROM (SELECT *, row_number() OVER (PARTITION BY start_time, user_id
                 ORDER BY source_file, line_no) AS rn FROM keyed_plays) WHERE rn = 1)"""

FACT_STRICT_CTE = f"""{DIM_SONGS_CTE},{DIM_ARTISTS_CTE},{CATALOG_LOOKUP_CTE},{FIRST_PLAYS_CTE},
fact_songplays AS (
  SELECT p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location,
         p.user_agent, c.title, c.name
  FROM first_plays p LEFT JOIN catalog_lookup c
    ON c.title = p._song AND c.duration = p._length AND c.name = p._artist)"""

FACT_COLUMNS_SQL = ", ".join(SONGPLAYS.columns)

DIM_SONGS_SQL = f"WITH {DIM_SONGS_CTE} SELECT * FROM dim_songs"
DIM_ARTISTS_SQL = f"WITH {DIM_ARTISTS_CTE} SELECT * FROM dim_artists"
DIM_TIME_SQL = f"WITH {DIM_TIME_CTE} SELECT * FROM dim_time"
DIM_USERS_SQL = f"WITH {DIM_USERS_CTE} SELECT * FROM dim_users"
DIM_USERS_LAST_BATCH_SQL = f"WITH {DIM_USERS_LAST_BATCH_CTE} SELECT * FROM dim_users"
CATALOG_LOOKUP_SQL = (f"WITH {DIM_SONGS_CTE},{DIM_ARTISTS_CTE},{CATALOG_LOOKUP_CTE} "
                      "SELECT * FROM catalog_lookup")
FACT_SONGPLAYS_SQL = f"WITH {FACT_STRICT_CTE} SELECT {FACT_COLUMNS_SQL} FROM fact_songplays"
FACT_SONGPLAYS_TITLE_DURATION_SQL = f"""WITH {DIM_SONGS_CTE},{DIM_ARTISTS_CTE},{FIRST_PLAYS_CTE},
td_lookup AS (
  SELECT title, duration, min(song_id) AS song_id, arg_min_null(artist_id, song_id) AS artist_id
  FROM dim_songs WHERE title IS NOT NULL AND duration IS NOT NULL GROUP BY title, duration)
SELECT p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location,
       p.user_agent
FROM first_plays p LEFT JOIN td_lookup c ON c.title = p._song AND c.duration = p._length"""


# ---------------------------------------------------------------- jobs over a data folder

def _feeds(spark, data_dir):
    from .feeds import Feeds
    return Feeds(spark, data_dir)


def dim_songs_job(spark, data_dir: str) -> DataFrame:
    """Songs dimension from ``song_feed`` under ``data_dir``; songs over a length limit are written apart."""
    return write_checked(checked_songs(_feeds(spark, data_dir).song_feed), new_run_dir(spark, "dim_songs"))


def dim_artists_job(spark, data_dir: str) -> DataFrame:
    """Artists dimension from ``song_feed`` under ``data_dir``; artists over a length limit are written apart."""
    return write_checked(checked_artists(_feeds(spark, data_dir).song_feed), new_run_dir(spark, "dim_artists"))


def dim_time_job(spark, data_dir: str) -> DataFrame:
    """Time dimension from ``listen_log`` under ``data_dir``."""
    return _feeds(spark, data_dir).time


def dim_users_job(spark, data_dir: str) -> DataFrame:
    """Users dimension, level policy ``first``."""
    return _feeds(spark, data_dir).users("first")


def dim_users_last_batch_job(spark, data_dir: str) -> DataFrame:
    """Users dimension, level policy ``last_batch``."""
    return _feeds(spark, data_dir).users("last_batch")


def catalog_lookup_job(spark, data_dir: str) -> DataFrame:
    """The strict lookup table from (title, duration, name) to song and artist ids."""
    f = _feeds(spark, data_dir)
    return catalog_lookup(f.songs, f.artists)


def fact_songplays_job(spark, data_dir: str) -> DataFrame:
    """Songplays fact under the strict match rule."""
    return _feeds(spark, data_dir).fact("strict")


def fact_songplays_title_duration_job(spark, data_dir: str) -> DataFrame:
    """Songplays fact under the title-and-duration match rule."""
    return _feeds(spark, data_dir).fact("title_duration")
