"""Loads into stored star tables: catalog, log, full ETL and keyed maintenance jobs.

All writes go through :class:`~starload.sources.warehouse.TableStore`: new rows are staged,
then made visible together with one commit record, so a load either lands in every table it
touches or in none. Keys already stored always win (insert-if-absent), except for the
explicit level upsert, which writes a complete new users table before switching to it.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_sql, nan_to_null_sql, sanitize, sanitize_sql
from ..operators.cleanse import prepare_table
from ..operators.writes import key_checks, merge_batch, new_keys, time_bounds, upsert_columns
from ..schemas import FILE_ORDER, SONGS, STAR_TABLES
from ..session import materialize, new_run_dir
from ..sources import json_lines
from ..sources.warehouse import TableStore
from . import star

LOG = logging.getLogger(__name__)
COUNT_SCHEMA = "table_name string, n_inserted bigint, n_rows bigint"
CATALOG_TABLES = ("songs", "artists")
LOG_TABLES = ("time", "users", "songplays")


def _ensure(store: TableStore, tables) -> None:
    missing = [t for t in tables if not store.exists(t)]
    if missing:
        store.create(missing)


def load_catalog(store: TableStore, song_feed: DataFrame) -> dict[str, int]:
    """Insert new songs and artists (first record per id wins; stored rows are never updated).

    Rows over the length limits go to ``rejected_songs`` and ``rejected_artists``. Returns
    the rows inserted per table.
    """
    _ensure(store, CATALOG_TABLES)
    songs, songs_rejected = star.split_rejected(materialize(star.checked_songs(song_feed)))
    artists, artists_rejected = star.split_rejected(materialize(star.checked_artists(song_feed)))
    changes, inserted = [], {}
    for table, rows, key in (("songs", songs, "song_id"), ("artists", artists, "artist_id")):
        cid, n = store.stage(table, new_keys(rows, store.read(table), [key]))
        changes.append((table, cid, "append", n))
        inserted[table] = n
    for table, rows in (("rejected_songs", songs_rejected),
                        ("rejected_artists", artists_rejected)):
        cid, n = store.stage(table, rows, count=False)
        changes.append((table, cid, "append", n))
    store.commit(changes, note="catalog")
    return inserted


def load_log(store: TableStore, log: DataFrame, match: str = "strict",
             level_policy: str = "first") -> dict[str, int]:
    """Insert new times, users and plays from one read of the log.

    The plays are selected and written once to the checkpoint folder (a reliable checkpoint,
    which also cuts lineage), then feed all three tables. Plays are matched against the songs
    and artists stored now. Under ``last_batch`` stored users get their level replaced, and the
    users table is rewritten as a complete new version.
    """
    _ensure(store, LOG_TABLES)
    plays = materialize(
        star.plays(log).select(*FILE_ORDER, "page", "ts", "userId", "firstName", "lastName",
                               "gender", "level", "sessionId", "location", "userAgent", "song",
                               "length", "artist"))
    time_rows = star.dim_time(plays)
    users = star.dim_users(plays, level_policy)
    fact = star.fact_songplays(plays, store.read("songs"), store.read("artists"), match)
    changes, inserted = [], {}
    # Every fact and time key lies in the time range of the plays read.
    bounds = time_bounds(time_rows, "start_time")
    cid, n = store.stage("time", new_keys(time_rows, store.read("time", bounds), ["start_time"]))
    changes.append(("time", cid, "append", n))
    inserted["time"] = n
    stored_users = store.read("users")
    if level_policy == "last_batch":
        n_new = new_keys(users, stored_users, ["user_id"]).count()
        cid, n_all = store.stage("users", upsert_columns(stored_users, users, ["user_id"],
                                                         ["level"]))
        changes.append(("users", cid, "replace", n_all))
        inserted["users"] = n_new
    else:
        cid, n = store.stage("users", new_keys(users, stored_users, ["user_id"]))
        changes.append(("users", cid, "append", n))
        inserted["users"] = n
    cid, n = store.stage("songplays", new_keys(fact, store.read("songplays", bounds),
                                               ["start_time", "user_id"]))
    changes.append(("songplays", cid, "append", n))
    inserted["songplays"] = n
    store.commit(changes, note="log")
    return inserted


def reset_tables(store: TableStore, tables=tuple(STAR_TABLES)) -> None:
    """Drop and recreate the tables empty, in one commit; old files stay unreferenced."""
    store.create(tables)


def run_etl(store: TableStore, song_feed: DataFrame, log: DataFrame,
            match: str = "strict", level_policy: str = "first") -> dict[str, int]:
    """Empty the five tables, load the whole catalog, then the whole log; rows per table."""
    reset_tables(store)
    load_catalog(store, song_feed)
    load_log(store, log, match, level_policy)
    return {t: store.count(t) for t in ("songs", "artists", "time", "users", "songplays")}


def store_known_users(store: TableStore, known_users: DataFrame) -> None:
    """Load an existing users dimension as the stored users table."""
    store.create(["users"])
    store.append("users", known_users.select(F.col("user_id").cast("int"), "first_name",
                                             "last_name", "gender", "level"))


def insert_new_users(store: TableStore, batch_users: DataFrame) -> int:
    """Insert batch users whose id is not stored; stored users stay unchanged."""
    return store.append("users", new_keys(batch_users, store.read("users"), ["user_id"]),
                        note="insert users")


def upsert_user_level(store: TableStore, batch_users: DataFrame) -> int:
    """Replace only ``level`` of stored users (even with null) and insert new users.

    The new table is written in full first; one commit record then switches to it.
    """
    new_version = upsert_columns(store.read("users"), batch_users, ["user_id"], ["level"])
    return store.replace("users", new_version, note="upsert level")


def song_batch(feed_lines: DataFrame) -> DataFrame:
    """Valid raw catalog lines as song rows (file order kept), before any dedup or cleaning."""
    return (json_lines.scan_feed(feed_lines, "song")
            .select(*FILE_ORDER, "song_id", "title", "artist_id", "year", "duration"))


def append_checked(store: TableStore, batch: DataFrame) -> dict[str, int]:
    """Append ``batch`` to songs only if no key is null, repeated or already stored."""
    checks = key_checks(batch, store.read("songs"), "song_id").first().asDict()
    ok = checks["n_null_keys"] == 0 and checks["n_repeated_keys"] == 0 \
        and checks["n_stored_keys"] == 0
    checks["n_appended"] = store.append("songs", batch, note="checked append") if ok else 0
    checks["ok"] = ok
    if not ok:
        LOG.warning("checked append refused: %s", checks)
    return checks


def merge_catalog_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Insert new songs from a dirty batch; stored rows never change. Returns inserted rows."""
    cid, _ = merge_batch(store, "songs", batch, "song_id", note="merge catalog batch")
    return store.read_commit("songs", cid)


def load_json_table(store: TableStore, table: str, rows: DataFrame, key: list[str],
                    columns: list[str]) -> DataFrame:
    """Generic load: project, drop null keys, keep the first row per key, clean, append.

    The key only deduplicates the input; it is not compared with stored rows, so the table
    may then hold a key twice. Returns the appended rows.
    """
    prepared = prepare_table(rows, {c: c for c in columns}, key, FILE_ORDER)
    cid, n = store.stage(table, prepared)
    store.commit([(table, cid, "append", n)], note=f"json load {table}")
    return store.read_commit(table, cid)


def create_star_schema(store: TableStore) -> DataFrame:
    """Drop and recreate the five tables empty; one row per column, as the new files state it."""
    reset_tables(store)
    rows = []
    for name in STAR_TABLES:
        for pos, field in enumerate(store.stored_schema(name).fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.metadata["key"]))
    return store.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "is_key boolean")


# ---------------------------------------------------------------- delimited files

DELIMITED_OPTIONS = {
    "sep": "|", "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": "", "emptyValue": "",
}


DELIMITED_FILE_ROWS = 100_000

# What makes a field need quotes: a separator, a quote, a line break or an outer space.
SPECIAL = r'[|"\r\n]|^ | $'


def _field(column: str) -> Column:
    text = F.col(f"`{column}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(SPECIAL), quoted).otherwise(text), F.lit(""))


def export_delimited(df: DataFrame, path: str, file_rows: int = DELIMITED_FILE_ROWS) -> None:
    """Pipe-delimited UTF-8 text, each file with a header; quotes are doubled inside quoted fields,
    and null and empty strings are both written as an empty field. A file has at most ``file_rows``
    rows: fields may hold line breaks, so that each file is read back by one task."""
    doubled = {name: name.replace('"', '""') for name in df.columns}
    header = "|".join(f'"{text}"' if re.search(SPECIAL, name) else text for name, text in doubled.items())
    # The lower 33 bits of this id count the rows of a task, and a task starts a file every file_rows rows.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) % file_rows == 0
    line = F.concat(F.when(first, header + "\n").otherwise(""), F.concat_ws("|", *map(_field, df.columns)))
    df.select(line.alias("line")).write.option("maxRecordsPerFile", file_rows).text(path)


def load_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text back, binding columns by position to ``schema``."""
    return spark.read.schema(schema).options(**DELIMITED_OPTIONS, multiLine=True).csv(path)


def delimited_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    export_delimited(df, path)
    return load_delimited(spark, path, df.schema)


# ---------------------------------------------------------------- jobs over a data folder

def _feeds(spark, data_dir):
    from .feeds import Feeds
    return Feeds(spark, data_dir)


def _store(spark, label):
    return TableStore(spark, new_run_dir(spark, label))


def _counts(spark, store, inserted: dict[str, int]) -> DataFrame:
    rows = [(t, n, store.count(t)) for t, n in inserted.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def load_song_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the catalog into fresh songs and artists tables; rows inserted and stored."""
    store = _store(spark, "load_song_feed")
    return _counts(spark, store, load_catalog(store, _feeds(spark, data_dir).song_feed))


def load_log_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the catalog, then the log into empty time, users and songplays tables."""
    f = _feeds(spark, data_dir)
    store = _store(spark, "load_log_feed")
    load_catalog(store, f.song_feed)
    return _counts(spark, store, load_log(store, f.listen_log))


def run_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    counts = run_etl(_store(spark, "run_etl"), f.song_feed, f.listen_log)
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def insert_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    store = _store(spark, "insert_new_users")
    store_known_users(store, f.known_users)
    insert_new_users(store, f.users("first"))
    return store.read("users")


def upsert_user_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    store = _store(spark, "upsert_user_level")
    store_known_users(store, f.known_users)
    upsert_user_level(store, f.users("last_batch"))
    return store.read("users")


def append_checked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    store = _store(spark, "append_checked")
    store.create(["songs"])
    store.append("songs", f.songs)
    batch = song_batch(f.feed_lines).select(
        sanitize("song_id").alias("song_id"), sanitize("title").alias("title"),
        sanitize("artist_id").alias("artist_id"), "year", "duration")
    result = append_checked(store, batch)
    return spark.createDataFrame(
        [(result["n_batch"], result["n_null_keys"], result["n_repeated_keys"],
          result["n_stored_keys"], result["n_appended"])],
        "n_batch bigint, n_null_keys bigint, n_repeated_keys bigint, n_stored_keys bigint, "
        "n_appended bigint")


def merge_catalog_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    store = _store(spark, "merge_catalog_batch")
    store.create(["songs"])
    store.append("songs", f.songs)
    return merge_catalog_batch(store, song_batch(f.feed_lines))


def load_json_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    store = _store(spark, "load_json_table")
    store.create(["songs"])
    return load_json_table(store, "songs", song_batch(f.feed_lines), ["song_id"],
                           SONGS.columns)


def create_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreates the five tables over a store whose users table holds known_users."""
    store = _store(spark, "create_star_schema")
    store_known_users(store, _feeds(spark, data_dir).known_users)
    return create_star_schema(store)


def delimited_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = star.plays(_feeds(spark, data_dir).listen_log).select(
        "source_file", "line_no", "artist", "song", "location", "userAgent", "userId")
    return delimited_round_trip(spark, plays, new_run_dir(spark, "delimited") + "/plays")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DELIMITED_ROUND_TRIP_SQL = """
SELECT source_file, line_no, nullif(artist, '') AS artist, nullif(song, '') AS song,
       nullif(location, '') AS location, nullif(userAgent, '') AS userAgent,
       nullif(userId, '') AS userId
FROM listen_log WHERE page = 'NextSong'"""

INSERT_NEW_USERS_SQL = f"""WITH {star.DIM_USERS_CTE}
SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level FROM known_users
UNION ALL
SELECT * FROM dim_users WHERE user_id NOT IN (SELECT user_id FROM known_users)"""

UPSERT_USER_LEVEL_SQL = f"""WITH {star.DIM_USERS_LAST_BATCH_CTE}
SELECT CAST(coalesce(k.user_id, b.user_id) AS INTEGER) AS user_id,
       CASE WHEN k.user_id IS NOT NULL THEN k.first_name ELSE b.first_name END AS first_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.last_name ELSE b.last_name END AS last_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.gender ELSE b.gender END AS gender,
       CASE WHEN b.user_id IS NOT NULL THEN b.level ELSE k.level END AS level
FROM known_users k FULL JOIN dim_users b ON b.user_id = k.user_id"""

RUN_ETL_SQL = f"""WITH {star.FACT_STRICT_CTE},{star.DIM_TIME_CTE},
vp3 AS (SELECT *, TRY_CAST(trim(userId) AS INTEGER) AS user_id FROM listen_log
        WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) <> 0)
SELECT 'songs' AS table_name, (SELECT count(*) FROM dim_songs) AS n_rows
UNION ALL SELECT 'artists', (SELECT count(*) FROM dim_artists)
UNION ALL SELECT 'time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM vp3)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact_songplays)"""

LOAD_SONG_FEED_SQL = f"""WITH {star.DIM_SONGS_CTE},{star.DIM_ARTISTS_CTE}
SELECT 'songs' AS table_name, count(*) AS n_inserted, count(*) AS n_rows FROM dim_songs
UNION ALL SELECT 'artists', count(*), count(*) FROM dim_artists"""

LOAD_LOG_FEED_SQL = f"""WITH {star.FACT_STRICT_CTE},{star.DIM_TIME_CTE},
{star.VALID_PLAYS_CTE},{star._dim_users_cte('first')}
SELECT 'time' AS table_name, count(*) AS n_inserted, count(*) AS n_rows FROM dim_time
UNION ALL SELECT 'users', count(*), count(*) FROM dim_users
UNION ALL SELECT 'songplays', count(*), count(*) FROM fact_songplays"""

_SONG_LINES_SQL = f"""
batch AS ({json_lines.SCAN_SONG_FEED_SQL})"""

MERGE_CATALOG_BATCH_SQL = f"""WITH {star.DIM_SONGS_CTE},{_SONG_LINES_SQL},
f1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id
                      ORDER BY source_file, line_no) AS rn FROM batch WHERE song_id IS NOT NULL)
       WHERE rn = 1),
c AS (SELECT source_file, line_no, {clean_sql('song_id')} AS song_id, {clean_sql('title')} AS title,
             {clean_sql('artist_id')} AS artist_id, year,
             {nan_to_null_sql('duration')} AS duration FROM f1),
f2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id
                      ORDER BY source_file, line_no) AS rn FROM c WHERE song_id IS NOT NULL)
       WHERE rn = 1)
SELECT song_id, title, artist_id, year, duration FROM f2
WHERE song_id NOT IN (SELECT song_id FROM dim_songs)"""

LOAD_JSON_TABLE_SQL = f"""WITH {_SONG_LINES_SQL},
f1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id
                      ORDER BY source_file, line_no) AS rn FROM batch WHERE song_id IS NOT NULL)
       WHERE rn = 1)
SELECT {clean_sql('song_id')} AS song_id, {clean_sql('title')} AS title,
       {clean_sql('artist_id')} AS artist_id, year,
       {nan_to_null_sql('duration')} AS duration FROM f1"""

APPEND_CHECKED_SQL = f"""WITH {star.DIM_SONGS_CTE},{_SONG_LINES_SQL},
b AS (SELECT {sanitize_sql('song_id')} AS song_id FROM batch),
k AS (SELECT count(*) AS n_batch,
             count(*) FILTER (WHERE song_id IS NULL) AS n_null_keys,
             count(song_id) - count(DISTINCT song_id) AS n_repeated_keys,
             count(*) FILTER (WHERE song_id IN (SELECT song_id FROM dim_songs)) AS n_stored_keys
      FROM b)
SELECT n_batch, n_null_keys, n_repeated_keys, n_stored_keys,
       CASE WHEN n_null_keys = 0 AND n_repeated_keys = 0 AND n_stored_keys = 0
            THEN n_batch ELSE 0 END AS n_appended FROM k"""

# The five tables as they must be created: table, position, column, type and key flag.
CREATE_STAR_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('songplays', 1, 'start_time', 'timestamp_ntz', true),
  ('songplays', 2, 'user_id', 'int', true),
  ('songplays', 3, 'level', 'string', false),
  ('songplays', 4, 'song_id', 'string', false),
  ('songplays', 5, 'artist_id', 'string', false),
  ('songplays', 6, 'session_id', 'int', false),
  ('songplays', 7, 'location', 'string', false),
  ('songplays', 8, 'user_agent', 'string', false),
  ('users', 1, 'user_id', 'int', true),
  ('users', 2, 'first_name', 'string', false),
  ('users', 3, 'last_name', 'string', false),
  ('users', 4, 'gender', 'string', false),
  ('users', 5, 'level', 'string', false),
  ('songs', 1, 'song_id', 'string', true),
  ('songs', 2, 'title', 'string', false),
  ('songs', 3, 'artist_id', 'string', false),
  ('songs', 4, 'year', 'int', false),
  ('songs', 5, 'duration', 'double', false),
  ('artists', 1, 'artist_id', 'string', true),
  ('artists', 2, 'name', 'string', false),
  ('artists', 3, 'location', 'string', false),
  ('artists', 4, 'latitude', 'double', false),
  ('artists', 5, 'longitude', 'double', false),
  ('time', 1, 'start_time', 'timestamp_ntz', true),
  ('time', 2, 'hour', 'int', false),
  ('time', 3, 'day', 'int', false),
  ('time', 4, 'week', 'int', false),
  ('time', 5, 'month', 'int', false),
  ('time', 6, 'year', 'int', false),
  ('time', 7, 'weekday', 'int', false)
) AS t(table_name, position, column_name, data_type, is_key)"""
