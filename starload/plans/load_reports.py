"""Reports on what a load made of its input: the fate of every log row, a look at the stored
tables, likely songs of unmatched plays, and the share of paying listeners by region."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import parse_user_id
from ..functions.text import clean_sql, sanitize
from ..operators.cleanse import preview_table
from ..operators.joins import broadcast_if_small
from ..schemas import STAR_TABLES
from ..session import new_run_dir
from ..sources.warehouse import TableStore
from . import loads, star
from .feeds import Feeds

MAX_LENGTH_GAP = 0.01      # seconds by which a likely song's duration may differ


def account_for_log_rows(log: DataFrame) -> DataFrame:
    """Per file: all rows, and how many had each fate in a load.

    A row is the first that applies of: a repeat of a line, another page than a song play,
    without time, without a readable user, beaten to its fact key by an earlier line, loaded.
    Lines and keys are counted with partial sums, so neither a hot listener nor a line that was
    delivered very often loads one task.
    """
    lines = log.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.first("page").alias("page"), F.first("ts").alias("ts"),
        F.first("userId").alias("userId"))
    is_play = F.coalesce(F.col("page") == "NextSong", F.lit(False))
    fate = (F.when(~is_play, "other").when(F.col("ts").isNull(), "no_time")
            .when(parse_user_id("userId").isNull(), "no_user").otherwise("keyed"))

    def count(name: str) -> Column:
        return F.count_if(F.col("fate") == name)

    per_file = lines.withColumn("fate", fate).groupBy("source_file").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeats"),
        count("other").alias("n_other_pages"), count("no_time").alias("n_no_time"),
        count("no_user").alias("n_no_user"), count("keyed").alias("n_keyed"))
    loaded = (star.keyed_plays(log).groupBy("start_time", "user_id")
              .agg(F.min(F.struct("source_file", "line_no")).alias("first"))
              .groupBy(F.col("first.source_file").alias("source_file"))
              .agg(F.count(F.lit(1)).alias("n")))
    n_loaded = F.coalesce(F.col("n"), F.lit(0))
    return per_file.join(loaded, "source_file", "left").select(
        "source_file", "n_rows", "n_repeats", "n_other_pages", "n_no_time", "n_no_user",
        (F.col("n_keyed") - n_loaded).alias("n_key_taken"), n_loaded.alias("n_loaded"))


def paid_share_by_state(first_plays: DataFrame) -> DataFrame:
    """Listeners per month and state, and how many were on the paid level at their last play.

    A listener counts once a month, where that month's last play was. User 0 is no listener.
    """
    last = (first_plays.where("user_id <> 0")
            .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"), "user_id")
            .agg(F.max_by(F.struct("location", "level"), "start_time").alias("last")))
    place = F.col("last.location")
    state = F.when(F.instr(place, ", ") > 0, F.substring_index(place, ", ", -1))
    return (last.groupBy("year", "month", state.alias("state"))
            .agg(F.count(F.lit(1)).alias("n_listeners"),
                 F.count_if(F.col("last.level") == "paid").alias("n_paid"))
            .withColumn("paid_share", F.col("n_paid") / F.col("n_listeners")))


def preview_tables(store: TableStore, n: int = 5) -> DataFrame:
    """For each stored star table, its first ``n`` rows by key as JSON objects."""
    def shown(name: str) -> DataFrame:
        rows = preview_table(store.read(name), STAR_TABLES[name].key, n)
        text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        return rows.select(text.alias("row")).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("int").alias("n_shown"),
            F.collect_list("row").alias("preview"))

    return reduce(DataFrame.unionByName, map(shown, STAR_TABLES))


def _alike(text: str) -> Column:
    """Text for a tolerant comparison: no outer white space, lower case, no leading 'the '."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")), r"^the ", "")


def suggest_catalog_matches(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each unmatched (song, artist, length), the catalog song it most likely meant.

    Titles and names may differ in case, outer white space and a leading 'The', lengths by
    ``MAX_LENGTH_GAP``. Plays are counted per distinct value first, so a popular song is one row
    in the joins. Lengths meet in buckets twice as wide as the gap, each catalog song standing
    in its own and both neighbouring ones.
    """
    played = (star.plays(log).where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL")
              .dropDuplicates(["source_file", "line_no"]).groupBy("song", "artist", "length")
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy(sanitize("song").alias("song"), sanitize("artist").alias("artist"), "length")
              .agg(F.sum("n").alias("n_plays")).where("song <> '' AND artist <> ''"))
    known = lookup.select(F.col("title").alias("song"), F.col("name").alias("artist"),
                          F.col("duration").alias("length"))
    unmatched = played.join(broadcast_if_small(known), ["song", "artist", "length"], "left_anti")

    def bucket(seconds: str) -> Column:
        return F.floor(F.col(seconds) / (2 * MAX_LENGTH_GAP))

    near = F.explode(F.array(*(bucket("duration") + k for k in (-1, 0, 1))))
    songs = broadcast_if_small(lookup.select(
        _alike("title").alias("title_key"), _alike("name").alias("name_key"), near.alias("bucket"),
        "duration", "song_id", "artist_id"))
    gap = F.abs(F.col("length") - F.col("duration"))
    return (unmatched.withColumns({"title_key": _alike("song"), "name_key": _alike("artist"),
                                   "bucket": bucket("length")})
            .join(songs, ["title_key", "name_key", "bucket"]).where(gap <= MAX_LENGTH_GAP)
            .groupBy("song", "artist", "length", "n_plays")
            .agg(F.min(F.struct(gap.alias("gap"), "song_id", "artist_id")).alias("best"))
            .select("song", "artist", "length", "n_plays", "best.song_id", "best.artist_id"))


# ---------------------------------------------------------------- jobs over a data folder

def account_for_log_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fates of the log's rows, per file."""
    return account_for_log_rows(Feeds(spark, data_dir).listen_log)


def paid_share_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying listeners per month and state."""
    return paid_share_by_state(star.first_plays(Feeds(spark, data_dir).listen_log))


def preview_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads both feeds into fresh star tables and shows five rows of each."""
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "preview_table"))
    loads.run_etl(store, feeds.song_feed, feeds.listen_log)
    return preview_tables(store)


def suggest_catalog_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely catalog songs of the log's unmatched plays."""
    feeds = Feeds(spark, data_dir)
    return suggest_catalog_matches(feeds.listen_log, star.catalog_lookup(feeds.songs, feeds.artists))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCOUNT_FOR_LOG_ROWS_SQL = """
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy,
         TRY_CAST(trim(userId) AS INTEGER) AS user_id FROM listen_log),
fates AS (
  SELECT *, CASE WHEN copy > 1 THEN 'repeat' WHEN page IS DISTINCT FROM 'NextSong' THEN 'other'
                 WHEN ts IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
                 ELSE 'keyed' END AS fate FROM copies),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fate, ts, user_id ORDER BY source_file, line_no) AS place
  FROM fates)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (fate = 'repeat') AS n_repeats,
       count(*) FILTER (fate = 'other') AS n_other_pages,
       count(*) FILTER (fate = 'no_time') AS n_no_time,
       count(*) FILTER (fate = 'no_user') AS n_no_user,
       count(*) FILTER (fate = 'keyed' AND place > 1) AS n_key_taken,
       count(*) FILTER (fate = 'keyed' AND place = 1) AS n_loaded
FROM ranked GROUP BY source_file"""

PAID_SHARE_BY_STATE_SQL = f"""
WITH {star.FIRST_PLAYS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year(start_time), month(start_time), user_id
                               ORDER BY start_time DESC) AS place
  FROM first_plays WHERE user_id <> 0)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       CASE WHEN contains(location, ', ') THEN split_part(location, ', ', -1) END AS state,
       count(*) AS n_listeners, count(*) FILTER (level = 'paid') AS n_paid,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM ranked WHERE place = 1 GROUP BY ALL"""

SUGGEST_CATALOG_MATCHES_SQL = f"""
WITH {star.DIM_SONGS_CTE},{star.DIM_ARTISTS_CTE},{star.CATALOG_LOOKUP_CTE},
lines AS (
  SELECT DISTINCT source_file, line_no, {clean_sql('song')} AS song, {clean_sql('artist')} AS artist,
         length FROM listen_log WHERE page = 'NextSong'),
played AS (
  SELECT song, artist, length, count(*) AS n_plays FROM lines
  WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
unmatched AS (
  SELECT * FROM played p WHERE NOT EXISTS (
    SELECT 1 FROM catalog_lookup c
    WHERE c.title = p.song AND c.name = p.artist AND c.duration = p.length)),
keyed AS (
  SELECT *, regexp_replace(lower(regexp_replace(song, '^\\s+|\\s+$', '', 'g')), '^the ', '') AS t,
         regexp_replace(lower(regexp_replace(artist, '^\\s+|\\s+$', '', 'g')), '^the ', '') AS a
  FROM unmatched),
known AS (
  SELECT *, regexp_replace(lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')), '^the ', '') AS t,
         regexp_replace(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), '^the ', '') AS a
  FROM catalog_lookup),
ranked AS (
  SELECT k.*, c.song_id, c.artist_id, row_number() OVER (PARTITION BY song, artist, length
         ORDER BY abs(length - duration), song_id) AS place
  FROM keyed k JOIN known c ON c.t = k.t AND c.a = k.a AND abs(length - duration) <= {MAX_LENGTH_GAP})
SELECT song, artist, length, n_plays, song_id, artist_id FROM ranked WHERE place = 1"""
