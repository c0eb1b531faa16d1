"""What listeners did over time: profile versions, concurrent plays, years in review, songs of one session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean, clean_sql
from ..functions.timeparts import epoch_ms_to_timestamp
from ..operators.dedup import dedup_first
from ..operators.ordered import previous_value
from ..session import materialize
from . import star
from .feeds import Feeds

PROFILE = {"first_name": "firstName", "last_name": "lastName", "gender": "gender", "level": "level"}
HOUR_MS = 3_600_000
LONGEST_SECONDS = 10 ** 11       # over three thousand years; keeps endless lengths in range
BLOCK = 256                      # songs of a session that one task pairs with as many others


def kept_plays(log: DataFrame, *columns: str) -> DataFrame:
    """The plays that the songplays fact keeps, with ts, user_id, start_time and log ``columns``."""
    key = ["start_time", "user_id"]
    plays = star.keyed_plays(log).select(*star.FILE_ORDER, "ts", *key, *columns)
    return dedup_first(plays, key, star.FILE_ORDER).select("ts", *key, *columns)


def dim_users_history(log: DataFrame) -> DataFrame:
    """Users with history: one row per version of a profile and the time it held.

    A version starts at a listener's first play and wherever the profile differs from the play
    before; it ends where the next one starts, and the last one is open. Ordering runs per
    listener and hour, so one busy listener does not land in one task.
    """
    plays = (kept_plays(log, *PROFILE.values()).where("user_id <> 0")
             .select("user_id", "ts", F.struct(*(clean(c).alias(n) for n, c in PROFILE.items())).alias("profile")))
    hour = F.floor(F.col("ts") / HOUR_MS)
    versions = (previous_value(plays, ["user_id"], hour, ["ts"], "profile", "before")
                .where(~F.col("profile").eqNullSafe(F.col("before"))).drop("before").withColumn("back", -F.col("ts")))
    # Counted backwards, the version before is the next one.
    dated = previous_value(versions, ["user_id"], -hour, ["back"], "ts", "next")
    return dated.select("user_id", "profile.*", epoch_ms_to_timestamp("ts").alias("valid_from"),
                        epoch_ms_to_timestamp("next").alias("valid_to"))


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Per day with plays, the most songs playing at a start of one, and when that was first so.

    A play runs for its whole seconds from its start, also past midnight. Starts and ends are
    summed up per moment and then within each hour; only one total per hour is carried on.
    """
    seconds = F.floor(F.least(F.coalesce(F.nanvl("length", F.lit(0.0)), F.lit(0.0)), F.lit(float(LONGEST_SECONDS)))).cast("long")
    plays = kept_plays(log, "length").select("ts", seconds.alias("seconds")).where("seconds >= 1")
    changes = plays.select(F.explode(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("starts")),
        F.struct((F.col("ts") + F.col("seconds") * 1000).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("starts")))
    ).alias("c")).select("c.*")
    moments = materialize(changes.groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
                          .withColumn("hour", F.floor(F.col("at") / HOUR_MS)))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("hour").agg(F.sum("change").alias("change"))
               .select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    running = F.col("carried") + F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    best = F.max(F.struct("playing", (-F.col("at")).alias("back")))
    return (moments.join(carried, "hour").withColumn("playing", running).where("starts")
            .groupBy(F.to_date(epoch_ms_to_timestamp("at")).alias("day")).agg(best.alias("best"))
            .select("day", F.col("best.playing").alias("peak_plays"), epoch_ms_to_timestamp(-F.col("best.back")).alias("peak_at")))


def listener_year_in_review(log: DataFrame) -> DataFrame:
    """Per listener and year: plays, hours, artists, top artist and song, and the rank among the top artist's listeners.

    Ties go to the smaller text. Ranks come from how many listeners have each number of plays of
    an artist, so an artist whom everyone hears is not sorted in one task.
    """
    listener = ["user_id", "year"]
    hours = F.coalesce(F.nanvl("length", F.lit(0.0)), F.lit(0.0)) / 3600
    plays = (kept_plays(log, "song", "artist", "length").where("user_id <> 0")
             .select("user_id", F.year("start_time").alias("year"), clean("song").alias("song"),
                     clean("artist").alias("artist"), hours.alias("hours")))
    songs = materialize(plays.groupBy(*listener, "artist", "song").agg(F.count("*").alias("n"), F.sum("hours").alias("hours")))
    artists = materialize(songs.where("artist IS NOT NULL").groupBy(*listener, "artist").agg(F.sum("n").alias("n")))

    def most(*order: Column | str) -> Column:
        return F.min(F.struct((-F.col("n")).alias("less"), *order))

    more = Window.partitionBy("year", "artist").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (artists.groupBy("year", "artist", "n").agg(F.count("*").alias("listeners"))
             .select("year", "artist", "n", (F.coalesce(F.sum("listeners").over(more), F.lit(0)) + 1).alias("top_artist_rank")))
    top = (artists.groupBy(*listener).agg(F.count("*").alias("n_artists"), most("artist").alias("top"))
           .select(*listener, "n_artists", F.col("top.artist").alias("artist"), (-F.col("top.less")).alias("n"))
           .join(ranks, ["year", "artist", "n"]))
    named = F.when(F.col("song").isNotNull(), F.struct((-F.col("n")).alias("less"), "song", F.col("artist").isNull().alias("unnamed"), "artist"))
    totals = songs.groupBy(*listener).agg(F.sum("n").alias("n_plays"), F.sum("hours").alias("hours"), F.min(named).alias("song"))
    return totals.join(top, listener, "left").select(
        *listener, "n_plays", "hours", F.coalesce("n_artists", F.lit(0)).alias("n_artists"), F.col("artist").alias("top_artist"),
        F.col("n").alias("top_artist_plays"), "top_artist_rank", F.col("song.song").alias("top_song"), F.col("song.artist").alias("top_song_artist"))


def songs_played_together(fact: DataFrame, k: int = 10) -> DataFrame:
    """For every song the ``k`` songs that share most sessions with it; ties go to the smaller id.

    The songs of a long session are paired block by block, so it is spread over many tasks; those
    of any other session are paired where they lie. Each pair is made and counted once and then listed under both of its songs.
    """
    heard = materialize(fact.where("song_id IS NOT NULL AND session_id IS NOT NULL").select("session_id", "song_id").distinct())
    sizes = heard.groupBy("session_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("song_id"), F.coalesce("blocks", F.lit(1)))
    lists = materialize(heard.join(sizes, "session_id", "left")
                        .groupBy("session_id", block.alias("block"), F.col("blocks").isNotNull().alias("long"))
                        .agg(F.collect_list("song_id").alias("songs")))
    short = lists.where("NOT long").select("block", F.col("block").alias("other_block"), "songs", F.col("songs").alias("others"))
    blocks = lists.where("long").drop("long")
    others = blocks.select("session_id", F.col("block").alias("other_block"), F.col("songs").alias("others"))
    met = blocks.join(others, "session_id").where("block <= other_block").repartition("session_id", "block", "other_block")
    pairs = (met.select(*short.columns).union(short).select("block", "other_block", F.explode("songs").alias("a"), "others")
             .select("block", "other_block", "a", F.explode("others").alias("b"))
             .where("a < b OR (block < other_block AND a <> b)")
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n_sessions")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("song_id"), F.col("b").alias("other_song_id")),
                                          F.struct(F.col("b").alias("song_id"), F.col("a").alias("other_song_id")))).alias("p"),
                        "n_sessions").select("p.*", "n_sessions")
    rank = F.row_number().over(Window.partitionBy("song_id").orderBy(F.desc("n_sessions"), "other_song_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("song_id", "rank", "other_song_id", "n_sessions")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEPT_PLAYS_CTE = f"""
kept AS (
  SELECT *, TRY_CAST(trim(userId) AS INTEGER) AS user_id, epoch_ms(ts) AS start_time,
         {clean_sql('song')} AS song_c, {clean_sql('artist')} AS artist_c
  FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY epoch_ms(ts), TRY_CAST(trim(userId) AS INTEGER)
                             ORDER BY source_file, line_no) = 1)"""

DIM_USERS_HISTORY_SQL = f"""WITH {_KEPT_PLAYS_CTE},
profiles AS (
  SELECT user_id, start_time, {', '.join(f'{clean_sql(c)} AS {n}' for n, c in PROFILE.items())}
  FROM kept WHERE user_id <> 0),
starts AS (
  SELECT * FROM profiles
  WINDOW w AS (PARTITION BY user_id ORDER BY start_time)
  QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in PROFILE)})
SELECT user_id, {', '.join(PROFILE)}, start_time AS valid_from,
       lead(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS valid_to
FROM starts"""

PEAK_CONCURRENT_PLAYS_SQL = f"""WITH {_KEPT_PLAYS_CTE},
timed AS (
  SELECT ts, ts + 1000 * CAST(floor(length) AS BIGINT) AS ends FROM kept
  WHERE length IS NOT NULL AND CAST(length AS VARCHAR) <> 'nan' AND length >= 1),
changes AS (
  SELECT moment, sum(change) AS change, bool_or(change = 1) AS starts
  FROM (SELECT ts AS moment, 1 AS change FROM timed UNION ALL SELECT ends, -1 FROM timed) GROUP BY moment),
running AS (SELECT moment, starts, sum(change) OVER (ORDER BY moment) AS playing FROM changes)
SELECT CAST(epoch_ms(moment) AS DATE) AS day, CAST(playing AS BIGINT) AS peak_plays, epoch_ms(moment) AS peak_at
FROM running WHERE starts
QUALIFY row_number() OVER (PARTITION BY CAST(epoch_ms(moment) AS DATE) ORDER BY playing DESC, moment) = 1"""

LISTENER_YEAR_IN_REVIEW_SQL = f"""WITH {_KEPT_PLAYS_CTE},
p AS (
  SELECT user_id, CAST(year(start_time) AS INTEGER) AS year, song_c AS song, artist_c AS artist,
         CASE WHEN length IS NULL OR CAST(length AS VARCHAR) = 'nan' THEN 0 ELSE length END AS length
  FROM kept WHERE user_id <> 0),
totals AS (
  SELECT user_id, year, count(*) AS n_plays, sum(length / 3600) AS hours, count(DISTINCT artist) AS n_artists
  FROM p GROUP BY ALL),
artists AS (
  SELECT user_id, year, artist, count(*) AS n, rank() OVER (PARTITION BY year, artist ORDER BY count(*) DESC) AS place
  FROM p WHERE artist IS NOT NULL GROUP BY user_id, year, artist),
top_artists AS (
  SELECT * FROM artists QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, artist) = 1),
top_songs AS (
  SELECT user_id, year, song, artist FROM p WHERE song IS NOT NULL GROUP BY user_id, year, song, artist
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, song, artist NULLS LAST) = 1)
SELECT t.user_id, t.year, n_plays, hours, n_artists, a.artist, a.n, a.place, s.song, s.artist
FROM totals t LEFT JOIN top_artists a USING (user_id, year) LEFT JOIN top_songs s USING (user_id, year)"""

SONGS_PLAYED_TOGETHER_SQL = f"""WITH {star.FACT_STRICT_CTE},
heard AS (SELECT DISTINCT session_id, song_id FROM fact_songplays WHERE song_id IS NOT NULL AND session_id IS NOT NULL)
SELECT a.song_id, row_number() OVER (PARTITION BY a.song_id ORDER BY count(*) DESC, b.song_id) AS rank,
       b.song_id AS other_song_id, count(*) AS n_sessions
FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.song_id <> b.song_id
GROUP BY a.song_id, b.song_id
QUALIFY rank <= 10"""


# ---------------------------------------------------------------- jobs over a data folder

def dim_users_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every listener's profile."""
    return dim_users_history(Feeds(spark, data_dir).listen_log)


def peak_concurrent_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of every day."""
    return peak_concurrent_plays(Feeds(spark, data_dir).listen_log)


def listener_year_in_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's year in review."""
    return listener_year_in_review(Feeds(spark, data_dir).listen_log)


def songs_played_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs to play next for every matched song."""
    return songs_played_together(Feeds(spark, data_dir).fact())
