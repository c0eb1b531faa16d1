"""Star-table rules on small hand-written feeds: order, keys, matching, cleaning, time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.timeparts import calendar_parts, epoch_ms_to_timestamp
from starload.plans import star
from tests.feeds import listen_log, song_feed


def _fact(spark, log, songs_feed, match="strict"):
    return star.fact_songplays(log, star.dim_songs(songs_feed), star.dim_artists(songs_feed),
                               match)


def test_strict_needs_artist_name_title_duration_does_not(spark):
    songs = song_feed(spark, {"song_id": "SO1", "artist_name": "Band"})
    log = listen_log(spark, {"artist": "Other Band"})
    strict = _fact(spark, log, songs, "strict").first()
    loose = _fact(spark, log, songs, "title_duration").first()
    assert strict.song_id is None and strict.artist_id is None
    assert loose.song_id == "SO1" and loose.artist_id == "AR1"


def test_level_policies(spark):
    log = listen_log(
        spark,
        {"source_file": "log_data/2024/01/2024-01-01-events-a.json", "line_no": 1,
         "level": "free", "ts": 1704067200000},
        {"source_file": "log_data/2024/01/2024-01-02-events-a.json", "line_no": 1,
         "level": "paid", "ts": 1704153600000},
        {"source_file": "log_data/2024/01/2024-01-02-events-a.json", "line_no": 2,
         "level": "free", "ts": 1704153700000})
    assert star.dim_users(log, "first").first().level == "free"
    assert star.dim_users(log, "last_batch").first().level == "paid"


def test_earlier_path_wins(spark):
    songs = song_feed(spark,
                      {"source_file": "song_data/B/x.json", "title": "Later"},
                      {"source_file": "song_data/A/x.json", "title": "Earlier"})
    assert star.dim_songs(songs).first().title == "Earlier"


def test_several_matches_take_smallest_song_id(spark):
    songs = song_feed(spark, {"song_id": "SO9", "source_file": "song_data/a.json"},
                      {"song_id": "SO2", "source_file": "song_data/b.json"})
    rows = _fact(spark, listen_log(spark, {}), songs).collect()
    assert len(rows) == 1 and rows[0].song_id == "SO2"


def test_ampersand_titles_are_cleaned_on_both_sides(spark):
    songs = song_feed(spark, {"title": "R&B", "artist_name": "Tom & Co"})
    assert star.dim_songs(songs).first().title == "R&amp;B"
    fact = _fact(spark, listen_log(spark, {"song": "R&B", "artist": "Tom & Co"}), songs)
    assert fact.first().song_id == "SO1"


def test_user_id_rules(spark):
    log = listen_log(spark, *[{"userId": u, "line_no": i, "ts": 1704067200000 + i}
                              for i, u in enumerate([None, "", "0", "x", "7", " 8 "])])
    users = sorted(r.user_id for r in star.dim_users(log).collect())
    fact_users = sorted(r.user_id for r in _fact(spark, log, song_feed(spark, {})).collect())
    assert users == [7, 8]
    assert fact_users == [0, 7, 8]
    assert star.dim_time(log).count() == 6


def test_empty_and_nan_become_null(spark):
    songs = song_feed(spark, {"artist_location": "", "artist_latitude": float("nan")})
    a = star.dim_artists(songs).first()
    assert a.location is None and a.latitude is None


def test_duration_must_match_exactly(spark):
    songs = song_feed(spark, {"duration": 200.12345})
    fact = _fact(spark, listen_log(spark, {"length": 200.12346}), songs)
    assert fact.first().song_id is None


def test_time_is_zone_free_and_iso_weeks(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1546214400123,), (1609718399999,)], "ts long")
        rows = df.select(epoch_ms_to_timestamp("ts").alias("t")).select(
            "t", *calendar_parts("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0].t == dt.datetime(2018, 12, 31, 0, 0, 0, 123000)
    assert (rows[0].week, rows[0].year, rows[0].weekday) == (1, 2018, 0)
    assert (rows[1].week, rows[1].year, rows[1].weekday) == (53, 2021, 6)


def test_first_play_per_key_wins_after_page_filter(spark):
    log = listen_log(spark, {"line_no": 1, "page": "Home", "level": "paid"},
                     {"line_no": 2, "level": "free", "song": "First"},
                     {"line_no": 3, "level": "paid", "song": "Second"})
    rows = _fact(spark, log, song_feed(spark, {})).collect()
    assert len(rows) == 1 and rows[0].level == "free"


def test_keys_equal_after_cleaning_keep_first(spark):
    songs = song_feed(spark, {"song_id": "a&b", "title": "First", "source_file": "s/1.json"},
                      {"song_id": "a&amp;b", "title": "Second", "source_file": "s/2.json"})
    rows = star.dim_songs(songs).collect()
    assert [(r.song_id, r.title) for r in rows] == [("a&amp;b", "First")]


def test_long_title_is_rejected(spark):
    songs = song_feed(spark, {"song_id": "SO1", "title": "t" * 257},
                      {"song_id": "SO2", "title": "t" * 256})
    kept, rejected = star.split_rejected(star.checked_songs(songs))
    assert [r.song_id for r in kept.collect()] == ["SO2"]
    assert [r.song_id for r in rejected.collect()] == ["SO1"]


def test_lookup_keeps_play_count_and_needs_no_udf(spark, sf_small):
    from starload.plans.feeds import Feeds
    f = Feeds(spark, sf_small)
    fact = f.fact("strict")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    keys = star.keyed_plays(f.listen_log).select("start_time", "user_id").distinct().count()
    assert fact.count() == keys
    assert fact.where(F.col("song_id").isNotNull()).count() > 0
