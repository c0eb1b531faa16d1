"""Grouped incremental loading equals loading one delivery at a time.

The reference here is a plain-Python model of the per-delivery rules, run on a few made-up
deliveries that exercise the hard cases: a song delivered after its plays, a redelivered
file, a title too long in its first delivery, keys repeated across files, and an artist
name too long at first.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from pyspark.sql import functions as F

from starload.plans.incremental import _new_plays, incremental_store, load_deliveries, table_key_counts
from starload.session import open_writers
from tests.feeds import LOG_DEFAULTS, SONG_DEFAULTS, arrivals, listen_log, song_feed

SAFE = "a|abbr|acronym|b|blockquote|code|em|i|li|ol|strong|ul"


def py_clean(s):
    if s is None:
        return None
    s = re.sub(r"<!--.*?-->", "", s, flags=re.S)
    s = re.sub(r"&(?![A-Za-z0-9]+;|#[0-9]+;|#x[0-9A-Fa-f]+;)", "&amp;", s)
    s = s.replace("<", "&lt;").replace(">", "&gt;")
    s = re.sub(rf"&lt;(/?)({SAFE})&gt;", r"<\1\2>", s)
    return s or None


def one_at_a_time(deliveries, songs_rows, log_rows):
    songs, artists, time_, users, plays = {}, {}, set(), {}, {}
    for d in sorted(deliveries, key=lambda r: (r["arrived_at"], r["arrival_id"])):
        f = d["source_file"]
        srows = sorted([r for r in songs_rows if r["source_file"] == f], key=lambda r: r["line_no"])
        first_s, first_a = {}, {}
        for r in srows:
            sid, aid = py_clean(r["song_id"]), py_clean(r["artist_id"])
            if sid and sid not in first_s:
                first_s[sid] = (py_clean(r["title"]), py_clean(r["artist_id"]), r["year"],
                                r["duration"])
            if aid and aid not in first_a:
                first_a[aid] = (py_clean(r["artist_name"]), py_clean(r["artist_location"]))
        for sid, v in first_s.items():
            if len(sid) <= 64 and (v[0] is None or len(v[0]) <= 256) \
                    and (v[1] is None or len(v[1]) <= 64) and sid not in songs:
                songs[sid] = v
        for aid, v in first_a.items():
            if len(aid) <= 64 and all(x is None or len(x) <= 256 for x in v) \
                    and aid not in artists:
                artists[aid] = v
        lrows = sorted([r for r in log_rows if r["source_file"] == f and r["page"] == "NextSong"],
                       key=lambda r: r["line_no"])
        seen_keys, seen_users = set(), set()
        for r in lrows:
            st = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["ts"])
            time_.add(st)
            uid = int(r["userId"].strip())
            if uid != 0 and uid not in seen_users:
                seen_users.add(uid)
                users.setdefault(uid, (r["firstName"], r["lastName"], r["gender"], r["level"]))
            key = (st, uid)
            if key in seen_keys:
                continue
            seen_keys.add(key)
            if key in plays:
                continue
            cands = [sid for sid, (title, aid, _, dur) in songs.items()
                     if aid in artists and title == py_clean(r["song"]) and dur == r["length"]
                     and artists[aid][0] == py_clean(r["artist"])]
            sid = min(cands) if cands else None
            plays[key] = (sid, songs[sid][1] if sid else None)
    return songs, artists, time_, users, plays


T0 = dt.datetime(2024, 1, 1)


def _case(spark):
    d = [
        {"arrival_id": 1, "source_file": "log_data/a.json", "arrived_at": T0},
        {"arrival_id": 2, "source_file": "song_data/s1.json", "arrived_at": T0 + dt.timedelta(1)},
        {"arrival_id": 3, "source_file": "log_data/b.json", "arrived_at": T0 + dt.timedelta(2)},
        {"arrival_id": 4, "source_file": "song_data/s2.json", "arrived_at": T0 + dt.timedelta(3)},
        {"arrival_id": 5, "source_file": "log_data/a.json", "arrived_at": T0 + dt.timedelta(4)},
        {"arrival_id": 6, "source_file": "log_data/0.json", "arrived_at": T0 + dt.timedelta(5)},
        {"arrival_id": 7, "source_file": "song_data/s3.json", "arrived_at": T0 + dt.timedelta(6)},
        {"arrival_id": 8, "source_file": "log_data/c.json", "arrived_at": T0 + dt.timedelta(7)},
    ]
    s = [
        {"source_file": "song_data/s1.json", "line_no": 1, "song_id": "SO5", "title": "x" * 300},
        {"source_file": "song_data/s1.json", "line_no": 2, "song_id": "SO7", "title": "Tune",
         "artist_id": "AR2", "artist_name": "n" * 300},
        {"source_file": "song_data/s2.json", "line_no": 1, "song_id": "SO5", "title": "Tune"},
        {"source_file": "song_data/s2.json", "line_no": 2, "song_id": "SO7", "title": "Other"},
        {"source_file": "song_data/s3.json", "line_no": 1, "song_id": "SO1", "title": "Tune"},
        {"source_file": "song_data/s3.json", "line_no": 2, "song_id": "SO8", "title": "Tune",
         "artist_id": "AR2", "artist_name": "Band"},
    ]
    base = 1704067200000
    log = [
        {"source_file": "log_data/a.json", "line_no": 1, "ts": base, "userId": "7"},
        {"source_file": "log_data/a.json", "line_no": 2, "ts": base, "userId": "7",
         "level": "paid"},
        {"source_file": "log_data/b.json", "line_no": 1, "ts": base + 1, "userId": "7"},
        {"source_file": "log_data/b.json", "line_no": 2, "ts": base + 2, "userId": "0"},
        {"source_file": "log_data/0.json", "line_no": 1, "ts": base + 1, "userId": "7",
         "level": "paid"},
        {"source_file": "log_data/0.json", "line_no": 2, "ts": base + 3, "userId": "8"},
        {"source_file": "log_data/c.json", "line_no": 1, "ts": base + 4, "userId": "8"},
        {"source_file": "log_data/c.json", "line_no": 2, "ts": base + 5, "userId": "9",
         "page": "Home"},
    ]
    full_s = [{**SONG_DEFAULTS, **r} for r in s]
    full_l = [{**LOG_DEFAULTS, **r} for r in log]
    arr = arrivals(spark, *[(r["arrival_id"], r["source_file"], "x", r["arrived_at"], 1, 1)
                            for r in d])
    return d, full_s, full_l, arr, song_feed(spark, *s), listen_log(spark, *log)


@pytest.mark.parametrize("n_batches", [1, 3, 8])
def test_grouped_load_equals_one_at_a_time(spark, scratch_dir, n_batches):
    d, s_rows, l_rows, arr, sf, log = _case(spark)
    songs, artists, time_, users, plays = one_at_a_time(d, s_rows, l_rows)
    store = incremental_store(spark, f"{scratch_dir}/store")
    load_deliveries(store, arr, sf, log, n_batches=n_batches)
    got_plays = {(r.start_time, r.user_id): (r.song_id, r.artist_id)
                 for r in store.read("songplays").collect()}
    assert got_plays == plays
    assert {r.song_id: r.title for r in store.read("songs").collect()} == \
        {k: v[0] for k, v in songs.items()}
    assert set(r.artist_id for r in store.read("artists").collect()) == set(artists)
    assert set(r.start_time for r in store.read("time").collect()) == time_
    assert {r.user_id: r.level for r in store.read("users").collect()} == \
        {k: v[3] for k, v in users.items()}


def test_restart_resumes_without_loss_or_repeat(spark, scratch_dir):
    d, s_rows, l_rows, arr, sf, log = _case(spark)
    root = f"{scratch_dir}/store"
    first = incremental_store(spark, root)
    assert load_deliveries(first, arr, sf, log, n_batches=8, max_batches=3) == 3
    # A half-written group: data files with no commit record must stay invisible.
    spark.range(5).selectExpr("cast(null as timestamp_ntz) start_time", "cast(id as int) user_id") \
        .write.parquet(f"{root}/songplays/c=unfinished")
    resumed = incremental_store(spark, root)
    load_deliveries(resumed, arr, sf, log, n_batches=8)
    counts = {r.table_name: (r.n_rows, r.n_distinct_keys)
              for r in table_key_counts(resumed).collect()}
    _, _, time_, users, plays = one_at_a_time(d, s_rows, l_rows)
    assert counts["songplays"] == (len(plays), len(plays))
    assert counts["time"] == (len(time_), len(time_))
    assert counts["users"] == (len(users), len(users))
    assert resumed.read("deliveries").count() == len(d)
    assert os.listdir(f"{root}/_staging") == []


def test_bounded_run_stages_only_the_plays_it_loads(spark, scratch_dir):
    store, staged = incremental_store(spark, scratch_dir), {}
    drop = store.drop_staging_dir

    def look_and_drop(path):
        rows = spark.read.parquet(f"{path}/log")
        staged.update(columns=rows.columns, files=[r.source_file for r in rows.collect()])
        drop(path)

    store.drop_staging_dir = look_and_drop
    files = [f"log_data/{n}.json" for n in range(4)]
    listing = arrivals(spark, *[{"arrival_id": n, "source_file": f, "feed": "log", "n_lines": 1, "size_bytes": 1,
                                 "arrived_at": dt.datetime(2024, 1, 1 + n)} for n, f in enumerate(files)])
    log = listen_log(spark, *[{"source_file": f, "ts": 1704067200000 + n} for n, f in enumerate(files)])
    assert load_deliveries(store, listing, song_feed(spark, {}), log, n_batches=2, max_batches=1) == 1
    assert staged["files"] == files[:1] and "auth" not in staged["columns"]


def test_plays_whose_key_comes_once_are_not_shuffled(spark):
    at = [dt.datetime(2024, 1, 1, 0, n) for n in range(6)]
    rows = [(at[0], 1, 1, "a"), (at[1], 1, 2, "b"), (at[2], 1, 3, "c"),     # made up for the test
            (at[3], 1, 4, "d"), (at[1], 1, 1, "first"), (at[4], 1, 5, "e"), (at[5], 1, 6, "copy"), (at[5], 1, 6, "copy")]
    schema = "start_time timestamp_ntz, user_id int, line_no int, location string"
    plays = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), schema)
    stored = spark.createDataFrame([(at[0], 1), (at[0], 2)], "start_time timestamp_ntz, user_id int")
    found = _new_plays(plays, stored, ("line_no",)).select("location", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.location for r in found) == ["c", "copy", "d", "e", "first"]
    assert {r.location: r.part for r in found if r.location in "cde"} == {"c": 1, "d": 1, "e": 2}


def test_partition_folders_are_written_without_a_sort_only_where_asked(spark, scratch_dir):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with open_writers(spark, 4):
        assert spark.conf.get(name) == "4"
        spark.range(100).selectExpr("id", "id % 7 AS grp").write.partitionBy("grp").parquet(f"{scratch_dir}/out")
    assert spark.conf.get(name) == before
    assert spark.read.parquet(f"{scratch_dir}/out").where("grp = id % 7").count() == 100
