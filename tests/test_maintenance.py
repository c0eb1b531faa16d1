"""Upkeep of stored plays: late songs, late deliveries, and files ordered by time."""

from __future__ import annotations

import datetime as dt
import os

from starload.plans import loads
from starload.plans.incremental import incremental_store, load_deliveries, load_missed_deliveries
from starload.plans.maintenance import cluster_by_time, erase_listeners, log_store, repair_unmatched_plays
from starload.sources.warehouse import TableStore
from tests.feeds import arrivals, listen_log, song_feed

T0, BASE = dt.datetime(2024, 1, 1), 1704067200000


def _deliveries(spark):
    """Plays delivered before and after their songs; all names are made up for the test."""
    songs = song_feed(spark, {"source_file": "s1", "song_id": "SO5"}, {"source_file": "s2", "song_id": "SO1"},
                      {"source_file": "s2", "line_no": 2, "song_id": "SO9", "title": "Late"})
    log = listen_log(spark, {"source_file": "a", "ts": BASE}, {"source_file": "a", "line_no": 2, "ts": BASE + 1, "song": "Late"},
                     {"source_file": "a", "line_no": 3, "ts": BASE + 2, "song": "Unknown"},
                     {"source_file": "b", "ts": BASE + 1, "song": "Tune"}, {"source_file": "b", "line_no": 2, "ts": BASE + 3})
    listing = arrivals(spark, *[(k, name, "x", T0 + dt.timedelta(days=k), 1, 1)
                                for k, name in enumerate(("a", "s1", "b", "s2", "nowhere"), start=1)])
    return songs, log, listing


def _plays(store):
    return {(r.start_time.microsecond // 1000, r.song_id) for r in store.read("songplays").collect()}


def test_late_songs_fill_their_plays_once(spark, scratch_dir):
    songs, log, listing = _deliveries(spark)
    store = incremental_store(spark, f"{scratch_dir}/tables")
    load_deliveries(store, listing, songs, log, n_batches=4)
    assert _plays(store) == {(0, None), (1, None), (2, None), (3, "SO5")}
    parts = store.live_commits("songplays")
    repaired = repair_unmatched_plays(store, log).collect()
    # The play at 1 ms was stored from file a, where it is another song than in file b.
    assert {(r.start_time.microsecond // 1000, r.song_id, r.artist_id) for r in repaired} == {(0, "SO1", "AR1"), (1, "SO9", "AR1")}
    assert _plays(store) == {(0, "SO1"), (1, "SO9"), (2, None), (3, "SO5")}
    assert len(set(parts) - set(store.live_commits("songplays"))) == 1      # only the part with these plays
    assert repair_unmatched_plays(store, log).count() == 0
    assert repair_unmatched_plays(incremental_store(spark, f"{scratch_dir}/none"), log).count() == 0


def test_deliveries_listed_late_are_loaded(spark, scratch_dir):
    songs, log, listing = _deliveries(spark)
    store = incremental_store(spark, scratch_dir)
    load_deliveries(store, listing.where("source_file NOT IN ('a', 's1')"), songs, log, n_batches=2)
    found = load_missed_deliveries(store, listing, songs, log, n_batches=2).collect()
    assert sorted((r.source_file, r.n_songs_added, r.n_plays_added) for r in found) == [("a", 0, 2), ("s1", 1, 0)]
    assert {ms for ms, _ in _plays(store)} == {0, 1, 2, 3} and store.count("songplays") == 4
    again = load_missed_deliveries(store, listing.union(arrivals(spark, (9, "a", "x", T0, 1, 1))), songs, log).collect()
    assert [(r.arrival_id, r.n_plays_added) for r in again] == [(9, 0)]
    assert load_missed_deliveries(store, listing, songs, log).count() == 0


def test_clustered_files_follow_each_other_and_are_skipped(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.range(6000).selectExpr("timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, 0, 0, cast((id * 37) % 1500 as int)) start_time",
                                        "cast(id as int) user_id", *[f"cast(null as string) {c}" for c in ("level", "song_id", "artist_id")],
                                        "cast(1 as int) session_id", "'Town' location", "'agent' user_agent")
    store.append("songplays", rows.repartition(5))
    files = cluster_by_time(store, target_rows=1000).orderBy("file_no").collect()
    assert sum(f.n_rows for f in files) == 6000 and [f.file_no for f in files] == list(range(1, len(files) + 1))
    assert all(500 <= f.n_rows <= 2000 for f in files) and len(files) >= 3
    assert all(a.last_start_time < b.first_start_time for a, b in zip(files, files[1:]))
    assert sorted(store.read("songplays").collect()) == sorted(rows.collect())
    one = store.read("songplays", (files[1].first_start_time, files[1].last_start_time))
    assert one.count() == files[1].n_rows and len(one.inputFiles()) == 1
    # The key check of a later load opens only the files of its own time range.
    log = listen_log(spark, {"ts": 1704067200000, "userId": "5"})
    assert loads.load_log(store, log)["songplays"] == 1
    assert cluster_by_time(TableStore(spark, f"{scratch_dir}/none")).count() == 0


def test_created_tables_state_their_columns_and_keys_in_files(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    listed = loads.create_star_schema(store).collect()
    folder = os.path.join(scratch_dir, "songs", f"c={store.live_commits('songs')[0]}")
    stored = spark.read.parquet(folder)
    assert stored.count() == 0
    assert [(r.column_name, r.data_type, r.is_key) for r in listed if r.table_name == "songs"] == [
        (f.name, f.dataType.simpleString(), f.metadata["key"]) for f in stored.schema.fields]
    assert [r.column_name for r in listed if r.is_key] == ["start_time", "user_id", "user_id", "song_id", "artist_id", "start_time"]


def test_erased_listeners_leave_what_a_load_without_them_gives(spark, scratch_dir):
    # Listener 7 shares one time with listener 8; ids with white space and other pages are theirs too.
    log = listen_log(spark, {"ts": BASE}, {"line_no": 2, "ts": BASE, "userId": "8"}, {"line_no": 3, "ts": BASE + 1, "userId": " 7 "},
                     {"line_no": 3, "ts": BASE + 1, "userId": " 7 "}, {"line_no": 4, "page": "Home"},
                     {"line_no": 5, "ts": BASE + 2, "userId": None}, {"line_no": 6, "ts": BASE + 3, "userId": "seven"},
                     {"line_no": 7, "ts": None, "userId": "7"}, {"line_no": 8, "ts": BASE + 4, "userId": "0"})
    songs = song_feed(spark, {})
    tables = ["listen_log", "users", "songplays", "time", "songs", "artists"]

    def load(name, rows):
        store = log_store(spark, f"{scratch_dir}/{name}")
        store.append("listen_log", rows.where("line_no < 4"))
        store.append("listen_log", rows.where("line_no >= 4"))
        loads.run_etl(store, songs, store.read("listen_log"))
        return store

    def rows(store):
        return {t: sorted(map(repr, store.read(t).collect())) for t in tables}

    store = load("all", log)
    whole = rows(store)
    assert {r.table_name: r.n_erased for r in erase_listeners(store, [99]).collect()} == dict.fromkeys(tables[:4], 0)
    assert erase_listeners(store, []).where("n_erased > 0").count() == 0 and rows(store) == whole
    found = {r.table_name: (r.n_erased, r.n_left) for r in erase_listeners(store, [7]).collect()}
    assert found == {"listen_log": (5, 4), "users": (1, 1), "songplays": (2, 2), "time": (1, 4)}
    assert rows(store) == rows(load("others", log.where("userId IS NULL OR trim(userId) <> '7'")))
    assert erase_listeners(log_store(spark, f"{scratch_dir}/all"), [7]).where("n_erased > 0").count() == 0
