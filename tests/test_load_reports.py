"""Reports on a load, on small feeds with answers worked out by hand."""

from __future__ import annotations

import json

from starload.plans import load_reports, loads, star
from starload.sources.warehouse import TableStore
from tests.feeds import listen_log, song_feed

TIME = 1704067200000       # 2024-01-01 00:00 UTC


def test_every_log_row_has_one_fate(spark):
    log = listen_log(spark, {"line_no": 1}, {"line_no": 1}, {"line_no": 2},
                     {"line_no": 3, "page": "nextsong"}, {"line_no": 4, "page": None, "ts": None},
                     {"line_no": 5, "ts": None}, {"line_no": 6, "userId": "guest"},
                     {"line_no": 7, "userId": "0"}, {"source_file": "log_data/b.json", "ts": TIME + 1})
    got = {tuple(r) for r in load_reports.account_for_log_rows(log).collect()}
    first = "log_data/2024/01/2024-01-01-events-a.json"
    assert got == {(first, 9 - 1, 1, 2, 1, 1, 1, 2), ("log_data/b.json", 1, 0, 0, 0, 0, 0, 1)}


def test_listeners_count_where_they_last_played(spark):
    log = listen_log(spark, {"line_no": 1, "location": "Town, ST"},
                     {"line_no": 2, "ts": TIME + 5, "location": "Port, OR-WA", "level": "paid"},
                     {"line_no": 3, "userId": "8", "location": "Port, OR-WA", "level": None},
                     {"line_no": 4, "userId": "9", "location": None}, {"line_no": 5, "userId": "0"})
    got = {tuple(r) for r in load_reports.paid_share_by_state(star.first_plays(log)).collect()}
    assert got == {(2024, 1, "OR-WA", 2, 1, 0.5), (2024, 1, None, 1, 0, 0.0)}


def test_likely_songs_of_unmatched_plays(spark):
    feed = song_feed(spark, {"song_id": "SO2", "title": "The Tune", "duration": 200.0},
                     {"line_no": 2, "song_id": "SO1", "title": "tune", "duration": 200.0},
                     {"line_no": 3, "song_id": "SO0", "title": "Tune", "duration": 200.5})
    lookup = star.catalog_lookup(star.dim_songs(feed), star.dim_artists(feed))
    log = listen_log(spark, {"line_no": 1, "song": " TUNE ", "artist": "The Band", "length": 200.005},
                     {"line_no": 1, "song": " TUNE ", "artist": "The Band", "length": 200.005},
                     {"line_no": 2, "song": "tune", "length": 200.0}, {"line_no": 3, "length": 201.0},
                     {"line_no": 4, "song": None})
    got = [tuple(r) for r in load_reports.suggest_catalog_matches(log, lookup).collect()]
    assert got == [(" TUNE ", "The Band", 200.005, 1, "SO1", "AR1")]


def test_previews_show_stored_rows_with_their_nulls(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    loads.run_etl(store, song_feed(spark, {}), listen_log(spark, *({"line_no": k, "ts": TIME + k, "song": "Other"}
                                                              for k in range(1, 8))))
    shown = {r.table_name: r for r in load_reports.preview_tables(store).collect()}
    assert {name: r.n_shown for name, r in shown.items()} == {
        "songplays": 5, "users": 1, "songs": 1, "artists": 1, "time": 5}
    assert json.loads(shown["songplays"].preview[0])["song_id"] is None
    assert len(set(shown["songplays"].preview)) == 5
