"""Loading folders of JSON files: exact line numbers, all five tables, options and reruns."""

from __future__ import annotations

import json

from starload.plans import star
from starload.plans.folders import load_json_folders
from starload.sources.files import read_feed_lines
from starload.sources.warehouse import TableStore
from tests.feeds import LOG_DEFAULTS, SONG_DEFAULTS


def _line(defaults, **values):
    return json.dumps({k: v for k, v in {**defaults, **values}.items() if k not in ("source_file", "line_no")})


def _write(root, files):
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {"a/long.json": [f"{k} " + "é" * (k % 50) for k in range(4000)], "a/b/short.json": ["one", "", "three", ""],
             "crlf.json": ["x\r", "y\r"], "_skipped/z.json": ["no"], "note.txt": ["no"], "empty.json": []}
    _write(tmp_path, files)
    sizes = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        got = sorted((r.source_file, r.line_no, r.line) for r in read_feed_lines(spark, str(tmp_path), "log").collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = [("a/b/short.json", k, t) for k, t in ((1, "one"), (2, ""), (3, "three"))]
    want += [("a/long.json", k + 1, t) for k, t in enumerate(files["a/long.json"])] + [("crlf.json", 1, "x"), ("crlf.json", 2, "y")]
    assert got == want


def test_folders_fill_all_tables_and_a_rerun_changes_nothing(spark, tmp_path):
    # All names and broken lines are made up for the test.
    _write(tmp_path / "songs", {"A/B/1.json": [_line(SONG_DEFAULTS)], "A/2.json": [_line(SONG_DEFAULTS, song_id="SO2", title="x" * 300), "<html>"],
                                "C/3.json": [_line(SONG_DEFAULTS, song_id="SO3", artist_id="AR3", artist_name="Other", title="Air")]})
    _write(tmp_path / "logs", {"2024/01/a.json": [_line(LOG_DEFAULTS), _line(LOG_DEFAULTS, ts=1704067200001, artist="Cover band"), '{"ts": "no"}'],
                               "2024/02/b.json": [_line(LOG_DEFAULTS, ts=1704067200002, level="paid"), _line(LOG_DEFAULTS, page="Home")]})
    store = TableStore(spark, str(tmp_path / "tables"))
    tables = ("songs", "artists", "time", "users", "songplays", "quarantine")
    seen = []
    for _ in range(2):
        counts = load_json_folders(spark, store, str(tmp_path / "songs"), str(tmp_path / "logs"))
        assert counts == {"songs": 2, "artists": 2, "time": 3, "users": 1, "songplays": 3, "quarantine": 2}
        seen.append([sorted(store.read(t).collect(), key=str) for t in tables])
    assert seen[0] == seen[1]
    assert [r.song_id for r in seen[0][4]] == ["SO1", None, "SO1"] and seen[0][3][0].level == "free"
    assert [(r.source_file, r.line_no) for r in seen[0][5]] == [("2024/01/a.json", 3), ("A/2.json", 2)]
    load_json_folders(spark, store, str(tmp_path / "songs"), str(tmp_path / "logs"), "title_duration", "last_batch")
    assert {r.song_id for r in store.read("songplays").collect()} == {"SO1"} and store.read("users").first().level == "paid"


def test_rejected_rows_are_written_apart(spark, tmp_path):
    from tests.feeds import song_feed
    feed = song_feed(spark, {}, {"song_id": "SO2", "title": "x" * 300}, {"song_id": "SO3", "artist_id": "AR3", "artist_name": "n" * 257})
    assert {r.song_id for r in star.write_checked(star.checked_songs(feed), str(tmp_path / "s")).collect()} == {"SO1", "SO3"}
    assert [r.song_id for r in spark.read.parquet(str(tmp_path / "s" / "rejected=true")).collect()] == ["SO2"]
    assert [r.artist_id for r in star.write_checked(star.checked_artists(feed), str(tmp_path / "a")).collect()] == ["AR1"]
    assert [len(r.name) for r in spark.read.parquet(str(tmp_path / "a" / "rejected=true")).collect()] == [257]
    assert star.write_checked(star.checked_songs(feed.where("false")), str(tmp_path / "none")).count() == 0
