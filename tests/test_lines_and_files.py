"""Strict parsing of raw lines, delimited round trips and feed-file listing."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from starload.plans.loads import delimited_round_trip
from starload.plans.reports import list_feed_files
from starload.schemas import FEED_LINES
from starload.sources import json_lines
from starload.sources.files import read_feed_lines
from tests.feeds import arrivals

# Raw lines below, including the broken ones, are made up for the test.
SONG_LINES = [
    ('{"song_id": "SO1", "title": "Caf\\u00e9", "year": 1999, "duration": 200.5}', True),
    ('{"song_id": "SO2", "title": "Plain", "year": "1999"}', False),
    ('{"song_id": "SO3", "duration": "12.5"}', False),
    ('{"song_id": "SO4", "year": 1999.0}', False),
    ('{"song_id": "SO5", "extra": [1, 2], "artist_latitude": null}', True),
    ('{"song_id": "SO6", "title": 5}', False),
    ('{"song_id": "SO7", "title": "Cut', False),
    ('<html><body>502 Bad Gateway</body></html>', False),
    ('[{"song_id": "SO8"}]', False),
    ('{"song_id": "SO9"} {"song_id": "SO10"}', False),
    ('{"song_id": "SO11", "num_songs": 3000000000}', False),
    ('{"song_id": "SO12", "duration": 7}', True),
]
LOG_LINES = [
    ('{"userId": 42, "ts": 1704067200000, "page": "NextSong"}', True),
    ('{"userId": "42", "ts": "1704067200000"}', False),
    ('{"userId": "", "level": "free", "ts": 9999999999999}', True),
    ('{"sessionId": 1.5}', False),
    ('{"length": 1e2, "registration": 1662997249472.0}', True),
]


def _lines(spark):
    rows = [("song_data/s.json", i + 1, "song", line) for i, (line, _) in enumerate(SONG_LINES)]
    rows += [("log_data/l.json", i + 1, "log", line) for i, (line, _) in enumerate(LOG_LINES)]
    rows += [("log_data/l.json", 99, "log", "   "), ("log_data/l.json", 100, "log", ""),
             ("x/other.json", 1, "other", "{}")]
    return spark.createDataFrame(rows, FEED_LINES)


def test_song_line_validity(spark):
    got = {r.line_no: r.valid for r in json_lines.parse_lines(_lines(spark), "song").collect()}
    assert got == {i + 1: ok for i, (_, ok) in enumerate(SONG_LINES)}


def test_log_line_validity_and_values(spark):
    parsed = json_lines.parse_lines(_lines(spark), "log").collect()
    assert {r.line_no: r.valid for r in parsed} == {i + 1: ok for i, (_, ok) in enumerate(LOG_LINES)}
    first = [r for r in parsed if r.line_no == 1][0]
    assert first.userId == "42" and first.ts == 1704067200000
    fifth = [r for r in parsed if r.line_no == 5][0]
    assert fifth.length == 100.0 and fifth.registration == 1662997249472.0


def test_decoded_text(spark):
    row = json_lines.scan_feed(_lines(spark), "song").where("line_no = 1").first()
    assert row.title == "Café" and row.year == 1999 and row.duration == 200.5


def test_every_non_blank_line_is_parsed_or_quarantined(spark):
    lines = _lines(spark)
    bad = {(r.source_file, r.line_no) for r in json_lines.bad_lines(lines).collect()}
    good = {(r.source_file, r.line_no) for f in ("log", "song")
            for r in json_lines.scan_feed(lines, f).collect()}
    non_blank = {(r.source_file, r.line_no) for r in lines.where(F.trim("line") != "").collect()}
    assert not bad & good and bad | good == non_blank
    assert ("x/other.json", 1) in bad


def test_delimited_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Awkward values are made up for the test.
    values = [("a|b", ' spaced ', 'say "hi"', "two\nlines", "back\\slash", None, "", "ünï")]
    schema = "a string, b string, c string, d string, e string, f string, g string, h string"
    back = delimited_round_trip(spark, spark.createDataFrame(values, schema),
                                f"{scratch_dir}/out").collect()
    assert back == [tuple(v if v != "" else None for v in values[0])]
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in glob.glob(f"{scratch_dir}/out/part-*"))
    assert text == 'a|b|c|d|e|f|g|h\n"a|b"|" spaced "|"say ""hi"""|"two\nlines"|back\\slash|||ünï\n'


def test_feed_file_listing(spark):
    t = dt.datetime(2024, 1, 1)
    arr = arrivals(spark, (1, "song_data/A/x.json", "song", t, 1, 10),
                   (2, "song_data/A/x.json", "song", t - dt.timedelta(1), 2, 10),
                   (3, "song_data/_tmp/y.json", "song", t, 1, 1),
                   (4, "song_data/A/.hidden.json", "song", t, 1, 1),
                   (5, "song_data/A/z.txt", "song", t, 1, 1),
                   (6, "log_data/2024/01/2024-01-01-events.JSON", "log", t, 1, 1))
    rows = list_feed_files(arr).collect()
    assert [(r.source_file, r.n_lines, r.n_deliveries) for r in rows] == [
        ("song_data/A/x.json", 2, 2)]


def test_text_after_the_object_makes_a_line_invalid(spark):
    # Broken lines made up for the test.
    lines = ['{"song_id":"a"}', '{"song_id":"a"}]', '{"song_id":"a"}] more', '{"song_id":"a"}}',
             '{"song_id":"a"},{"song_id":"b"}', ' {"song_id":"a"} ', '{"song_id":"a"},"w":1']
    rows = spark.createDataFrame([("f.json", k, "song", line) for k, line in enumerate(lines)],
                                 "source_file string, line_no int, feed string, line string")
    assert [r.line_no for r in json_lines.scan_feed(rows, "song").orderBy("line_no").collect()] == [0, 5]


def test_long_user_ids_keep_their_digits(spark):
    rows = spark.createDataFrame([("f.json", 1, "log", '{"userId":12345678901234567890123}'),
                                  ("f.json", 2, "log", '{"userId":7.5}')],
                                 "source_file string, line_no int, feed string, line string")
    assert [r.userId for r in json_lines.scan_feed(rows, "log").collect()] == ["12345678901234567890123"]


def test_file_names_with_spaces_and_plus_signs(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x+y z.json").write_text('{"song_id":"a"}\n')
    assert [r.source_file for r in read_feed_lines(spark, str(tmp_path), "song").collect()] == ["a b/x+y z.json"]
