"""Builders of small hand-written feeds for tests.

All names, titles, ids and user agents here are made up for the tests.
"""

from __future__ import annotations

from starload.schemas import FILE_ARRIVALS, LISTEN_LOG, SONG_FEED

SONG_DEFAULTS = {
    "source_file": "song_data/A/A/A/TRAAA.json", "line_no": 1, "num_songs": 1,
    "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
    "artist_location": "Town, ST", "artist_name": "Band", "song_id": "SO1",
    "title": "Tune", "duration": 200.12345, "year": 2000,
}

LOG_DEFAULTS = {
    "source_file": "log_data/2024/01/2024-01-01-events-a.json", "line_no": 1,
    "artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F",
    "itemInSession": 0, "lastName": "Lee", "length": 200.12345, "level": "free",
    "location": "Town, ST", "method": "PUT", "page": "NextSong", "registration": 1.0e12,
    "sessionId": 1, "song": "Tune", "status": 200, "ts": 1704067200000,
    "userAgent": '"Agent/1.0"', "userId": "7",
}


def _rows(schema, defaults, rows):
    return [tuple({**defaults, **r}[f.name] for f in schema.fields) for r in rows]


def song_feed(spark, *rows):
    return spark.createDataFrame(_rows(SONG_FEED, SONG_DEFAULTS, rows), SONG_FEED)


def listen_log(spark, *rows):
    return spark.createDataFrame(_rows(LISTEN_LOG, LOG_DEFAULTS, rows), LISTEN_LOG)


def arrivals(spark, *rows):
    return spark.createDataFrame(rows, FILE_ARRIVALS)
