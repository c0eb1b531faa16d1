"""Schemas of the input tables and specs of the five star tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LISTEN_LOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

SONG_FEED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

FEED_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

FILE_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
])

KNOWN_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])

INPUT_SCHEMAS = {
    "listen_log": LISTEN_LOG,
    "song_feed": SONG_FEED,
    "feed_lines": FEED_LINES,
    "file_arrivals": FILE_ARRIVALS,
    "known_users": KNOWN_USERS,
    "partner_songs": SONG_FEED,
}

# Position and line of a row in its feed file: "first" always means smallest by these.
FILE_ORDER = ("source_file", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """A star table: its columns in order, its key and the length limits of text columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def time_key(self) -> str | None:
        """The key column that holds a row's time, if there is one."""
        return next((f.name for f in self.schema.fields
                     if f.name in self.key and isinstance(f.dataType, T.TimestampNTZType)), None)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()

SONGPLAYS = TableSpec(
    "songplays",
    _fields(("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
            ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S)),
    ("start_time", "user_id"),
    {"song_id": 64, "artist_id": 64},
)
USERS = TableSpec(
    "users",
    _fields(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    ("user_id",),
    {"first_name": 64, "last_name": 64, "gender": 1, "level": 32},
)
SONGS = TableSpec(
    "songs",
    _fields(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    ("song_id",),
    {"song_id": 64, "title": 256, "artist_id": 64},
)
ARTISTS = TableSpec(
    "artists",
    _fields(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    ("artist_id",),
    {"artist_id": 64, "name": 256, "location": 256},
)
TIME = TableSpec(
    "time",
    _fields(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
            ("year", I), ("weekday", I)),
    ("start_time",),
)

STAR_TABLES = {spec.name: spec for spec in (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)}

# One row per loaded feed delivery, written in the same commit as the rows it loaded.
DELIVERIES = TableSpec(
    "deliveries",
    _fields(("arrival_id", T.LongType()), ("source_file", S), ("arrived_at", T.TimestampType()),
            ("n_songs_added", T.LongType()), ("n_plays_added", T.LongType())),
    ("arrival_id",),
)
