"""Strict parsing of raw JSON feed lines into typed rows, with bad lines set aside.

A line is parsed once into Spark's VARIANT type; each field's JSON type is then checked
against the feed's fixed schema. Everything stays in JVM expressions: no Python per line.

Rules: lines that are empty or only white space are skipped. A line is valid when it is
exactly one JSON object whose schema fields, where present and not null, have their JSON
type: strings; integers (32- or 64-bit range); numbers (integer or fraction) for doubles;
and, for ``userId``, a string or an integer of any length kept as its decimal text. Unknown fields are
ignored, a missing field or JSON null gives null, and a quoted number where a number is
required makes the line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LISTEN_LOG, SONG_FEED
from ..session import materialize, spread_small

# Field kinds: "string", "int" (32-bit JSON integer), "long" (64-bit JSON integer),
# "double" (any JSON number) and "id" (a string, or an integer kept as text).
LOG_FIELDS = {
    "artist": "string", "auth": "string", "firstName": "string", "gender": "string",
    "itemInSession": "int", "lastName": "string", "length": "double", "level": "string",
    "location": "string", "method": "string", "page": "string", "registration": "double",
    "sessionId": "int", "song": "string", "status": "int", "ts": "long",
    "userAgent": "string", "userId": "id",
}
SONG_FIELDS = {
    "num_songs": "int", "artist_id": "string", "artist_latitude": "double",
    "artist_longitude": "double", "artist_location": "string", "artist_name": "string",
    "song_id": "string", "title": "string", "duration": "double", "year": "int",
}
FEEDS = {"log": (LOG_FIELDS, LISTEN_LOG), "song": (SONG_FIELDS, SONG_FEED)}

_SPARK_TYPE = {"string": "string", "int": "int", "long": "bigint", "double": "double",
               "id": "string"}
_INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "long": (-(2 ** 63), 2 ** 63 - 1)}


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(r"^\s*$")


def _field_ok(t: Column, kind: str, value: Column) -> Column:
    """Is a field of JSON type ``t`` (from ``schema_of_variant``) acceptable for ``kind``?"""
    absent = t.isNull() | (t == "VOID") | (t == "NULL")
    is_int = t == "BIGINT"
    if kind == "string":
        ok = t == "STRING"
    elif kind == "id":
        ok = (t == "STRING") | is_int | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    elif kind == "double":
        ok = is_int | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    else:
        lo, hi = _INT_RANGE[kind]
        ok = is_int & F.try_variant_get(value, "$", "bigint").between(lo, hi)
    return absent | ok


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Non-blank lines of ``feed`` with a ``valid`` flag and the typed fields.

    The line is parsed once and its object cast once to a struct of VARIANT fields; each
    field's JSON type is then checked on that struct. The result is written once to the
    checkpoint folder before it is returned: otherwise the optimizer would push later filters
    (on ``valid`` or on a field) below the parse and inline the parse into each of them. The
    checkpoint is reliable storage, so lost executors only re-read it.

    Output columns: source_file, line_no, feed, line, valid, then the feed's fields (null
    when the line is invalid).
    """
    fields, schema = FEEDS[feed]
    names = list(fields)
    as_struct = "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"
    base = ["source_file", "line_no", "feed", "line"]
    rows = spread_small(lines.where((F.col("feed") == feed) & ~is_blank(F.col("line"))))
    # The parser stops at the end of the first value; inside another object the line must end
    # where its value ends, so that text or brackets after it make the line invalid.
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("line"), F.lit("}")))
    parsed = rows.select(*base, F.try_variant_get(whole, "$.v", "variant").alias("_v"))
    single_object = (F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
                     & F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("line"),
                                                               F.lit("]"))) == 1, F.lit(False)))
    fielded = parsed.select(*base, single_object.alias("_obj"),
                            F.try_variant_get("_v", "$", as_struct).alias("_s"))
    typed = fielded.select(
        *base, "_obj", *[F.col(f"_s.`{n}`").alias(f"_f{i}") for i, n in enumerate(names)],
        *[F.schema_of_variant(F.col(f"_s.`{n}`")).alias(f"_t{i}") for i, n in enumerate(names)])
    valid = F.col("_obj")
    for i, n in enumerate(names):
        valid = valid & _field_ok(F.col(f"_t{i}"), fields[n], F.col(f"_f{i}"))
    checked = typed.select(*base, valid.alias("valid"),
                           *[F.col(f"_f{i}") for i in range(len(names))])
    values = {n: F.when(F.col("valid"), F.try_variant_get(F.col(f"_f{i}"), "$",
                                                          _SPARK_TYPE[fields[n]]))
              .cast(schema[n].dataType).alias(n) for i, n in enumerate(names)}
    ordered = [f.name for f in schema.fields if f.name in fields]
    return materialize(checked.select(*base, "valid", *[values[n] for n in ordered]))


def scan_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Valid lines of ``feed`` as typed rows: source_file, line_no, then the fields."""
    fields, schema = FEEDS[feed]
    return (parse_lines(lines, feed).where(F.col("valid"))
            .select(*[f.name for f in schema.fields]))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that is invalid for its feed (or has an unknown feed), unchanged."""
    known = list(FEEDS)
    bad = [parse_lines(lines, feed).where(~F.col("valid"))
           .select("source_file", "line_no", "feed", "line") for feed in known]
    unknown = (lines.where(~F.col("feed").isin(known) & ~is_blank(F.col("line")))
               .select("source_file", "line_no", "feed", "line"))
    out = unknown
    for b in bad:
        out = out.unionByName(b)
    return out


def line_validity(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: source_file, line_no, feed and ``valid``."""
    known = list(FEEDS)
    parts = [parse_lines(lines, feed).select("source_file", "line_no", "feed", "valid")
             for feed in known]
    out = (lines.where(~F.col("feed").isin(known) & ~is_blank(F.col("line")))
           .select("source_file", "line_no", "feed", F.lit(False).alias("valid")))
    for p in parts:
        out = out.unionByName(p)
    return out


def _check_sql(name: str, kind: str) -> str:
    t = f"json_type(line, '$.\"{name}\"')"
    absent = f"({t} IS NULL OR {t} = 'NULL')"
    if kind == "string":
        ok = f"{t} = 'VARCHAR'"
    elif kind == "id":
        ok = f"{t} IN ('VARCHAR', 'BIGINT', 'UBIGINT')"
    elif kind == "double":
        ok = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    else:
        lo, hi = _INT_RANGE[kind]
        ok = (f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(line, '$.\"{name}\"')"
              f" AS HUGEINT) BETWEEN {lo} AND {hi})")
    return f"({absent} OR {ok})"


def _valid_sql(feed: str) -> str:
    fields = FEEDS[feed][0]
    checks = " AND ".join(_check_sql(n, k) for n, k in fields.items())
    return (f"(CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN ({checks}) "
            "ELSE false END)")


def _value_sql(name: str, kind: str, duck_type: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind in ("string", "id"):
        value = f"CAST(json_extract_string(line, {path}) AS VARCHAR)"
    else:
        value = f"CAST(json_extract(line, {path}) AS {duck_type})"
    return f"(CASE WHEN json_valid(line) THEN {value} END) AS {name}"


_DUCK = {"int": "INTEGER", "long": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
         "id": "VARCHAR"}


def _scan_sql(feed: str) -> str:
    fields, schema = FEEDS[feed]
    cols = ", ".join(_value_sql(f.name, fields[f.name], _DUCK[fields[f.name]])
                     for f in schema.fields if f.name in fields)
    return (f"SELECT source_file, line_no, {cols} FROM feed_lines "
            f"WHERE feed = '{feed}' AND NOT regexp_matches(line, '^\\s*$') AND {_valid_sql(feed)}")


SCAN_LOG_FEED_SQL = _scan_sql("log")
SCAN_SONG_FEED_SQL = _scan_sql("song")
QUARANTINE_BAD_LINES_SQL = (
    "SELECT source_file, line_no, feed, line FROM feed_lines "
    "WHERE NOT regexp_matches(line, '^\\s*$') AND NOT ("
    f"(feed = 'log' AND {_valid_sql('log')}) OR (feed = 'song' AND {_valid_sql('song')}))")
