"""The markup cleaner and missing-value normalization on hand-written values."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from starload.functions.text import normalize_missing, sanitize, sanitize_sql

# Inputs with markup, comments and entities are made up for the test.
CASES = [
    ("plain words", "plain words"),
    ("<iframe src=radio>", "&lt;iframe src=radio&gt;"),
    ("<b>k</b>", "<b>k</b>"),
    ("a<!-- c -->b", "ab"),
    ("a<!-- multi\nline -->b", "ab"),
    ("R&B", "R&amp;B"),
    ("fish &amp; chips", "fish &amp; chips"),
    ("&#39;quoted&#x27;", "&#39;quoted&#x27;"),
    ("&#X41;", "&amp;#X41;"),
    ("&&x;", "&amp;&x;"),
    ("<a href='x'>link</a>", "&lt;a href='x'&gt;link</a>"),
    ("<B>upper</B>", "&lt;B&gt;upper&lt;/B&gt;"),
    ("a < b > c", "a &lt; b &gt; c"),
    ("<!-- open only", "&lt;!-- open only"),
    ("", ""),
    ("café ünïcode", "café ünïcode"),
]


def _clean_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.c for r in df.select(sanitize("s").alias("c")).collect()]


def test_cleaner_cases(spark):
    got = _clean_all(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_cleaning_twice_equals_once(spark):
    once = _clean_all(spark, [c[0] for c in CASES])
    assert _clean_all(spark, once) == once


def test_null_passes_through(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(sanitize("s").alias("c")).first().c is None


def test_duckdb_form_agrees():
    con = duckdb.connect()
    expr = sanitize_sql("s")
    for raw, want in CASES:
        got = con.execute(f"SELECT {expr} FROM (SELECT ? AS s)", [raw]).fetchone()[0]
        assert got == want, raw


def test_normalize_missing(spark):
    df = spark.createDataFrame([("", " ", float("nan"), 0.0, 0), ("x", None, 1.5, None, None)],
                               "a string, b string, c double, d double, e int")
    rows = normalize_missing(df).collect()
    assert rows[0].a is None and rows[0].b == " " and rows[0].c is None
    assert rows[0].d == 0.0 and rows[0].e == 0
    assert rows[1].a == "x" and rows[1].c == 1.5
    assert not any(isinstance(v, float) and math.isnan(v) for r in rows for v in r)


def test_whole_log_cleaned_keeps_rows(spark, sf_small):
    from starload.plans.reports import sanitize_text_job
    from starload.sources.tables import read_table
    log = read_table(spark, sf_small, "listen_log")
    cleaned = sanitize_text_job(spark, sf_small)
    assert cleaned.columns == log.columns
    assert cleaned.count() == log.count()
    plain = log.where(~F.col("song").rlike("[&<>]")).select("source_file", "line_no", "song")
    changed = plain.join(cleaned.select("source_file", "line_no", F.col("song").alias("c")),
                         ["source_file", "line_no"]).where(F.col("song") != F.col("c"))
    assert changed.count() == 0


def _python_cleaner(s):
    import re
    tags = "a|abbr|acronym|b|blockquote|code|em|i|li|ol|strong|ul"
    s = re.sub(r"<!--.*?-->", "", s, flags=re.S)
    s = re.sub(r"&(?![A-Za-z0-9]+;|#[0-9]+;|#x[0-9A-Fa-f]+;)", "&amp;", s)
    s = s.replace("<", "&lt;").replace(">", "&gt;")
    return re.sub(rf"&lt;(/?)({tags})&gt;", r"<\1\2>", s)


def test_cleaner_agrees_three_ways_on_random_text(spark):
    import random
    rng = random.Random(5)
    # Random fragments of markup, entities and text, made up for the test.
    parts = ["&", "<", ">", ";", "#", "x", "1", "a", "b", "amp", "lt", "/", "!--", "--",
             "<!--", "-->", "<b>", "</b>", "<i>", "<script>", "&amp;", "&#12;", "&#x1F;",
             " ", "\n", "é", "ul", "em"]
    values = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
              for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.c for r in df.select(sanitize("s").alias("c")).collect()]
    twice = [r.c for r in spark.createDataFrame([(g,) for g in got], "s string")
             .select(sanitize("s").alias("c")).collect()]
    con = duckdb.connect()
    expr = sanitize_sql("s")
    duck_out = [con.execute(f"SELECT {expr} FROM (SELECT ? AS s)", [v]).fetchone()[0]
                for v in values]
    assert got == [_python_cleaner(v) for v in values]
    assert duck_out == got
    assert twice == got
