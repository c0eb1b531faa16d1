"""Text cleaning: markup escaping and missing-value normalization.

The cleaner makes text safe to show in HTML while leaving plain text, existing entities and a
short list of harmless tags alone. It runs as four regular-expression steps inside the JVM, so it
stays in whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tags kept as markup when they carry no attributes, in lower case.
SAFE_TAGS = ("a", "abbr", "acronym", "b", "blockquote", "code", "em", "i", "li", "ol",
             "strong", "ul")

COMMENT_RE = r"(?s)<!--.*?-->"
# An '&' that does not start a named, decimal or hex entity.
BARE_AMP_RE = r"&(?![A-Za-z0-9]+;|#[0-9]+;|#x[0-9A-Fa-f]+;)"
SAFE_TAG_RE = r"&lt;(/?)(" + "|".join(SAFE_TAGS) + r")&gt;"


def sanitize(col: Column | str) -> Column:
    """Escape unsafe markup in one string column; nulls pass through.

    Steps, in order: drop ``<!-- ... -->`` comments; escape ``&`` unless it starts an entity;
    escape every ``<`` and ``>``; restore bare opening and closing tags of :data:`SAFE_TAGS`.
    Values without ``&``, ``<`` or ``>`` are returned as they are. Cleaning is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = F.regexp_replace(c, COMMENT_RE, "")
    out = F.regexp_replace(out, BARE_AMP_RE, "&amp;")
    out = F.replace(F.replace(out, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    out = F.regexp_replace(out, SAFE_TAG_RE, "<$1$2>")
    # Plain substring tests are far cheaper than a regular expression and skip the four
    # steps for the vast majority of values, which hold no markup at all.
    return F.when(c.contains("&") | c.contains("<") | c.contains(">"), out).otherwise(c)


def empty_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean(col: Column | str) -> Column:
    """Sanitize, then turn an empty result into null: the form text is stored in."""
    return empty_to_null(sanitize(col))


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`sanitize` to every string column in one projection."""
    return df.select(*[
        sanitize(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def normalize_missing(df: DataFrame) -> DataFrame:
    """Empty strings and NaN doubles become null; every other value is kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(empty_to_null(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)


def sanitize_sql(x: str) -> str:
    """The cleaner as a DuckDB expression over ``x``, for reference queries in tests.

    DuckDB has no lookahead, so every ``&`` is escaped and entities are then restored.
    """
    tags = "|".join(SAFE_TAGS)
    inner = (
        f"regexp_replace(replace(replace(regexp_replace(regexp_replace("
        f"regexp_replace({x}, '(?s)<!--.*?-->', '', 'g'), '&', '&amp;', 'g'), "
        f"'&amp;([A-Za-z0-9]+;|#[0-9]+;|#x[0-9A-Fa-f]+;)', '&\\1', 'g'), '<', '&lt;'), "
        f"'>', '&gt;'), '&lt;(/?)({tags})&gt;', '<\\1\\2>', 'g')"
    )
    return f"(CASE WHEN regexp_matches({x}, '[&<>]') THEN {inner} ELSE {x} END)"


def clean_sql(x: str) -> str:
    return f"nullif({sanitize_sql(x)}, '')"


def nan_to_null_sql(x: str) -> str:
    """NaN to null as a DuckDB expression over ``x``.

    The NaN test goes through the value's text: DuckDB folds ``isnan`` on a Parquet column to
    false when the column statistics exclude NaN.
    """
    return f"(CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {x} END)"
