"""Small table-shaping steps shared by the loads: rename, filter, prepare, preview, union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean, nan_to_null
from .dedup import dedup_first


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select source columns in the mapping's order under their target names.

    A missing source column is an analysis error, as it should be.
    """
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values (AND); values are bound as literals."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()],
                  F.lit(True))
    return df.where(cond)


def clean_columns(df: DataFrame) -> DataFrame:
    """Clean every string column, and turn empty strings and NaN doubles into null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(clean(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def prepare_table(df: DataFrame, mapping: Mapping[str, str] | None = None,
                  key: Sequence[str] | None = None,
                  order: Sequence[str | Column] = ("source_file", "line_no")) -> DataFrame:
    """The cleansing chain in fixed order: project and rename (optional), drop null keys and
    keep the first row per key (optional), then clean every value."""
    order_cols = [o for o in order if isinstance(o, str)]
    out = df
    if mapping is not None:
        keep = [c for c in order_cols if c not in mapping.values()]
        out = out.select(*[F.col(c) for c in keep],
                         *[F.col(s).alias(d) for s, d in mapping.items()])
    target = [c for c in out.columns if c not in order_cols or (mapping and c in mapping.values())]
    if key:
        out = dedup_first(out.dropna(how="any", subset=list(key)), list(key), list(order))
    return clean_columns(out.select(*target))


def preview_table(df: DataFrame, key: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by key: a repeatable preview (top-n, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in key]).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a global sort."""
    return df.orderBy(*order).limit(k)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), batches)
