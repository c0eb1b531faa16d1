"""Table audits: key uniqueness and declared text lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_points


def check_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """One row: n_rows, n_keys (distinct keys with no null part), n_null_keys, n_duplicate_keys.

    Two aggregations with map-side combining: rows per key, then a global fold of those counts.
    """
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = (df.select(*key, any_null.alias("_null"))
               .groupBy(*key, "_null").agg(F.count(F.lit(1)).alias("_n")))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.when(~F.col("_null"), 1)).alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("n_null_keys"),
        F.count(F.when(~F.col("_null") & (F.col("_n") > 1), 1)).alias("n_duplicate_keys"),
    )


def length_report(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """One row per limited column: max_allowed, max_length and n_over, in code points."""
    aggs = []
    for col, limit in limits.items():
        n = code_points(col)
        aggs += [F.max(n).alias(f"{col}__max"), F.count(F.when(n > limit, 1)).alias(f"{col}__over")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(limit).alias("max_allowed"), F.col(f"{col}__max").alias("max_length"),
                 F.col(f"{col}__over").alias("n_over"))
        for col, limit in limits.items()
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def over_limit(limits: dict[str, int]):
    """A predicate that is true when any limited column is longer than allowed."""
    cond = F.lit(False)
    for col, limit in limits.items():
        cond = cond | F.coalesce(code_points(col) > limit, F.lit(False))
    return cond
