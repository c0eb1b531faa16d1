"""Key handling: null-key removal and keep-first deduplication in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null (or NaN)."""
    return df.dropna(how="any", subset=list(key))


def dedup_first(df: DataFrame, key: Sequence[str | Column],
                order: Sequence[str | Column]) -> DataFrame:
    """Keep the first whole row per key by ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial group limit before the
    shuffle: each input partition sends at most one row per key, so a hot key (one listener
    with a tenth of all rows) costs no more shuffle than any other.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
