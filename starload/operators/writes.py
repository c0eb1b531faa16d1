"""Keyed writes on append-only tables: new keys, insert-if-absent, column upsert, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_bounds(batch: DataFrame, time_key: str) -> tuple:
    """(earliest, latest) value of ``time_key`` in the batch: one small aggregation."""
    row = batch.agg(F.min(time_key).alias("lo"), F.max(time_key).alias("hi")).first()
    return row.lo, row.hi


def new_keys(batch: DataFrame, stored: DataFrame, key: Sequence[str],
             time_key: str | None = None, bounds: tuple | None = None) -> DataFrame:
    """Batch rows whose key is not stored (a left anti-join on the key).

    With ``time_key`` (a key column holding the event time) the stored side is first
    restricted to the batch's time range, so a load scans only the stored rows it can
    collide with instead of all history; the range is read from Parquet statistics. Pass
    ``bounds`` when the range is already known.
    """
    key = list(key)
    target = stored.select(*key)
    if time_key is not None:
        lo, hi = bounds if bounds is not None else time_bounds(batch, time_key)
        if lo is None:
            return batch
        target = target.where(F.col(time_key).between(lo, hi))
    return batch.join(target, key, "left_anti")


def upsert_columns(stored: DataFrame, batch: DataFrame, key: Sequence[str],
                   update: Sequence[str]) -> DataFrame:
    """Stored rows with only ``update`` columns replaced by the batch's values (null too);
    batch rows with new keys inserted whole; stored rows absent from the batch unchanged.

    Presence flags, not ``coalesce``, decide which side wins, so a null batch value does
    replace a stored one.
    """
    key = list(key)
    cols = [c for c in stored.columns]
    s = stored.select(*key, *[F.col(c).alias(f"s__{c}") for c in cols if c not in key],
                      F.lit(True).alias("s__present"))
    b = batch.select(*key, *[F.col(c).alias(f"b__{c}") for c in cols if c not in key],
                     F.lit(True).alias("b__present"))
    j = s.join(b, key, "full")
    out = []
    for c in cols:
        if c in key:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(F.col("b__present"), F.col(f"b__{c}"))
                       .otherwise(F.col(f"s__{c}")).alias(c))
        else:
            out.append(F.when(F.col("s__present"), F.col(f"s__{c}"))
                       .otherwise(F.col(f"b__{c}")).alias(c))
    return j.select(*out)


def key_checks(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One row: n_batch, n_null_keys, n_repeated_keys and n_stored_keys of ``batch``."""
    stored_keys = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    per_key = (batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
               .join(stored_keys, key, "left"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_batch"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("n_null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1)), F.lit(0))
        .cast("bigint").alias("n_repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_stored") & F.col(key).isNotNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("n_stored_keys"))


def insert_if_absent(store, table: str, batch: DataFrame, key: Sequence[str],
                     time_key: str | None = None, note: str = "") -> int:
    """Append the batch rows whose key is not stored; stored rows win. Returns rows added.

    Running it again with the same batch adds nothing.
    """
    return store.append(table, new_keys(batch, store.read(table), key, time_key), note=note)


def merge_batch(store, table: str, batch: DataFrame, key: str,
                order: Sequence[str] = ("source_file", "line_no"), note: str = ""):
    """Merge a dirty batch: drop null keys, keep the first row per key, clean, keep the first
    per cleaned key, and insert keys not stored. Never updates. Returns (commit id, rows)."""
    from .cleanse import clean_columns
    from .dedup import dedup_first
    columns = store.schema(table).fieldNames()
    first = dedup_first(batch.where(F.col(key).isNotNull()), [key], list(order))
    cleaned = clean_columns(first.select(*order, *columns))
    cleaned = dedup_first(cleaned.where(F.col(key).isNotNull()), [key], list(order))
    fresh = new_keys(cleaned.select(*columns), store.read(table), [key])
    cid, n = store.stage(table, fresh)
    store.commit([(table, cid, "append", n)], note=note or f"merge {table}")
    return cid, n


def clear_table(store, table: str) -> None:
    """Remove all rows and keep the schema (a new empty version; old files stay)."""
    store.create([table])
