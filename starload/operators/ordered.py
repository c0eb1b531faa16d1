"""Ordered operations inside large groups, split so that no group lands in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, key: Sequence[str], bucket: Column,
                   order: Sequence[str], value: str, out: str = "prev") -> DataFrame:
    """Add ``out``: the ``value`` of the row before, per ``key`` in ``order``.

    A plain ``lag`` over ``partitionBy(key)`` sends a whole key to one task; a listener
    holding a third of all rows would then stall the job. Here rows are windowed per
    (key, bucket), where ``bucket`` must not decrease along ``order`` (an hour of the event
    time, say). Each bucket's first row takes the last value of the previous non-empty bucket,
    found from one summary row per bucket, so the only per-key window runs over buckets.
    """
    key = list(key)
    order_struct = F.struct(*order)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*key, "_bucket").orderBy(*order)
    inner = b.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = (b.groupBy(*key, "_bucket")
            .agg(F.max_by(F.col(value), order_struct).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*key).orderBy("_bucket")))
            .select(*key, "_bucket", "_carry"))
    joined = inner.join(last, [*key, "_bucket"], "left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_bucket", "_first", "_carry"))


def running_count(df: DataFrame, key: Sequence[str], bucket: Column,
                  order: Sequence[str], flag: str, out: str = "running") -> DataFrame:
    """Add ``out``: how many rows so far (this one included) have ``flag`` true, per ``key``
    in ``order``.

    As in :func:`previous_value`, rows are counted per (key, bucket) and each bucket adds the
    flags of all earlier buckets, taken from one summary row per bucket; no key is ever
    processed by a single task as a whole.
    """
    key = list(key)
    b = df.withColumn("_bucket", bucket)
    inner_w = (Window.partitionBy(*key, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_local", F.sum(F.col(flag).cast("long")).over(inner_w))
    totals = (b.groupBy(*key, "_bucket").agg(F.sum(F.col(flag).cast("long")).alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(
                  Window.partitionBy(*key).orderBy("_bucket")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(*key, "_bucket", "_offset"))
    return (local.join(totals, [*key, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))
