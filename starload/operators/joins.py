"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

# Largest side, in rows and in bytes, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, T.StructType):
            width = F.lit(16 + 8 * len(kind.elementType))
        elif isinstance(kind.elementType, (T.StringType, T.BinaryType)):
            text = F.array_join(value.cast("array<string>"), "")
            return F.coalesce(F.octet_length(text) + 24 * F.size(value), F.lit(0)).cast("long") + 24
        else:
            width = F.lit(8)
        return F.coalesce(F.size(value) * width, F.lit(0)).cast("long") + 24
    return F.lit(8).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes in memory, from its actual values."""
    total = F.lit(16).cast("long")
    for field in df.schema.fields:
        total = total + _value_bytes(df[field.name], field.dataType)
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES, written: bool = False) -> DataFrame:
    """``df``, written once to the checkpoint folder, marked for broadcast if it is small.

    The side is computed once and then measured; when it holds at most ``max_rows`` rows and
    ``max_bytes`` bytes, the join ships it to every task and the large side is joined where it
    lies, with no shuffle, so no hot key can overload a task. Above that Spark keeps its own
    choice: a shuffled join with adaptive skew handling. A side that is ``written`` already is
    only measured.
    """
    side = df if written else materialize(df)
    size = side.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(side)).alias("bytes")).first()
    small = size.rows <= max_rows and (size.bytes or 0) <= max_bytes
    return F.broadcast(side) if small else side
