"""Streaming check of partners' catalog records against the length limits of the star tables.

Each micro-batch appends the values that are too long to a ``rejects`` table, in one commit named
after the batch; a batch replayed after a failure finds its commit and is skipped. Copies of a
record add nothing, also when they arrive in different batches, so the table does not depend on
how the stream is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import clean, clean_sql, code_points
from ..schemas import ARTISTS, FILE_ORDER, SONGS, TableSpec
from ..session import materialize, new_run_dir
from ..sources.tables import stream_table
from ..sources.warehouse import TableStore

_TEXT, _NUMBER = T.StringType(), T.IntegerType()
REJECTS = TableSpec("rejects", T.StructType([T.StructField(name, kind) for name, kind in (
    ("source_file", _TEXT), ("line_no", _NUMBER), ("table_name", _TEXT), ("column_name", _TEXT),
    ("record_key", _TEXT), ("value_length", _NUMBER), ("max_allowed", _NUMBER))]),
    (*FILE_ORDER, "table_name", "column_name"))

# Where the limited columns of each star table come from in a catalog record; the key is first.
OFFERED = ((SONGS, {"song_id": "song_id", "title": "title", "artist_id": "artist_id"}),
           (ARTISTS, {"artist_id": "artist_id", "name": "artist_name", "location": "artist_location"}))


def too_long_values(records: DataFrame) -> DataFrame:
    """One row per record, star table and column whose cleaned value exceeds its limit.

    A record without a key is not offered to that table. Copies of a record count once.
    """
    checks = []
    for table, columns in OFFERED:
        key = clean(next(iter(columns.values())))
        for name, source in columns.items():
            limit, length = table.max_lengths[name], code_points(clean(source)).cast("int")
            checks.append(F.when(key.isNotNull() & (length > limit), F.struct(
                F.lit(table.name).alias("table_name"), F.lit(name).alias("column_name"), key.alias("record_key"),
                length.alias("value_length"), F.lit(limit).alias("max_allowed"))))
    return (records.select(*FILE_ORDER, F.explode(F.array_compact(F.array(*checks))).alias("r"))
            .select(*FILE_ORDER, "r.*").dropDuplicates(list(REJECTS.key)))


def rejects_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, {"rejects": REJECTS})


def rejects_query(store: TableStore, records: DataFrame, checkpoint_dir: str) -> StreamingQuery:
    """Check every record of the stream that has arrived; call again to continue with later ones."""
    if not store.exists("rejects"):
        store.create(["rejects"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        note = f"records batch {batch_id}"
        if not store.has_note(note):
            found = materialize(too_long_values(batch))
            store.append("rejects", found.join(store.read("rejects"), list(REJECTS.key), "left_anti"), note=note)

    return (records.writeStream.queryName("rejects").foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def rejects_per_batch(store: TableStore) -> dict[str, int]:
    """The number of values each micro-batch rejected, in order."""
    return {r.note: r.n_rows for r in store.log() if r.kind == "append"}


def stream_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every too long value of the partners' records, after streaming them all."""
    run = new_run_dir(spark, "stream_rejected_rows")
    store = rejects_store(spark, f"{run}/tables")
    rejects_query(store, stream_table(spark, data_dir, "partner_songs"), f"{run}/checkpoint").awaitTermination()
    return store.read("rejects")


# Reference SQL (DuckDB): the rejects once the whole table has been read.
STREAM_REJECTED_ROWS_SQL = " UNION ".join(
    f"SELECT source_file, line_no, '{table.name}' AS table_name, '{name}' AS column_name, "
    f"{clean_sql(next(iter(columns.values())))} AS record_key, CAST(length({clean_sql(source)}) AS INTEGER) AS value_length, "
    f"{table.max_lengths[name]} AS max_allowed FROM partner_songs "
    f"WHERE {clean_sql(next(iter(columns.values())))} IS NOT NULL AND length({clean_sql(source)}) > {table.max_lengths[name]}"
    for table, columns in OFFERED for name, source in columns.items())
