"""Streaming parse of raw feed lines: valid lines to the parsed tables, bad ones aside.

Each micro-batch is parsed with the strict rules of :mod:`starload.sources.json_lines` and
written through a :class:`~starload.sources.warehouse.TableStore` in one commit named after
the batch id; a batch replayed after a failure finds its commit and is skipped, so every line
lands exactly once and a bad line never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..schemas import LISTEN_LOG, SONG_FEED, TableSpec
from ..session import new_run_dir
from ..sources import json_lines
from ..sources.tables import stream_table
from ..sources.warehouse import TableStore

STATUS = TableSpec("line_status", T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("valid", T.BooleanType()),
]), ("source_file", "line_no"))
QUARANTINE = TableSpec("quarantine", T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
]), ("source_file", "line_no"))


def lines_store(spark, root: str) -> TableStore:
    specs = {
        "parsed_log": TableSpec("parsed_log", LISTEN_LOG, ("source_file", "line_no")),
        "parsed_song": TableSpec("parsed_song", SONG_FEED, ("source_file", "line_no")),
        "quarantine": QUARANTINE,
        "line_status": STATUS,
    }
    return TableStore(spark, root, specs)


def apply_lines(store: TableStore, batch: DataFrame, note: str) -> None:
    """Parse one batch of raw lines and commit parsed rows, bad lines and line status."""
    if store.has_note(note):
        return
    changes = []
    status_parts, bad_parts = [], []
    for feed, table, schema in (("log", "parsed_log", LISTEN_LOG),
                                ("song", "parsed_song", SONG_FEED)):
        parsed = json_lines.parse_lines(batch, feed)
        cid, n = store.stage(table, parsed.where(F.col("valid"))
                             .select(*[f.name for f in schema.fields]), count=False)
        changes.append((table, cid, "append", n))
        status_parts.append(parsed.select("source_file", "line_no", "feed", "valid"))
        bad_parts.append(parsed.where(~F.col("valid"))
                         .select("source_file", "line_no", "feed", "line"))
    unknown = batch.where(~F.col("feed").isin(list(json_lines.FEEDS))
                          & ~json_lines.is_blank(F.col("line")))
    status_parts.append(unknown.select("source_file", "line_no", "feed",
                                       F.lit(False).alias("valid")))
    bad_parts.append(unknown.select("source_file", "line_no", "feed", "line"))
    status, bad = status_parts[0], bad_parts[0]
    for s, b in zip(status_parts[1:], bad_parts[1:]):
        status, bad = status.unionByName(s), bad.unionByName(b)
    for table, rows in (("line_status", status), ("quarantine", bad)):
        cid, n = store.stage(table, rows, count=False)
        changes.append((table, cid, "append", n))
    store.commit(changes, note=note)


def quarantine_query(store: TableStore, lines_stream: DataFrame, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    missing = [t for t in store.specs if not store.exists(t)]
    if missing:
        store.create(missing)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_lines(store, batch, f"lines batch {batch_id}")

    writer = (lines_stream.writeStream.queryName("feed_lines").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_quarantine_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's status after streaming them all; bad lines are set aside."""
    run = new_run_dir(spark, "stream_quarantine_lines")
    store = lines_store(spark, f"{run}/tables")
    quarantine_query(store, stream_table(spark, data_dir, "feed_lines"),
                     f"{run}/checkpoint").awaitTermination()
    return store.read("line_status")


# Reference SQL (DuckDB) for the line status once the whole table has been read.
STREAM_QUARANTINE_LINES_SQL = f"""
SELECT source_file, line_no, feed,
       CASE feed WHEN 'log' THEN {json_lines._valid_sql('log')}
                 WHEN 'song' THEN {json_lines._valid_sql('song')} ELSE false END AS valid
FROM feed_lines WHERE NOT regexp_matches(line, '^\\s*$')"""
