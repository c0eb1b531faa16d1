"""Streaming load of log deliveries into time, users and songplays.

Songs and artists are loaded before the stream starts. Each micro-batch holds log rows tagged
with their delivery (arrival_id, arrived_at) and is applied exactly like a group of
deliveries in :mod:`starload.plans.incremental`: stored keys win, within the batch the
earlier delivery and then the smaller line wins, redelivered files add nothing and late rows
are accepted however old. The result therefore does not depend on how deliveries are grouped
into micro-batches. Each batch commits under its batch id, so a replay after a failure is
skipped rather than applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.incremental import apply_rows
from ..schemas import SONG_FEED
from ..session import store_once
from ..sources.warehouse import TableStore

_SONG_ROWS = T.StructType([*SONG_FEED.fields, T.StructField("arrival_id", T.LongType()),
                           T.StructField("arrived_at", T.TimestampType())])


def log_to_star_query(store: TableStore, deliveries_stream: DataFrame, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``deliveries_stream`` has log columns plus arrival_id, arrived_at."""
    spark = store.spark

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        note = f"stream batch {batch_id}"
        if store.has_note(note):
            return
        rows = store_once(batch)
        delivered = rows.select("arrival_id", "source_file", "arrived_at").distinct()
        no_songs = spark.createDataFrame([], _SONG_ROWS)
        apply_rows(store, no_songs, rows, delivered, note)

    writer = (deliveries_stream.writeStream.queryName("log_to_star").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def delivered_rows(spark: SparkSession, listing_dir: str, log: DataFrame) -> DataFrame:
    """A stream of log rows, one micro-batch per file of the delivery listing.

    Only the small listing is streamed. It is sent to the rows of ``log``, which stay where they lie.
    """
    listing = (spark.readStream.schema("arrival_id long, source_file string, arrived_at timestamp")
               .option("maxFilesPerTrigger", 1).parquet(listing_dir))
    return F.broadcast(listing).join(log, "source_file").select(*log.columns, "arrival_id", "arrived_at")
