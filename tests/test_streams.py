"""Streamed results, compared with the reference SQL and across a restart."""

from __future__ import annotations

from starload.streaming import lines_stream, log_stream, rejects_stream
from tests.compare import assert_same, duck


def test_streams_match_reference(spark, sf_small):
    con = duck(sf_small)
    for job, sql in ((log_stream.stream_play_counts_job, log_stream.STREAM_PLAY_COUNTS_SQL),
                     (log_stream.stream_daily_plays_job, log_stream.STREAM_DAILY_PLAYS_SQL),
                     (lines_stream.stream_quarantine_lines_job, lines_stream.STREAM_QUARANTINE_LINES_SQL),
                     (rejects_stream.stream_rejected_rows_job, rejects_stream.STREAM_REJECTED_ROWS_SQL)):
        assert_same(job(spark, sf_small), con, sql, job.__name__)


def test_restart_neither_loses_nor_repeats(spark, sf_small, scratch_dir):
    log = spark.read.parquet(f"{sf_small}/listen_log.parquet")
    arriving, out, state = (f"{scratch_dir}/{name}" for name in ("arriving", "out", "state"))
    for part in (log.where("line_no % 3 = 0"), log.where("line_no % 3 <> 0"), log.where("line_no = 3")):
        part.write.mode("append").parquet(arriving)      # the last part is delivered a second time
        stream = spark.readStream.schema(log.schema).parquet(arriving)
        log_stream.play_counts_query(stream, out, state).awaitTermination()
    assert_same(log_stream.play_counts(spark, out), duck(sf_small),
                log_stream.STREAM_PLAY_COUNTS_SQL, "restarted stream")


def test_rejects_do_not_depend_on_batches_or_restarts(spark, sf_mid, scratch_dir):
    records = spark.read.parquet(f"{sf_mid}/partner_songs.parquet")
    arriving, tables, state = (f"{scratch_dir}/{name}" for name in ("arriving", "tables", "state"))
    for part in (records.where("line_no % 3 = 0"), records.where("line_no % 3 <> 0"), records.where("line_no < 9")):
        part.write.mode("append").parquet(arriving)      # the last part holds copies of earlier records
        stream = spark.readStream.schema(records.schema).parquet(arriving)
        store = rejects_stream.rejects_store(spark, tables)          # a new process each time
        rejects_stream.rejects_query(store, stream, state).awaitTermination()
    assert_same(store.read("rejects"), duck(sf_mid), rejects_stream.STREAM_REJECTED_ROWS_SQL, "restarted stream")
    counts = list(rejects_stream.rejects_per_batch(store).values())
    assert len(counts) == 3 and counts[0] and counts[1] and counts[2] == 0
    assert sum(counts) == store.count("rejects")
