"""Jobs that parse raw feed lines and write the lines that fail to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources import json_lines
from ..sources.json_lines import (QUARANTINE_BAD_LINES_SQL, SCAN_LOG_FEED_SQL,
                                  SCAN_SONG_FEED_SQL)
from ..sources.tables import read_table

# The reference SQL of the parsing jobs lives beside the parser; exported here with the jobs.
__all__ = ["write_quarantine", "scan_with_quarantine", "scan_log_feed_job", "scan_song_feed_job",
           "quarantine_bad_lines_job", "SCAN_LOG_FEED_SQL", "SCAN_SONG_FEED_SQL",
           "QUARANTINE_BAD_LINES_SQL"]


def write_quarantine(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Append the bad lines of ``lines`` to the quarantine table at ``path``; return it."""
    json_lines.bad_lines(lines).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def scan_with_quarantine(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(rows, bad lines) of ``feed`` from one parse: typed valid rows, and invalid lines unchanged."""
    parsed = json_lines.parse_lines(lines, feed)
    bad = parsed.where(~F.col("valid")).select("source_file", "line_no", "feed", "line")
    return parsed.where("valid").select(json_lines.FEEDS[feed][1].names), bad


def _scan_job(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    rows, bad = scan_with_quarantine(read_table(spark, data_dir, "feed_lines"), feed)
    bad.write.parquet(new_run_dir(spark, f"quarantine-{feed}"))
    return rows


def scan_log_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log rows from raw lines; invalid ones are written to a quarantine table."""
    return _scan_job(spark, data_dir, "log")


def scan_song_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows from raw lines; invalid ones are written to a quarantine table."""
    return _scan_job(spark, data_dir, "song")


def quarantine_bad_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every bad raw line to a fresh quarantine table and returns its contents."""
    lines = read_table(spark, data_dir, "feed_lines")
    return write_quarantine(spark, lines, new_run_dir(spark, "quarantine"))
