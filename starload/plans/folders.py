"""The main load from files: folders of raw JSON feed files into the five star tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.files import read_feed_lines
from ..sources.warehouse import TableStore
from .feed_parsing import scan_with_quarantine
from .loads import run_etl


def load_json_folders(spark: SparkSession, store: TableStore, song_root: str, log_root: str,
                      match: str = "strict", level_policy: str = "first") -> dict[str, int]:
    """Empty the star tables and load every JSON file at any depth under both folders, songs first.

    Invalid lines go to the store's ``quarantine`` table with their file and line, and catalog
    rows over a length limit to ``rejected_songs`` and ``rejected_artists``; neither stops the
    load. Loading the same folders again gives the same tables. ``match`` and ``level_policy``
    are those of ``star.fact_songplays`` and ``star.dim_users``. Returns the rows per table.
    """
    songs, bad_songs = scan_with_quarantine(read_feed_lines(spark, song_root, "song"), "song")
    log, bad_log = scan_with_quarantine(read_feed_lines(spark, log_root, "log"), "log")
    store.replace("quarantine", bad_songs.union(bad_log), note="invalid lines")
    return run_etl(store, songs, log, match, level_policy) | {"quarantine": store.count("quarantine")}
