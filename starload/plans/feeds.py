"""Access to the input tables of one data folder, and the star tables built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import star


class Feeds:
    """The input tables under ``data_dir`` and the star tables derived from them.

    Each property is a lazy DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def listen_log(self) -> DataFrame:
        return self.table("listen_log")

    @cached_property
    def song_feed(self) -> DataFrame:
        return self.table("song_feed")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @cached_property
    def file_arrivals(self) -> DataFrame:
        return self.table("file_arrivals")

    @cached_property
    def known_users(self) -> DataFrame:
        return self.table("known_users")

    @cached_property
    def songs(self) -> DataFrame:
        return star.dim_songs(self.song_feed)

    @cached_property
    def artists(self) -> DataFrame:
        return star.dim_artists(self.song_feed)

    @cached_property
    def time(self) -> DataFrame:
        return star.dim_time(self.listen_log)

    def users(self, level_policy: str = "first") -> DataFrame:
        return star.dim_users(self.listen_log, level_policy)

    def matched(self, match: str = "strict") -> DataFrame:
        return star.matched_plays(self.listen_log, self.songs, self.artists, match)

    def fact(self, match: str = "strict") -> DataFrame:
        return star.fact_songplays(self.listen_log, self.songs, self.artists, match)
