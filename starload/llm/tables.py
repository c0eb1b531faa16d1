"""Reading corpus tables and shared steps of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure
from ..sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identifiers and whole texts of the corpus."""
    return read_table(configure(spark), data_dir, "documents").select("doc_id", "text")
