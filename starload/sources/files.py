"""Reading feed files from a landing folder: every JSON file at any depth, line by line.

Large files are read in splits by many tasks and small ones share a task. A split does not know
how many lines precede it, so the lines of every split are counted first; the counts, one row per
split, then give each line its exact number. Files and folders whose names start with ``_`` or
``.`` are skipped, as Spark's file listing does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from . import json_lines


def read_feed_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Raw lines of every ``*.json`` file under ``root``: source_file (relative to ``root``),
    line_no (from 1), feed and line. A trailing newline does not make an extra line."""
    # Rows are numbered as they come out of a task, so a line's place in its split is its number
    # less the split's smallest. Both reads use one file listing and so the same splits.
    rows = (spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.json")
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("row"), "value"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy("path", "split").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
              .select("path", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    base = root.rstrip("/").split(":", 1)[-1]
    path = _decoded(F.col("path"))
    return (rows.join(broadcast_if_small(splits), ["path", "split"])
            .select(F.substring(path, F.locate(base + "/", path) + len(base) + 1, F.length(path)).alias("source_file"),
                    (F.col("row") + F.col("shift") + 1).cast("int").alias("line_no"), F.lit(feed).alias("feed"),
                    F.regexp_replace("value", "\r$", "").alias("line")))


def _decoded(uri):
    """The file name behind a URI: ``%20`` is a space, while a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_json_tree(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Typed rows of every valid line of every feed file under ``root``."""
    return json_lines.scan_feed(read_feed_lines(spark, root, feed), feed)
