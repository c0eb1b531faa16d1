"""Session helpers: recommended settings and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from runtime sizes,
# splits skewed join partitions (popular songs, the unmatched group) and coalesces small
# shuffle partitions. Batches sent to Python are bounded in bytes, as ten thousand long texts
# would fill a worker's memory. No job depends on the session time zone: event times are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on; returns the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session without the
    setting gets a fresh temporary folder, so that tests can run anywhere.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="starload-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/starload/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return the re-read result.

    A reliable checkpoint survives lost executors (unlike a local checkpoint), cuts the
    lineage, and stops the optimizer from re-running expensive expressions of ``df`` in the
    plans built on top of it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_once(df):
    """Write ``df`` once as Parquet under the shared folder and return it re-read.

    Like :func:`materialize`, for tables that grow with the plays: compressed columns take a
    fraction of the space of checkpointed rows, and later steps read only the columns they use.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def open_writers(spark: SparkSession, files: int):
    """Within this block, a task writes up to ``files`` partition folders at once.

    Otherwise Spark sorts all rows of a task by folder first, which spills when they are many.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread_small(df):
    """Spread ``df`` round-robin over all cores when it has fewer partitions than cores.

    Used before per-row CPU-heavy work (cleaning every string, parsing raw JSON) that has no
    shuffle of its own: a small input stored as one file would otherwise be processed by one
    task. A large input already has many partitions and is left as it lies.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
