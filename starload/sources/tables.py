"""Reading the input tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with the fixed schema when the table has one.

    Reading with a declared schema skips inference and keeps types stable across files; the
    projections and filters of later steps reach the Parquet scan.
    """
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int = 1000) -> DataFrame:
    """The files of a table as a stream, in micro-batches of up to ``files_per_batch`` files."""
    path = table_path(data_dir, name)
    reader = (spark.readStream.schema(INPUT_SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_batch))
    files = read_table(spark, data_dir, name).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        # A stream reads folders; a table in one file is picked out of its folder by name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
