"""What a job writes, reads at once or holds stays small as its tables grow."""

from pyspark.sql import functions as F

from starload.plans import approx, loads


def test_delimited_export_is_split_into_files_of_bounded_rows(spark, scratch_dir):
    rows = spark.range(0, 250, numPartitions=1).select(     # made up for the test
        F.col("id").cast("string").alias("a"), F.concat(F.lit("x\n|"), "id").alias("b"))
    loads.export_delimited(rows, f"{scratch_dir}/out", file_rows=100)
    back = loads.load_delimited(spark, f"{scratch_dir}/out", rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
    assert len(back.inputFiles()) == 3


def test_session_quantiles_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(approx, "TASK_ROWS", 10)
    log = spark.range(300).select(                          # made up for the test; every row comes twice
        (F.col("id") % 50).cast("int").alias("sessionId"), F.lit("f").alias("source_file"),
        (F.col("id") % 150).cast("int").alias("line_no"), (F.col("id") % 150 * 60000).alias("ts"),
        F.lit("NextSong").alias("page"), F.lit("free").alias("level"))
    found = approx.approx_session_length_quantiles(log)
    assert found.first()[:4] == ("free", 50, 3.0, 3.0)
    assert "hashpartitioning(sessionId" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 30)" in plan
