"""Splitting a corpus into shards of nearly equal bytes by a k-d tree over its metadata.

All rows start in one node. A node is split along the dimension in which its rows spread widest,
at the median weighted by bytes, until leaves reach the target size. Rows of one shard thus
resemble each other in their metadata. Only a few numbers per node reach the Spark driver: the
medians are found by histograms that Spark computes and narrows.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

BITS = 31            # of a row's place along a dimension; as many break ties
STEP = 12            # bits that one histogram settles
CLOSE = 0.0005       # share of a node's bytes up to which a cut may miss its median


def _medians(points: DataFrame, nodes: dict[int, tuple[int, int]]) -> dict[int, int]:
    """For each node (dimension, bytes): the code below which half of its bytes lie."""
    spark, cuts = points.sparkSession, {}
    open_nodes = {node: (axis, total, 0, 0) for node, (axis, total) in nodes.items()}
    left = 2 * BITS
    while open_nodes:
        step = min(STEP, left)
        left -= step
        rows = [(node, *state) for node, state in open_nodes.items()]
        known = spark.createDataFrame(rows, "node long, axis int, total long, prefix long, before long")
        code = F.element_at("codes", F.col("axis") + 1)
        by_bucket = (points.join(F.broadcast(known), "node")
                     .where(F.shiftright(code, left + step) == F.col("prefix"))
                     .groupBy("node", "total", "before", F.shiftright(code, left).alias("bucket"))
                     .agg(F.sum("size").alias("bytes")))
        running = F.col("before") + F.sum("bytes").over(Window.partitionBy("node").orderBy("bucket"))
        found = (by_bucket.withColumn("upto", running).where("2 * upto >= total")
                 .groupBy("node").agg(F.min(F.struct("bucket", "upto", "bytes", "total")).alias("m")))
        for row in found.collect():
            bucket, upto, size, total = row.m
            if left == 0 or size <= CLOSE * total:
                after = 2 * upto - total <= total - 2 * (upto - size)      # the nearer edge
                cuts[row.node] = (bucket + after) << left
                del open_nodes[row.node]
            else:
                open_nodes[row.node] = (open_nodes[row.node][0], total, bucket, upto - size)
    return cuts


def shard_by_metadata(rows: DataFrame, key: str, size: Column, dimensions: list[Column],
                      target_bytes: int | None = None, shards: int | None = None,
                      tie: Column | None = None) -> DataFrame:
    """``key``, ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``dimensions`` are numeric; nulls and NaN count as 0. Give the bytes a leaf should reach, or
    a power of two of ``shards``. Rows alike in a dimension stay together by ``tie`` (a hash,
    say of the text, to keep copies together) and are divided only where a cut falls among
    them, so that one value held by a third of all rows still gives equal shards. An empty
    table gives an empty result; fewer rows than shards leave some shards empty.
    """
    named = [F.coalesce(F.nanvl(d.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"d{k}")
             for k, d in enumerate(dimensions)]
    tie = F.xxhash64(key) if tie is None else F.xxhash64(tie)
    ties = F.shiftleft(F.pmod(tie, F.lit(1 << 16)), 15) + F.pmod(F.xxhash64(key), F.lit(1 << 15))
    plain = rows.select(F.col(key), size.cast("long").alias("size"), ties.alias("tie"), *named)
    count = len(dimensions)
    edges = plain.agg(F.sum("size").alias("bytes"), *(f(f"d{k}").alias(f"{n}{k}") for k in range(count)
                                                      for n, f in (("low", F.min), ("high", F.max)))).first()
    if shards is None:
        shards = 2 ** max(0, ceil(log2(max(1, (edges.bytes or 0) / target_bytes)) - 0.5))

    def code(k: int) -> Column:
        low, high = edges[f"low{k}"] or 0.0, edges[f"high{k}"] or 0.0
        place = (F.col(f"d{k}") - low) / ((high - low) or 1.0) * ((1 << BITS) - 1)
        return F.shiftleft(place.cast("long"), BITS) + F.col("tie")

    points = materialize(plain.select(key, "size", F.array(*map(code, range(count))).alias("codes"))
                         .withColumn("part", F.spark_partition_id()))
    placed = points.withColumn("node", F.lit(0).cast("long"))
    for _ in range(int(log2(shards))):
        spread = [(F.max(F.col("codes")[k]) - F.min(F.col("codes")[k])).alias(f"w{k}") for k in range(count)]
        nodes = {}
        for row in placed.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect():
            widths = [row[f"w{k}"] for k in range(count)]
            nodes[row.node] = (widths.index(max(widths)), row.bytes)
        if not nodes:
            break
        cuts = [(node, nodes[node][0], cut) for node, cut in _medians(placed, nodes).items()]
        splits = placed.sparkSession.createDataFrame(cuts, "node long, axis int, cut long")
        upper = (F.element_at("codes", F.col("axis") + 1) >= F.col("cut")).cast("long")
        placed = (placed.join(F.broadcast(splits), "node")
                  .select(key, "size", "codes", "part", (F.col("node") * 2 + upper).alias("node")))
    # Rows are numbered within each input partition, after those of the partitions before.
    before = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("node", "part").agg(F.count("*").alias("n"))
             .select("node", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("node", "part").orderBy(key))
    return (placed.withColumn("place", place).join(first, ["node", "part"])
            .select(key, "size", F.col("node").cast("int").alias("shard"),
                    (F.col("first") + F.col("place") - 1).alias("slot")))


def metadata_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the corpus with nearly equal bytes, close in language and length."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    crc = F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0))
    rows = docs.select(F.struct("doc_id", crc.alias("crc")).alias("row"), size.alias("bytes"), "lang")
    placed = shard_by_metadata(rows, "row", F.col("bytes"), [F.log2(F.col("bytes")), F.crc32(F.col("lang"))],
                               shards=8, tie=F.col("row.crc"))
    return placed.select("row.doc_id", "size", F.col("row.crc").alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
