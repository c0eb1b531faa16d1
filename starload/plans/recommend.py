"""Recommending catalog songs to listeners, learned from what all listeners play."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize, new_run_dir
from .feeds import Feeds

SONGS = 10               # recommended to each listener
RANK = 16                # numbers that describe a listener or a song in the model
ROUNDS = 8
SEED = 7
LEADERS = 2000           # popular songs whose scores set the mark that other songs must reach
CELL_USERS = 50_000      # about as many listeners are scored against a cell at once
SLICE = 1000

log = logging.getLogger(__name__)


def _by_popularity(heard: DataFrame) -> DataFrame:
    """``song_id`` and ``place``: 1 for the song with most listeners, gapless, ties by song id.

    Songs are sorted in ranges, and each range counts on from those before it.
    """
    songs = (heard.groupBy("song_id").agg(F.count("*").alias("listeners"))
             .repartitionByRange(F.desc("listeners"), "song_id").withColumn("part", F.spark_partition_id()))
    songs = materialize(songs)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (songs.groupBy("part").agg(F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("listeners"), "song_id"))
    return songs.withColumn("within", within).join(F.broadcast(first), "part").select(
        "song_id", (F.col("first") + F.col("within")).cast("int").alias("place"))


def _matrix(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype("float64")


def top_songs(model: ALSModel, n: int) -> DataFrame:
    """The ``n`` songs with the highest scores for every listener: user_id and place.

    All songs count, but few are scored: songs with similar factors share a cell, and a cell is
    left out for a listener when even the best score possible in it (that of its centre, plus its
    radius times the length of the listener's factors) is below their ``n``-th best score among
    popular songs. Any songs can be centres; they steer the search and not its result.
    """
    songs = model.itemFactors
    n_cells = 2 * isqrt(songs.count())
    centres = _matrix(songs.orderBy(F.xxhash64("id")).limit(n_cells).select("features").toPandas()["features"])

    def place_in_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start:start + SLICE]
                factors = _matrix(part["features"])
                cell = ((centres ** 2).sum(axis=1) - 2 * factors @ centres.T).argmin(axis=1)
                yield part.assign(cell=cell, distance=np.linalg.norm(factors - centres[cell], axis=1))

    songs = materialize(songs.mapInPandas(place_in_cells, "id int, features array<float>, cell int, distance double"))
    cells = songs.groupBy("cell").agg(F.max("distance").alias("radius")).toPandas()
    numbers, radius = cells["cell"].to_numpy(), cells["radius"].to_numpy()
    leaders = _matrix(songs.where(F.col("id") <= max(LEADERS, n)).select("features").toPandas()["features"])

    def choose_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start:start + SLICE]
                factors = _matrix(part["features"])
                length = np.linalg.norm(factors, axis=1)
                mark = np.full(len(part), -np.inf)
                if len(leaders) >= n:
                    mark = np.partition(factors @ leaders.T, -n, axis=1)[:, -n]
                    mark -= 1e-9 * (1 + np.abs(mark))        # rounding must not drop a song
                user, cell = np.nonzero(factors @ centres[numbers].T + length[:, None] * radius >= mark[:, None])
                yield part.iloc[user].assign(mark=mark[user], cell=numbers[cell])

    def score(listeners: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "place": [], "score": []})]
        if len(listeners) and len(cell):
            factors, places = _matrix(cell["features"]).T, cell["id"].to_numpy()
            for start in range(0, len(listeners), SLICE):
                part = listeners.iloc[start:start + SLICE]
                scores = _matrix(part["features"]) @ factors
                least = part["mark"].to_numpy()
                if len(places) > n:
                    least = np.maximum(least, np.partition(scores, -n, axis=1)[:, -n])
                user, song = np.nonzero(scores >= least[:, None])
                found.append(pd.DataFrame({"user_id": part["id"].to_numpy()[user], "place": places[song],
                                           "score": scores[user, song]}))
        return pd.concat(found)

    users = model.userFactors
    parts = ceil(users.count() / CELL_USERS)
    wanted = (users.mapInPandas(choose_cells, "id int, features array<float>, mark double, cell int")
              .withColumn("part", F.pmod(F.hash("id"), F.lit(parts))))
    offered = songs.select("id", "features", "cell", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    scored = (wanted.groupBy("cell", "part").cogroup(offered.groupBy("cell", "part"))
              .applyInPandas(score, "user_id int, place int, score double"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "place"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("user_id", "place")


def recommend_songs(plays: DataFrame, k: int = SONGS) -> DataFrame:
    """``k`` songs for every listener that they have not played: user_id, rank, song_id and score.

    ``plays`` has user_id and song_id; rows without one of them or of user 0 are ignored.
    Alternating least squares learn from how often each listener played each song. The model
    proposes songs, and the most popular ones complete the lists of listeners who know most of
    these; all are ranked by the model's score. A list is shorter than ``k`` only when no other
    songs are left.
    """
    heard = materialize(plays.where("song_id IS NOT NULL AND user_id <> 0")
                        .groupBy("user_id", "song_id").agg(F.count("*").cast("float").alias("n")))
    if heard.isEmpty():
        return plays.sparkSession.createDataFrame([], "user_id int, rank int, song_id string, score double")
    songs = materialize(_by_popularity(heard))
    known = materialize(heard.join(broadcast_if_small(songs), "song_id").select("user_id", "place", "n"))
    model = ALS(rank=RANK, maxIter=ROUNDS, seed=SEED, implicitPrefs=True, userCol="user_id", itemCol="place",
                ratingCol="n", checkpointInterval=4).fit(known)
    proposed = materialize(top_songs(model, 3 * k).join(known, ["user_id", "place"], "left_anti"))
    # Whoever has k new songs among the best needs no others. For the rest, among the first k + n
    # songs are k that a listener of n songs has not played.
    served = proposed.groupBy("user_id").count().where(F.col("count") >= k)
    popular = (known.groupBy("user_id").agg(F.count("*").alias("n")).join(served, "user_id", "left_anti")
               .select("user_id", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
               .join(known, ["user_id", "place"], "left_anti"))
    new = proposed.union(popular).distinct()
    # Listeners and songs have a factor each, and a place beyond the last song has none.
    scored = model.transform(new).where(~F.isnan("prediction"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), "place"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return (best.join(broadcast_if_small(songs), "place")
            .select("user_id", "rank", "song_id", F.col("prediction").cast("double").alias("score")))


def found_share(plays: DataFrame, k: int = SONGS) -> DataFrame:
    """How well songs are recommended: one row with n_listeners, found and by_chance.

    For every listener of two or more songs, the song that they came to last (by start_time of
    its first play, ties by id) is hidden. ``found`` is the share of these songs in the lists
    learned from the rest, ``by_chance`` the share that ``k`` random unplayed songs would hold.
    """
    plays = materialize(plays.where("song_id IS NOT NULL AND user_id <> 0").select("user_id", "song_id", "start_time"))
    firsts = plays.groupBy("user_id", "song_id").agg(F.min("start_time").alias("first"))
    hidden = materialize(firsts.groupBy("user_id").agg(F.max(F.struct("first", "song_id")).alias("last"), F.count("*").alias("n"))
                         .where("n > 1").select("user_id", F.col("last.song_id").alias("song_id"), "n"))
    rest = materialize(plays.join(broadcast_if_small(hidden), ["user_id", "song_id"], "left_anti"))
    lists = recommend_songs(rest, k).select("user_id", "song_id", F.lit(1).alias("hit"))
    n_songs = rest.select(F.countDistinct("song_id")).first()[0]
    chance = F.least(F.lit(1.0), k / F.greatest(n_songs - F.col("n") + 1, F.lit(1)))
    return (hidden.join(lists, ["user_id", "song_id"], "left")
            .agg(F.count("*").alias("n_listeners"), F.avg(F.coalesce("hit", F.lit(0))).alias("found"), F.avg(chance).alias("by_chance")))


def recommend_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for every listener; how well the model finds hidden songs is written apart and logged."""
    plays = materialize(Feeds(spark, data_dir).fact().select("user_id", "song_id", "start_time"))
    report = f"{new_run_dir(spark, 'recommend')}/found_share"
    found_share(plays).write.parquet(report)
    log.info("share of hidden songs found, in %s: %s", report, spark.read.parquet(report).first())
    return recommend_songs(plays)
