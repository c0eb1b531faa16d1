"""The song search behind recommendations finds what scoring every song finds."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from starload.plans import recommend


def test_top_songs_equal_scoring_every_song(spark, monkeypatch):
    monkeypatch.setattr(recommend, "LEADERS", 20)
    monkeypatch.setattr(recommend, "CELL_USERS", 25)
    plays = spark.range(6000).select(                       # made up for the test
        (F.col("id") % 60 + 1).cast("int").alias("user_id"),
        (F.pmod(F.xxhash64("id"), F.lit(400)) * F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) / 4 + 1).cast("int").alias("place"))
    known = plays.groupBy("user_id", "place").agg(F.count("*").cast("float").alias("n"))
    model = ALS(rank=6, maxIter=3, seed=1, implicitPrefs=True, userCol="user_id", itemCol="place", ratingCol="n").fit(known)
    users, songs = ({r.id: r.features for r in rows.collect()} for rows in (model.userFactors, model.itemFactors))
    found = recommend.top_songs(model, 8).groupBy("user_id").agg(F.collect_list("place").alias("places")).collect()
    assert {r.user_id for r in found} == set(users)
    for row in found:
        score = {song: sum(a * b for a, b in zip(users[row.user_id], factors)) for song, factors in songs.items()}
        assert set(row.places) == set(sorted(score, key=lambda song: (-score[song], song))[:8])
