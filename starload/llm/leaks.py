"""Finding documents that contain passages of a benchmark, even with some words replaced.

A spaced seed is a hash of the words at fixed places of a short window; the places left out may
hold any word. Several masks leave out different places, so a passage with scattered
substitutions still has windows that some mask matches. Seeds of benchmark items are joined
with those of all documents, without the texts. At each hit the item is then laid against the
document and compared word by word. Stretches that agree are added up, also across words inserted or left out between
them, so a long part of an item is found as well. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize
from ..sources.tables import read_table
from .tables import documents

# 1: the word counts; 0: any word may stand there. Every mask starts and ends with 1.
# With four words to agree, chosen for most finds where up to 40 % of 13 to 20 words are replaced.
MASKS = ("11101", "1010011", "100111", "10001011", "1101001", "1111")
SHORTEST = 8              # words of an item that is still found with some of them replaced
LEAST_SHARE = 0.6         # of an item's words that must agree in their places
FEWEST = 4                # words of an item that is looked for inside of texts
STRETCH = 13              # words of an item that are a leak without the rest of it
DENSE = 5                 # equal words that make a stretch if they lie close enough


def word_codes(text: Column | str) -> Column:
    """A 64-bit hash of each word of a text in lower case, in order."""
    words = F.array_remove(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame) -> DataFrame:
    """Every seed of ``codes``, with the place of its window."""
    def seed(mask: str) -> Column:
        places = [F.get("codes", F.col("at") + k) for k, on in enumerate(mask) if on == "1"]
        return F.when(F.col("at") + len(mask) <= F.size("codes"), F.xxhash64(F.lit(mask), *places))

    least = min(map(len, MASKS))
    windows = F.when(F.size("codes") >= least, F.sequence(F.lit(0), F.size("codes") - least))
    return (rows.withColumn("at", F.explode(windows))
            .withColumn("seed", F.explode(F.array(*map(seed, MASKS)))))


def _needed(least_share: float) -> Column:
    """The words of an item that must agree: all of a short one."""
    return F.when(F.col("n_words") < SHORTEST, F.col("n_words")).otherwise(least_share * F.col("n_words"))


def _stretches(least_share: float) -> Column:
    """The item's places in stretches where any ``DENSE`` equal words in a row lie close enough.

    They include the replaced words between them. A placement that agrees over the whole item
    counts with all its equal words, however they are spread.
    """
    equal = F.col("equal")
    starts = F.when(F.size(equal) >= DENSE, F.sequence(F.lit(0), F.size(equal) - DENSE)).otherwise(F.array().cast("array<int>"))
    close = F.filter(starts, lambda k: (F.get(equal, k + DENSE - 1) - F.get(equal, k) + 1) * least_share <= DENSE)
    dense = F.flatten(F.transform(close, lambda k: F.sequence(F.get(equal, k), F.get(equal, k + DENSE - 1))))
    whole = F.when(F.size(equal) >= _needed(least_share), equal).otherwise(F.array().cast("array<int>"))
    return F.array_union(dense, whole)


def find_leaks(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold benchmark items or long parts of them: doc_id, item_id, n_words and n_equal.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A pair
    is returned once, if stretches of ``STRETCH`` or more of the item's ``n_words`` are found, or
    ``least_share`` of all its words. In a stretch about ``least_share`` of the words must agree.
    Stretches add up when words were inserted or left out between them, up to the item's length;
    ``n_equal`` counts the item's words that agree in them. Case and white space do not matter.

    An item under eight words must occur unchanged, and one under four words, which many texts
    hold by chance, must be the whole document. Null and empty texts contain nothing, equal items
    are each reported, and documents without an id are left out.
    """
    coded = items.select("item_id", word_codes("text").alias("codes")).where("size(codes) > 0")
    wanted = broadcast_if_small(coded.withColumn("item", F.monotonically_increasing_id()))
    seeds = broadcast_if_small(_seeds(wanted.select("item", "codes")).where("seed IS NOT NULL")
                               .select("seed", "item", F.col("at").alias("item_at")))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    hits = (_seeds(texts.select("doc_id", word_codes("text").alias("codes"))).select("doc_id", "at", "seed")
            .join(seeds, "seed").select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("start")).distinct())
    # Only texts with hits are hashed again, and they stay where they lie while the hits are few.
    hits = broadcast_if_small(hits)
    found = (texts.join(hits, "doc_id", "left_semi").select("doc_id", word_codes("text").alias("codes"))
             .join(hits, "doc_id").join(wanted.select("item", "item_id", F.col("codes").alias("words")), "item"))
    start = F.col("start")
    # The document's words under the item; words before the document's start count as missing.
    under = F.concat(F.array_repeat(F.lit(None).cast("long"), F.greatest(-start, F.lit(0))),
                     F.slice("codes", F.greatest(start, F.lit(0)) + 1, F.size("words")))
    same = F.zip_with("words", under, lambda a, b: a == b)
    equal = F.array_compact(F.transform(same, lambda agrees, k: F.when(agrees, k)))
    placed = materialize(found.select("doc_id", "item", "item_id", F.size("words").alias("n_words"),
                                      "start", equal.alias("equal")).distinct())
    # Placements whose starts differ by more than the item's length are separate finds.
    pair = ["doc_id", "item", "item_id", "n_words"]
    in_order = Window.partitionBy(*pair).orderBy("start")
    apart = F.col("start") - F.lag("start").over(in_order) > F.col("n_words")
    long_enough = (placed.withColumn("places", _stretches(least_share)).where(F.size("places") > 0)
            .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("find", F.sum("apart").over(in_order))
            .select(*pair, "find", "equal", F.explode("places").alias("place"))
            .groupBy(*pair, "find", "place").agg(F.max(F.array_contains("equal", F.col("place"))).alias("same"))
            .groupBy(*pair, "find").agg(F.count("*").alias("n_places"), F.count_if("same").cast("int").alias("n_equal"))
            .where((F.col("n_places") >= STRETCH) | (F.col("n_equal") >= _needed(least_share)))
            .groupBy(*pair).agg(F.max("n_equal").alias("n_equal")).drop("item"))
    tiny = wanted.where(F.size("codes") < FEWEST)
    if tiny.isEmpty():
        return long_enough
    n_words = F.size("codes")
    return long_enough.union(
        texts.withColumn("codes", word_codes("text")).where(n_words < FEWEST).join(tiny, "codes")
        .select("doc_id", "item_id", n_words.alias("n_words"), n_words.alias("n_equal")).distinct())


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus documents that contain benchmark items, with the words that agree."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
