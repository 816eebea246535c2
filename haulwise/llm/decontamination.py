"""Documents that hold benchmark items, found by item-sized windows around common shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from haulwise.llm.tables import document_key, packed, saved, small_enough_to_broadcast

#: Words in a shingle.
WIDTH = 5


def _words(text: Column) -> Column:
    """Lower-cased words of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingle_hashes(words: str) -> Column:
    parts = ", ".join(f"{words}[i + {k}]" for k in range(WIDTH))
    return F.expr(f"if(size({words}) < {WIDTH}, array(), transform(sequence(0, size({words}) - {WIDTH}), i -> xxhash64({parts})))")


def _weighted_shingles(words: str) -> Column:
    """Distinct shingles with their length in characters as weight: long words tell more than short ones."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(WIDTH))
    return F.expr(
        f"array_distinct(transform(sequence(0, size({words}) - {WIDTH}), i -> struct(xxhash64({parts}) as h, length(concat({parts})) as w)))"
    )


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold ``items`` (item_id, text), exactly or nearly.

    A window can resemble an item only if it shares a shingle of five words
    with it.  So windows are laid where a shared shingle stands, each as long
    as the item and placed as the shingle is in the item.  Each window is
    compared exactly with the item that laid it: the weight of common shingles
    over that of all shingles must reach ``threshold``.

    Returns item (a key of id and text), doc_id, item_id, first_word, n_words
    and similarity: the best window for each document and benchmark item.
    Case and punctuation do not count.  Null and empty texts match nothing,
    nor do items of fewer than five words.  Repeated documents give one row,
    repeated items one each per item_id.
    """
    items = items.select("item_id", _words(F.col("text")).alias("item_words")).where(F.size("item_words") >= WIDTH).distinct()
    items = saved(items.withColumn("item_key", F.xxhash64("item_words")).withColumn("_theirs", _weighted_shingles("item_words")), "benchmark-items")
    # where shingles stand in each item; items with the same words lay the same windows
    places = items.select("item_key", F.size("item_words").alias("n_words"), F.posexplode_outer(_shingle_hashes("item_words")).alias("offset", "shingle"))
    places = small_enough_to_broadcast(saved(places.distinct(), "benchmark-shingles"), 2_000_000)

    keyed = docs.select(document_key().alias("item"), "doc_id", _words(F.col("text")).alias("words"))
    first_word = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("n_words")))
    found = (
        keyed.select("item", F.size("words").alias("n"), _shingle_hashes("words").alias("hashes"))
        # outer: else Spark would filter on the hashes below, and compute them there once more for every word
        .select("item", "n", F.posexplode_outer("hashes").alias("at", "shingle"))
        .join(places, "shingle")
        .select("item", first_word.alias("first_word"), "n_words", "item_key")
        .groupBy("item")
        .agg(F.collect_set(F.struct("first_word", "n_words", "item_key")).alias("windows"))
    )
    windows = (
        keyed.join(saved(found, "benchmark-windows"), "item").dropDuplicates(["item"])
        .select("item", "doc_id", "words", F.explode("windows").alias("window"))
        .select("item", "doc_id", "window.*", F.slice("words", F.col("window.first_word") + 1, F.col("window.n_words")).alias("words"))
        .withColumn("_own", _weighted_shingles("words"))
    )
    weight = lambda shingles: F.aggregate(shingles, F.lit(0), lambda a, s: a + s["w"])
    return (
        windows.join(small_enough_to_broadcast(items.select("item_id", "item_key", "_theirs"), 100_000), "item_key")
        .withColumn("_common", weight(F.array_intersect("_own", "_theirs")))
        .withColumn("similarity", F.col("_common") / (weight(F.col("_own")) + weight(F.col("_theirs")) - F.col("_common")))
        .where(F.col("similarity") >= threshold)
        .groupBy("item", "doc_id", "item_id")
        .agg(F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word"))).alias("best"))
        .select("item", "doc_id", "item_id", "best.*")
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = benchmark_matches(docs, items).select("item").distinct()
    return packed(docs).join(held, "item", "left_anti").select("row.*")
