"""Documents with equal texts, found through an extendible-hash index on shared files."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from haulwise.llm.tables import lower_ascii, saved, small_enough_to_broadcast

#: Stands for a missing doc_id, which ranks below all others.
NO_ID = -(1 << 63)
#: A bucket address is the leading bits of a key behind a 1, so it holds this many at most.
MOST_BITS = 62


def split_into_buckets(keys: DataFrame, capacity: int) -> DataFrame:
    """The bucket of every key: ``keys`` (key, size) becomes key and bucket.

    Buckets are addressed by the leading bits of the key.  The directory starts
    with as many addresses as would do if all were filled evenly.  While a
    bucket holds keys of more than ``capacity`` bytes, the directory doubles,
    and only the overfull buckets are split by the next bit.  A single key is
    never split.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    bits = min(MOST_BITS, max(1, math.ceil(math.log2(max(1, total / capacity)))))
    placed = None
    while True:
        address = F.lit(1 << bits) + F.shiftrightunsigned("key", 64 - bits)
        addressed = keys.withColumn("bucket", address)
        filled = addressed.groupBy("bucket").agg(F.sum("size").alias("filled"), F.count(F.lit(1)).alias("n_keys"))
        round_ = saved(addressed.join(filled, "bucket"), "index-directory")
        fits = (F.col("filled") <= capacity) | (F.col("n_keys") == 1) | F.lit(bits == MOST_BITS)
        done = round_.where(fits).select("key", "bucket")
        placed = done if placed is None else placed.unionByName(done)
        keys = round_.where(~fits).select("key", "size")
        if keys.isEmpty():
            return placed
        bits += 1


def _pages(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for all equal texts of a batch, with their number and largest id."""
    for part in parts:
        yield part.groupby(["bucket", "key", "words"], sort=False, as_index=False).agg(keep=("keep", "max"), n=("keep", "size"))


def _chains(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct texts of every key, one after the other; rows must come sorted by key.

    Only the chain of one key is in memory.  Its texts are compared in full.
    A text is passed on only where its key has others, as the key tells it
    apart otherwise.
    """
    columns = ["key", "words", "keep_id", "group_size"]
    chain, current = [], None
    for part in parts:
        done = []
        for key, words, keep, n in zip(part["key"], part["words"], part["keep"], part["n"]):
            if key != current:
                done += [(current, e[0] if len(chain) > 1 else None, e[1], e[2]) for e in chain]
                chain, current = [], key
            entry = next((e for e in chain if e[0] == words), None)
            if entry is None:
                chain.append([words, keep, n])
            else:
                entry[1:] = max(entry[1], keep), entry[2] + n
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame([(current, e[0] if len(chain) > 1 else None, e[1], e[2]) for e in chain], columns=columns)


def copy_groups(keyed: DataFrame, capacity: int) -> DataFrame:
    """One row per text that ``keyed`` (doc_id, key, words) holds more than once.

    Returns key, keep_id (the largest id), group_size, and words where several
    texts share the key, else null.  Texts whose key occurs once need no
    comparison.  All others are inserted: each task writes pages with one copy
    of every text it met, and then one task per bucket goes through its pages
    in key order.  So copies of a text are reduced to one a batch before they
    travel, however many there are.
    """
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("words")).alias("size"))
    repeated = saved(sizes.where("n > 1").select("key", "size"), "index-keys")
    buckets = small_enough_to_broadcast(saved(split_into_buckets(repeated, capacity), "index-buckets"), 1_000_000)
    rows = keyed.join(buckets, "key").select("bucket", "key", "words", F.coalesce("doc_id", F.lit(NO_ID)).alias("keep"))
    pages = saved(rows.mapInPandas(_pages, "bucket long, key long, words string, keep long, n long"), "index-pages")
    owned = pages.repartition("bucket").sortWithinPartitions("bucket", "key").drop("bucket")
    return saved(owned.mapInPandas(_chains, "key long, words string, keep_id long, group_size long"), "index-entries")


def mark_copies(docs: DataFrame, key: Column | None = None, capacity: int = 64 << 20) -> DataFrame:
    """Every row of ``docs`` with the document that stands for its text.

    Texts are equal if they are identical after lower-casing A to Z; null
    counts as empty.  Returns one row per row of ``docs``: doc_id, text,
    keep_id (the largest doc_id of equal texts), group_size (rows with that
    text) and kept (whether the row has that id).  Other columns are left out.

    A null doc_id stays only if all copies lack one.  Rows that repeat the id
    that stays are all kept.  An empty table gives an empty result.  ``key``
    is a 64-bit hash of the column ``words``; a poor one costs time, not
    correctness.  ``capacity`` is the size of an index bucket in bytes.
    """
    words = lower_ascii(F.coalesce("text", F.lit("")))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", words.alias("words"))
    keyed = keyed.withColumn("key", F.xxhash64("words") if key is None else key)
    groups = copy_groups(keyed.select("doc_id", "key", "words"), capacity)
    groups = small_enough_to_broadcast(groups.withColumnsRenamed({"key": "of_key", "words": "of_words"}), 1_000_000)
    same = (F.col("key") == F.col("of_key")) & (F.col("of_words").isNull() | (F.col("of_words") == F.col("words")))
    alone = F.col("of_key").isNull()
    keep = F.when(alone, F.col("doc_id")).when(F.col("keep_id") != NO_ID, F.col("keep_id"))
    return keyed.join(groups, same, "left").select(
        "doc_id", "text", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
