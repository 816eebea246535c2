"""Joining documents that share most of their word sequences, by chosen paths."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from haulwise.llm import shingles
from haulwise.llm.components import BUCKET, candidate_links, connected_components, exact_links
from haulwise.llm.tables import document_key, packed, saved, small_enough_to_broadcast

#: Hash functions of a signature.
FUNCTIONS = 128
#: Splits of a bucket at most; what is still large then holds near copies.
DEPTH = 5


def runs_for(threshold: float, recall: float) -> int:
    """Independent runs after which a pair at ``threshold`` that every split tries has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))


def _signed(parts: Iterator[pd.DataFrame], width: int, runs: int) -> Iterator[pd.DataFrame]:
    """Signatures, and for each run the tokens that the document follows down its path; null for texts without words."""
    rng = np.random.default_rng(5)
    paths = np.array([rng.permutation(FUNCTIONS)[:DEPTH] for _ in range(runs)])
    for part in parts:
        first = 0
        for texts in shingles.stretches(part["text"].tolist()):
            hashes, counts = shingles.word_shingles(texts, width)
            found = shingles.signatures(hashes, counts, FUNCTIONS)
            followed = found[:, paths.ravel()].astype(np.uint32)
            own = part.iloc[first : first + len(texts)][["item", "doc_id", "words"]].reset_index(drop=True)
            first += len(texts)
            full = np.flatnonzero(counts > 0)
            own["signature"] = pd.Series([x.tobytes() for x in found.astype(np.uint16)], full, object)
            own["tokens"] = pd.Series([x.tobytes() for x in followed], full, object)
            yield own.replace({np.nan: None})


def path_candidates(signed: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Links (a, b) between items whose signatures agree nearly as often as ``threshold``.

    In each run all items start in one bucket.  A bucket is split by the next
    token of its items' paths until it has at most ``BUCKET`` items.  Only
    items of the same bucket are compared.
    """
    token = lambda place: F.substring("tokens", 4 * place + 1, 4)
    start = signed.select("item", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "tokens")
    rest = start.select("item", "run", F.xxhash64("run", token(F.col("run") * DEPTH)).alias("bucket"))
    buckets = None
    for depth in range(1, DEPTH + 1):
        rest = saved(rest, "path-split")
        sizes = rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        met = saved(rest.join(sizes, "bucket"), "path-buckets")
        small = met if depth == DEPTH else met.where(F.col("n") <= BUCKET)
        buckets = small if buckets is None else buckets.unionByName(small)
        rest = met.where(F.col("n") > BUCKET).select("item", "run", "bucket").join(signed.select("item", "tokens"), "item")
        rest = rest.select("item", "run", F.xxhash64("bucket", token(F.col("run") * DEPTH + depth)).alias("bucket"))
    return candidate_links(buckets, signed.select("item", "signature"), threshold, FUNCTIONS)


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    The sets compared hold all sequences of ``width`` words, lower-cased.
    Texts with the same words are one text: its copies are not compared with
    each other.  Distinct texts meet in the buckets of repeated chosen-path
    runs.  Those that agree closely there are then compared exactly, all with
    all of their candidate group, so a link is found even where two texts met
    only through a third.

    Returns one row per row of ``docs``: item (a key of id and text), doc_id,
    copy_of (lowest doc_id with the same words), group_id (lowest doc_id of
    the linked group), n_links (other texts that its text is linked with) and
    group_key, which tells groups apart whose lowest doc_id is equal or null.
    A text of fewer than ``width`` words has one sequence of all of them.
    Null, empty and blank texts are linked with nothing and form no group.
    A null doc_id comes last among the ids of a group.
    """
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    keyed = docs.select("doc_id", document_key().alias("item"), F.lower("text").alias("text"))
    # a text without words is equal to itself only
    keyed = keyed.withColumn("words", F.when(plain == "", F.xxhash64("item", F.lit("blank"))).otherwise(F.xxhash64(plain)))
    runs = runs_for(threshold, recall)
    # ids travel as text, which keeps null and large numbers as they are
    texts = keyed.select("item", F.col("doc_id").cast("string").alias("doc_id"), "words", "text")
    every = saved(
        texts.mapInPandas(
            lambda parts: _signed(parts, width, runs), "item long, doc_id string, words long, signature binary, tokens binary"
        ),
        "signatures",
    )
    signed = every.where("signature is not null")
    first = signed.groupBy("words").agg(F.min("item").alias("item"))
    distinct = saved(signed.join(first, ["words", "item"], "left_semi").dropDuplicates(["item"]), "distinct-texts")
    near = connected_components(path_candidates(distinct, runs, threshold))
    near = near.select("item", F.col("component").alias("group"))
    # candidates are few next to all texts, which then need not move
    members = keyed.join(small_enough_to_broadcast(saved(near, "candidates"), 2_000_000), "item").dropDuplicates(["item"]).select("group", "item", "text")
    members = saved(members, "compared-texts")
    found = saved(exact_links(members, lambda texts: shingles.word_shingles(texts, width), threshold), "exact-links")
    groups = connected_components(found.select(F.col("item").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    per_text = first.join(groups, "item").join(counts, "item").select("words", "component", "n_links")
    rows = every.select("item", F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "words")
    return with_lowest_ids(saved(rows.join(per_text, "words", "left"), "linked-texts"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are similar to one with a lower doc_id.

    Of repeated rows one stays.  Documents linked with nothing all stay, as do
    those without words.
    """
    found = similar_documents(docs)
    lead = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "item"))
    kept = found.groupBy("group_key").agg(lead.alias("lead")).select("lead.item")
    repeated = found.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("item")
    kept = kept.join(repeated.withColumn("repeated", F.lit(True)), "item", "left")
    stay = packed(docs).join(kept, "item")
    once = stay.where("repeated is null")
    return once.unionByName(stay.where("repeated").dropDuplicates(["item"])).select("row.*")


def with_lowest_ids(rows: DataFrame) -> DataFrame:
    """Names copies and groups by their lowest doc_id."""
    copies = rows.groupBy("words").agg(F.min("doc_id").alias("copy_of"), F.min("component").alias("component"))
    groups = copies.where("component is not null").groupBy("component").agg(F.min("copy_of").alias("group_id"))
    return (
        rows.select("item", "doc_id", "words", "component", "n_links")
        .join(copies.select("words", "copy_of"), "words")
        .join(groups, "component", "left")
        .select(
            "item", "doc_id", "copy_of", F.coalesce("group_id", "copy_of").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "words").alias("group_key"),
        )
    )
