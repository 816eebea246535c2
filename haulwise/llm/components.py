"""Groups of linked items at any size: connected components, and exact links in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from haulwise.llm import shingles
from haulwise.llm.tables import saved

#: Sets of one group are compared in blocks of about this many.
BLOCK = 128
#: Buckets are split by further tokens down to this size, if they can be.
BUCKET = 64
#: Signatures of one bucket are compared in blocks of about this many.
SIGNATURES = 1024

#: Hashes of the elements of texts one after the other, and how many each text has.
Shingles = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``item`` and ``component`` (the lowest item) for each end of the ``edges`` (a, b).

    Distributed union-find: in turn, every item links its larger neighbours to
    its smallest one, then its smaller neighbours, until all point straight at the
    lowest item of their component.
    Minima are combined before the shuffle and joined back, so an item with
    very many neighbours does not gather them in one task.
    """
    edges = saved(_downward(edges), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = _downward(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        near = edges.join(lowest, "a")
        edges = saved(_downward(lowest.toDF("a", "b").unionByName(near.select(F.col("b").alias("a"), F.col("m").alias("b")))), "links")
    # every item now points to the lowest of its component
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
    )


def _settled(edges: DataFrame) -> bool:
    """Whether each larger end has one edge only, and no edge leads on from a smaller end."""
    ends = edges.select(F.col("a").alias("item"), F.lit(1).alias("down")).unionByName(edges.select(F.col("b").alias("item"), F.lit(0).alias("down")))
    onward = ends.groupBy("item").agg(F.sum("down").alias("n"), F.min("down").alias("least")).where("n > 1 or n = 1 and least = 0")
    return onward.isEmpty()


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end to its smaller; no loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def candidate_links(buckets: DataFrame, signatures: DataFrame, threshold: float, functions: int) -> DataFrame:
    """Links (a, b) between items of a bucket whose signatures agree nearly as often as ``threshold``.

    ``buckets`` has bucket, item and the bucket's size n; ``signatures`` has
    item and signature (two bytes per hash function).  All items of a bucket
    are compared with each other.  A large one is cut into blocks by a hash of
    the items, and each pair of blocks is a unit of work of bounded size.
    """
    blocks = F.ceil(F.col("n") / SIGNATURES).cast("int")
    block = F.pmod(F.xxhash64("item"), blocks).cast("int")
    units = (
        buckets.select("bucket", "item", blocks.alias("blocks"), block.alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"))
        # a block that meets another one is compared in itself there, too
        .where("blocks = 1 or block <> partner")
        .select("bucket", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "item")
    )
    # an estimate is rarely more than four deviations too low
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / functions)
    keys = ["bucket", "low", "high"]
    return (
        units.join(signatures, "item")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "item")
        .mapInPandas(lambda parts: _agreeing(parts, keys, least, functions), "a long, b long")
    )


def _agreeing(parts: Iterator[pd.DataFrame], keys: list[str], least: float, functions: int) -> Iterator[pd.DataFrame]:
    """Compares all pairs of each unit, those of many units at a time.

    A pair that earlier links already connect is not reported again.
    """
    for piece, bucket in shingles.whole_groups(parts, keys):
        signs = np.frombuffer(b"".join(piece["signature"]), np.uint16).reshape(len(piece), functions)
        item = piece["item"].to_numpy()
        label, low = np.arange(len(piece)), np.arange(len(piece))
        for apart in range(1, int(np.bincount(bucket).max())):
            low = low[: np.searchsorted(low, len(piece) - apart)]
            low = low[bucket[low] == bucket[low + apart]]
            fresh = low[label[low] != label[low + apart]]
            fresh = fresh[(signs[fresh] == signs[fresh + apart]).mean(axis=1) >= least]
            if len(fresh):
                shingles.join_groups(label, fresh, fresh + apart)
                yield pd.DataFrame({"a": item[fresh], "b": item[fresh + apart]})


def exact_links(members: DataFrame, shingle: Shingles, threshold: float) -> DataFrame:
    """Compares all texts of a group: ``item``, ``near`` and ``n_links``, in parts.

    ``members`` has group, item and text.  Texts are compared as sets of what
    ``shingle`` makes of them; they travel as text, which is several times
    smaller than the hashes.  A group is cut into blocks by a hash of its
    items, and each pair of blocks is a unit of work of bounded size.  Every
    item gets one row per unit: the number of texts there with a Jaccard similarity of ``threshold``
    or more, and one item that it is connected with through them.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks")).where("n_blocks > 0")
    block = F.pmod(F.xxhash64("item"), F.col("n_blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), (F.col("n_blocks") - 1).cast("int")))
    units = (
        members.join(blocks, "group")
        .withColumn("block", block)
        .withColumn("partner", partner)
        .select("group", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "block", "item", "text")
    )
    keys = ["group", "low", "high"]
    return (
        units.repartition(*keys)
        .sortWithinPartitions(*keys, "item")
        .mapInPandas(lambda parts: _compared(parts, keys, shingle, threshold), "item long, near long, n_links long")
    )


def _compared(parts: Iterator[pd.DataFrame], keys: list[str], shingle: Shingles, threshold: float) -> Iterator[pd.DataFrame]:
    for piece, unit in shingles.whole_groups(parts, keys):
        item, block, text = (piece[k].to_numpy() for k in ("item", "block", "text"))
        inside = (piece["low"] == piece["high"]).to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(np.diff(unit)) + 1, [len(piece)]))
        near, n_links = item.copy(), np.zeros(len(piece), np.int64)
        found = np.zeros(len(piece), bool)
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a < 2:
                continue
            sets = [np.unique(own) for some in shingles.stretches(text[a:b]) for own in shingles.split(*shingle(some))]
            links = shingles.linked(sets, threshold)
            found[a:b] = links.any(axis=1)
            if found[a:b].any():
                near[a:b] = item[a:b][shingles.local_groups(links)]
                # links inside a block are counted where the block meets itself
                n_links[a:b] = (links if inside[a] else links & (block[a:b, None] != block[None, a:b])).sum(axis=1)
        yield pd.DataFrame({"item": item, "near": near, "n_links": n_links})[found]
