"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from haulwise.llm.tables import saved, word_count

#: Each source's documents are ranked within this many slices of the rank.
SLICES = 4096


def water_fill(sources: DataFrame, budget_ratio: float, max_copies: int) -> DataFrame:
    """Adds ``target``: the words that each source contributes to the mix.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    All sources share ``budget_ratio`` times the total size by weight.  No
    target exceeds ``max_copies`` times its source's size; the excess goes to
    the other sources by weight.  With sources ordered by the level at which
    they fill up, the common level follows from two running sums.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        (budget_ratio * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward)
    )
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        # the first source that does not fill up has the highest such level, and fixes it for all
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .drop("cap", "full_at", "level")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    preference: Column | None = None,
    budget_ratio: float = 1.5,
    max_copies: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    ``weights`` holds ``source`` and ``weight`` (over 0), one row per source; null is a
    source of its own.  ``preference`` (over 0, default 1) makes a document
    more or less likely than others of its source.

    Every document gets as many certain copies as the target has of its whole
    source.  For the rest, a document's inclusion is its preference scaled to
    the target, less the certain copies.  Documents are ranked by random odds
    divided by the odds of their inclusion (Pareto order sampling), and those
    first in rank get one more copy until the source's target is reached, to
    the nearest document.
    The random numbers are hashes of id, text and seed, so reruns agree.

    Returns doc_id, source, size, source_size, target, copies and ``taken``
    (size times copies).  Null and empty texts have size 0 and take nothing.
    Repeated rows are ranked one by one.  An empty table gives an empty result.
    """
    slim = saved(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.coalesce(F.lit(1.0) if preference is None else preference, F.lit(1.0)).cast("double").alias("preference"),
            F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
        ),
        "mix-sizes",
    )
    totals = slim.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred_size")
    )
    weights = weights.select(F.col("source").alias("weight_source"), F.col("weight").cast("double").alias("weight"))
    totals = totals.join(weights, F.col("source").eqNullSafe(F.col("weight_source"))).drop("weight_source")
    targets = saved(water_fill(totals, budget_ratio, max_copies), "mix-targets").withColumnRenamed("source", "of_source")

    u = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    certain = F.least(F.lit(max_copies), F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))))
    expected = F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("preferred_size")), F.lit(0.0))
    # kept off 0 and 1, where odds are not finite
    inclusion = F.greatest(F.lit(0.01), F.least(F.lit(0.99), expected - F.col("certain")))
    ranked = (
        slim.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("certain", certain)
        .withColumn("ratio", u / (1 - u) / (inclusion / (1 - inclusion)))
        .withColumn("rank", F.col("ratio") / (1 + F.col("ratio")))
        .withColumn("slice", F.floor(F.col("rank") * SLICES))
        .withColumn("more", F.when(F.col("certain") < max_copies, F.col("size")).otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", "certain", "rank", "draw", "slice", "more")
    )
    # running sums: over the slices of a source, then over the documents of a slice
    slices = ranked.groupBy("source", "slice").agg(
        F.sum("more").alias("slice_size"), F.sum(F.col("certain") * F.col("size")).alias("slice_certain")
    )
    per_source = Window.partitionBy("source")
    slices = slices.select(
        F.col("source").alias("of_source"),
        F.col("slice").alias("of_slice"),
        (F.sum("slice_size").over(per_source.orderBy("slice")) - F.col("slice_size")).alias("ahead"),
        F.sum("slice_certain").over(per_source).alias("certain_size"),
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("rank", "draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("ahead") + F.sum("more").over(in_slice) - F.col("more") / 2
    extra = (F.col("more") > 0) & (reached <= F.col("target") - F.col("certain_size"))
    return (
        ranked.join(slices, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("copies", F.col("certain") + F.when(extra, 1).otherwise(0))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            "copies", (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def repeating_weights(docs: DataFrame, pattern: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """A weight for each source: ``pattern`` repeated over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, pattern)), (place % len(pattern) + 1).cast("int")).alias("weight")
    )


def mix_by_words(docs: DataFrame) -> DataFrame:
    """The standard mix: sizes in words, sources weighted 3, 1, 2 in turn.

    Fragments are less likely than full documents of the same source: a text
    of 50 words has half the preference of a very long one.
    """
    words = word_count(F.col("text"))
    return mix_sources(docs, words, repeating_weights(docs), preference=(words + 1) / (words + 51))
