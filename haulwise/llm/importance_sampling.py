"""Drawing documents that resemble a target, by importance weights on hashed features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from haulwise.llm.tables import lower_ascii, saved

#: What lies between words: every ASCII character that is no letter or digit.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Half the width of the first bracket around the cutoff, as a share of all scores.
SLACK = 0.001


def _hashed(docs: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """``docs`` with n_words and ``features``, the hash buckets of all runs of words."""
    words, runs = F.col("words"), [F.col("words")]
    for k in range(2, longest_run + 1):
        left = F.greatest(F.size(words) - (k - 1), F.lit(0))
        runs.append(F.zip_with(F.slice(runs[-1], 1, left), F.slice(words, k, left), lambda run, word: F.concat_ws(" ", run, word)))
    split = F.filter(F.split(lower_ascii(F.coalesce("text", F.lit(""))), BETWEEN_WORDS), lambda w: w != "")
    features = F.transform(F.concat(*runs), lambda run: (F.crc32(run) % buckets).cast("int"))
    return docs.withColumn("words", split).withColumn("n_words", F.size("words")).withColumn("features", features).drop("words", "text")


def feature_gains(features: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """How much likelier a feature of each bucket is in ``target``: 1000 times the logarithm, floored.

    One number per bucket, so the list never grows with the data.
    """
    counts = [
        df.select(F.explode("features").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))
        for df, name in ((features, "s"), (target, "t"))
    ]
    spark = features.sparkSession
    per_bucket = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    for df in counts:
        per_bucket = per_bucket.join(df, "bucket", "left")
    per_bucket = saved(per_bucket.fillna(0), "feature-counts")
    total = per_bucket.agg(F.sum("s").alias("s"), F.sum("t").alias("t")).first()
    ratio = (F.col("t") + 1.0) * float(total["s"] + buckets) / ((F.col("s") + 1.0) * float(total["t"] + buckets))
    rows = per_bucket.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).collect()
    return [row["gain"] for row in sorted(rows)]


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 on in the given order.

    The rows are sorted in ranges, one per task.  A row's place is its place
    in its range plus the sizes of the ranges before.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    ranges = saved(ranges, "sorted-ranges").withColumn("_range", F.shiftright("_place", 33))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # one row per range
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    in_range = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.join(F.broadcast(before), "_range").withColumn("rank", F.col("_before") + in_range + 1).drop("_place", "_range", "_before")


def cutoff(scored: DataFrame, k: int, slack: float = SLACK) -> int:
    """The ``k``-th highest ``score``.

    A quantile sketch proposes a bracket of scores around the cutoff.  Exact
    counts of the scores above and inside it tell whether it holds the cutoff;
    if not, it is widened.  Only the scores inside are sorted.
    """
    score = F.col("score")
    share = 1 - k / scored.count()
    while True:
        if slack < 1:
            ends = F.percentile_approx(score, [max(0.0, share - slack), min(1.0, share + slack)], 10_000)
            low, high = scored.agg(ends).first()[0]
        else:
            low, high = scored.agg(F.min(score), F.max(score)).first()
        inside = score.between(low, high)
        counts = scored.agg(F.count_if(score > high).alias("above"), F.count_if(inside).alias("inside")).first()
        if counts["above"] < k <= counts["above"] + counts["inside"]:
            places = numbered(scored.where(inside).select("score"), score.desc())
            return places.where(F.col("rank") == k - counts["above"]).first()["score"]
        slack *= 8


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draws ``percent`` of the documents, likelier ones the more they resemble the texts of ``target``.

    Features are all runs of up to ``longest_run`` words, hashed to
    ``buckets``.  A document's weight is the mean gain of its features (see
    ``feature_gains``).  Its score adds Gumbel noise, made from a hash of its id and
    ``seed``; the highest scores are then a sample without replacement with
    chances in proportion to the exponential of the weights.

    Returns one row per row of ``docs``: doc_id, n_features, weight, score and
    rank (from 1 on for drawn documents, else null).  Equal scores rank by
    lower doc_id, null first.  Documents of fewer than ``least_words`` words are never drawn.
    Null and blank texts have weight 0.  Repeated rows count one by one.
    Empty tables are allowed for both; an empty target favours rare features.
    """
    hashed = saved(_hashed(docs.select("doc_id", "text"), longest_run, buckets), "hashed-features")
    gains = feature_gains(hashed, _hashed(target.select("text"), longest_run, buckets), buckets)
    # a constant array, parsed once
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<int>")
    total = F.aggregate("features", F.lit(0).cast("long"), lambda a, b: a + F.get(table, b))
    n = F.size("features").cast("long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = hashed.select(
        "doc_id", "n_words", n.alias("n_features"), F.when(n > 0, F.floor(total / n)).otherwise(0).cast("long").alias("weight"), noise.alias("noise")
    ).select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))
    scored = saved(scored, "scored-documents")
    long_enough = F.col("n_words") >= least_words
    k = scored.where(long_enough).count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if k == 0:
        return scored.select(*columns, unranked)
    near = long_enough & (F.col("score") >= cutoff(scored.where(long_enough), k))
    ranked = numbered(scored.where(near).select(columns), F.col("score").desc(), F.col("doc_id").asc())
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(scored.where(~near).select(*columns, unranked))
