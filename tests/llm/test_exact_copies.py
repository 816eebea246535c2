"""Equal texts against grouping in plain Python; all texts are made up."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from haulwise.llm.exact_copies import mark_copies, split_into_buckets

SCHEMA = "doc_id long, text string, kept string, key int"


def expected(rows):
    groups = defaultdict(list)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text, *_ in rows:
        groups[(text or "").translate(fold)].append(i)
    for (i, text, *_) in rows:
        ids = groups[(text or "").translate(fold)]
        keep = max((x for x in ids if x is not None), default=None)
        yield i, text, keep, len(ids), i == keep


def made_up_rows():
    texts = ["One text", "one TEXT", "one text ", "É", "é", None, "", "x" * 400_000, "X" * 400_000, "x" * 399_999 + "y"]
    rows = [(10 * i, t) for i, t in enumerate(texts)] + [(1000 + i, "very common") for i in range(700)]
    rows += [(None, "no id"), (None, "No Id"), (None, "one text"), (20, "one text "), (5, "shared id"), (5, "another text")]
    return [(*r, "clash", 1) for r in rows]


@pytest.mark.parametrize("key", ["xxhash64(words)", "shiftleft(pmod(xxhash64(words), 5), 60)", "7L"], ids=["hash", "poor hash", "one key"])
def test_marks_match_plain_python(spark, key):
    rows = made_up_rows()
    found = mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), F.expr(key), capacity=1000)
    assert found.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    order = lambda r: repr(r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_overfull_buckets_are_split(spark):
    # two thirds of the keys share their first eight bits
    keys = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.shiftleft("id", 44)).otherwise(F.xxhash64("id")).alias("key"), F.lit(10).alias("size"))
    buckets = split_into_buckets(keys, 500)
    assert buckets.count() == 3000 and buckets.select("key").distinct().count() == 3000
    assert buckets.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 50
    # a bucket's address is what its keys begin with
    for row in buckets.where("key >= 0").limit(200).collect():
        assert f"1{row['key']:064b}".startswith(f"{row['bucket']:b}")
