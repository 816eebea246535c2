"""Weights, scores and draws against a plain-Python version; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulwise.llm.importance_sampling import cutoff, draw_like_target, numbered

SCHEMA = "doc_id long, text string, score string"


def features(text, longest_run, buckets):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest_run + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_draw(docs, target, percent, least_words, longest_run, buckets, seed):
    hashed = [(i, *features(t, longest_run, buckets)) for i, t, _ in docs]
    s, t = Counter(b for _, _, f in hashed for b in f), Counter(b for x in target for b in features(x, longest_run, buckets)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for i, n_words, f in hashed:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: place for place, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest_run", [1, 3])
def test_draw_matches_plain_python(spark, longest_run):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeé9", k=rng.randint(1, 7))) for _ in range(300)]
    docs = [(i, rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randint(1, 60))).title(), "clash") for i in range(900)]
    docs += [(900, None, None), (901, "", None), (902, " .,\n", None), (903, "Word " * 30_000, None)]
    target = [" ".join(rng.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    settings = dict(percent=13, least_words=20, longest_run=longest_run, buckets=500, seed=4)
    found = draw_like_target(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), **settings)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_draw(docs, target, **settings)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(none, none).count() == 0
    same = spark.createDataFrame([(1, "word " * 25, None)] * 20 + [(None, "word " * 25, None)] * 20, SCHEMA)
    drawn = draw_like_target(same, none, percent=50)
    assert drawn.count() == 40 and sorted(r[0] for r in drawn.where("rank is not null").select("rank").collect()) == list(range(1, 21))


@pytest.mark.parametrize("k", [1, 17, 500, 999, 1000])
def test_cutoff_widens_its_bracket(spark, k):
    # nine tenths of the scores are equal, and the first bracket is far too narrow
    scores = [i if i % 10 == 0 else 5 for i in range(1000)]
    assert cutoff(spark.createDataFrame([(s,) for s in scores], "score long"), k, slack=1e-9) == sorted(scores, reverse=True)[k - 1]


def test_numbers_follow_the_order(spark):
    rows = numbered(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(7), F.col("x").desc())
    assert all(r["rank"] == 5000 - r["x"] for r in rows.collect())
