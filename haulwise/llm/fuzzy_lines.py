"""Removing lines that are nearly equal to a line elsewhere."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from haulwise.llm import shingles
from haulwise.llm.components import connected_components, exact_links
from haulwise.llm.tables import document_key, packed, saved

#: Bytes in a shingle.  Shorter ones link shorter lines, but far more lines that merely share a template have to be compared.
WIDTH = 12
#: A signature has ``BANDS`` bands of ``ROWS`` hash functions: lines of similarity 0.8 share a band in 99.1 of 100 cases.
BANDS, ROWS = 12, 5
#: Buckets up to this size are compared in full; larger ones are split again and again, by other hash functions each time.
BUCKET = 64
#: Chance at most that a pair at the threshold never meets in the splits of a large bucket.
MISS = 0.001


def _lines(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray]:
    lines = [t.split(b"\n") for t in texts]
    return lines, np.array([len(x) for x in lines])


def _line_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit key per line from all of its shingles in order; each line has at least one."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    spread = shingles.mixed(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.add.reduceat(spread, np.cumsum(counts) - counts).view(np.int64)


def _signed(parts: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        first = 0
        for texts in shingles.stretches(part["text"].tolist()):
            lines, n_lines = _lines(texts)
            item = np.repeat(part["item"].to_numpy()[first : first + len(texts)], n_lines)
            place = np.arange(n_lines.sum()) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            first += len(texts)
            flat = [line for own in lines for line in own]
            keep = np.array([line.strip() != b"" for line in flat], bool)
            if not keep.any():
                continue
            hashes, counts = shingles.character_shingles([x for x, k in zip(flat, keep) if k], width)
            signs = shingles.signatures(hashes, counts, BANDS * ROWS).astype(np.uint8)
            yield pd.DataFrame({
                "item": item[keep], "place": place[keep], "line": _line_keys(hashes, counts), "signature": [x.tobytes() for x in signs]
            })


def _banded(parts: Iterator[pd.DataFrame], n_parts: int) -> Iterator[pd.DataFrame]:
    """Packs a key and the line for every band; equal keys meet in one part."""
    for lines in parts:
        signs = np.frombuffer(b"".join(lines["signature"]), np.uint8).reshape(-1, BANDS * ROWS)
        keys = []
        for band in range(BANDS):
            key = np.full(len(signs), band, np.uint64)
            for row in range(ROWS):
                key = key * np.uint64(256) + signs[:, band * ROWS + row]
            keys.append(shingles.mixed(key))
        key, line = np.concatenate(keys), np.tile(lines["line"].to_numpy(), BANDS)
        part = ((key >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        key, line, part = key[order].astype(np.uint32), line[order], part[order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        pieces = [(int(part[a]), key[a:b].tobytes(), line[a:b].tobytes()) for a, b in zip(cuts, cuts[1:]) if b > a]
        yield pd.DataFrame(pieces, columns=["part", "key", "line"])


def _buckets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines that share a band with another.  Buckets of the same lines have the same name, whatever their band."""
    for part in shingles.grouped(parts, ["part"]):
        key, line = np.frombuffer(b"".join(part["key"]), np.uint32), np.frombuffer(b"".join(part["line"]), np.int64)
        order = np.argsort(key, kind="stable")
        key, line = key[order], line[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(first, len(key)))
        name = np.repeat(np.add.reduceat(shingles.mixed(line.view(np.uint64)), first).view(np.int64), sizes)
        shared = np.repeat(sizes > 1, sizes)
        yield pd.DataFrame({"bucket": name[shared], "line": line[shared]})


def _compared(rows: np.ndarray, group: np.ndarray, signs: np.ndarray, label: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``rows`` of one group (numbers that rise) whose signatures agree, but for pairs that such links already connect."""
    first, low = np.flatnonzero(np.diff(group, prepend=-1)), np.arange(len(rows))
    for apart in range(1, int(np.bincount(group).max(initial=0))):
        low = low[: np.searchsorted(low, len(rows) - apart)]
        low = low[group[low] == group[low + apart]]
        if apart & (apart - 1) == 0:  # groups that are connected as a whole are done
            own = label[rows]
            low = low[(np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first))[group[low]]]
        if not len(low):
            return
        one, two = rows[low], rows[low + apart]
        fresh = label[one] != label[two]
        one, two = one[fresh], two[fresh]
        close = (signs[one] == signs[two]).mean(axis=1) >= least
        if close.any():
            shingles.join_groups(label, one[close], two[close])
            yield one[close], two[close]


def _agreeing(parts: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Links lines of a bucket whose signatures agree nearly as often as ``threshold``."""
    # an estimate is rarely more than four deviations too low
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / (BANDS * ROWS))
    for piece, bucket in shingles.whole_groups(parts, ["bucket"]):
        signs = np.frombuffer(b"".join(piece["signature"]), np.uint8).reshape(-1, BANDS * ROWS)
        line, label, sizes = piece["line"].to_numpy(), np.arange(len(piece)), np.bincount(bucket - bucket[0])
        ends = np.cumsum(sizes)
        small = np.flatnonzero(np.repeat(sizes <= BUCKET, sizes))
        links = list(_compared(small, np.unique(bucket[small], return_inverse=True)[1], signs, label, least))
        for k in np.flatnonzero(sizes > BUCKET):
            rng = np.random.default_rng(9)
            rows = np.arange(ends[k] - sizes[k], ends[k])
            # each function about halves a bucket of lines that are not near copies
            depth = math.ceil(math.log2(sizes[k] / BUCKET))
            for _ in range(math.ceil(math.log(MISS) / math.log(1 - threshold**depth))):
                if (label[rows] == label[rows[0]]).all():
                    break
                key = np.zeros(len(rows), np.uint64)
                for function in rng.permutation(BANDS * ROWS)[:depth]:
                    key = shingles.mixed(key * np.uint64(256) + signs[rows, function] + np.uint64(1))
                order = np.argsort(key, kind="stable")
                links += _compared(rows[order], np.unique(key[order], return_inverse=True)[1], signs, label, least)
        for one, two in links:
            yield pd.DataFrame({"a": line[one], "b": line[two]})


def _candidates(lines: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between lines that share a band and whose signatures agree nearly as often as ``threshold``."""
    n_parts = 4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = lines.select("line", "signature").mapInPandas(lambda b: _banded(b, n_parts), "part long, key binary, line binary")
    buckets = banded.repartition("part").sortWithinPartitions("part").mapInPandas(_buckets, "bucket long, line long")
    buckets = saved(buckets.distinct(), "line-buckets")
    signed = buckets.join(lines.select("line", "signature"), "line").repartition("bucket").sortWithinPartitions("bucket", "line")
    return signed.mapInPandas(lambda b: _agreeing(b, threshold), "a long, b long")


def _line_texts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = [(w["group"], w["item"], lines[w["place"]]) for text, own in zip(part["text"], part["wanted"]) for lines in [text.split("\n")] for w in own]
        yield pd.DataFrame(rows, columns=["group", "item", "text"])


def repeated_lines(docs: DataFrame, threshold: float = 0.8, width: int = WIDTH) -> DataFrame:
    """The lines of each document that repeat a line elsewhere, exactly or nearly.

    Lines are compared lower-cased, as sets of ``width``-byte shingles.  Equal
    lines are one line.  Distinct lines that share a band of their MinHash
    signature are candidates; candidates are compared exactly.  Of the lines
    linked by a similarity of ``threshold`` or more, directly or through
    others, the first stays: that of the lowest doc_id, and the first there.
    Lines of at most ``width`` bytes have one shingle, so only equal ones are
    linked.  A changed character touches ``width`` shingles: it leaves lines
    linked from about 120 bytes on with the default width, and from 50 with 5.  Lines without a word are never removed.

    Returns item (a key of id and text), doc_id and ``repeats``: the places of
    such lines, from 0.  Null and empty texts have none.  Rows that repeat id
    and text count as one document and give one row.  A null doc_id comes
    last.
    """
    keyed = docs.select(document_key().alias("item"), "doc_id", F.lower("text").alias("text"))
    signed = saved(
        keyed.select("item", "text").mapInPandas(lambda parts: _signed(parts, width), "item long, place int, line long, signature binary"), "line-signatures"
    )
    lines = saved(signed.groupBy("line").agg(F.min(F.struct("item", "place")).alias("at"), F.first("signature").alias("signature")), "distinct-lines")

    near = connected_components(_candidates(lines, threshold))

    wanted = (
        near.join(lines, near["item"] == lines["line"])
        .groupBy(F.col("at.item").alias("item"))
        .agg(F.collect_list(F.struct("at.place", F.col("line").alias("item"), F.col("component").alias("group"))).alias("wanted"))
    )
    members = keyed.join(wanted, "item").dropDuplicates(["item"]).select("text", "wanted")
    members = saved(members.mapInPandas(_line_texts, "group long, item long, text string"), "compared-lines")
    found = exact_links(members, lambda texts: shingles.character_shingles(texts, width), threshold).select(F.col("item").alias("a"), F.col("near").alias("b"))
    groups = connected_components(found).select(F.col("item").alias("line"), "component")

    ids = saved(keyed.select("item", "doc_id").distinct(), "documents")
    placed = signed.select("item", "place", "line").distinct().join(ids, "item").join(groups, "line", "left")
    placed = saved(placed.select("item", "place", F.struct(F.col("doc_id").isNull(), "doc_id", "item", "place").alias("order"), F.coalesce("component", "line").alias("same")), "placed-lines")
    firsts = placed.groupBy("same").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = placed.join(firsts, "same").where("order <> first").groupBy("item").agg(F.sort_array(F.collect_list("place")).alias("repeats"))
    return ids.join(repeats, "item", "left").select("item", "doc_id", F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from their texts.

    A document of which no word is left goes; one that had none before stays.
    """
    found = repeated_lines(docs).where(F.size("repeats") > 0).select("item", "repeats")
    rest = F.expr("array_join(filter(split(row.text, '\\n'), (line, i) -> not array_contains(repeats, i)), '\\n')")
    return (
        packed(docs).join(found, "item", "left")
        .withColumn("text", F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(rest))
        .where(F.col("repeats").isNull() | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")))
        .select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
    )
