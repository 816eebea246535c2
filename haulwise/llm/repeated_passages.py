"""Removing long byte strings that occur earlier in the corpus.

The classic way ranks every position by its first byte, then by pairs of ranks
at growing offsets, until ranks are unique or cover the threshold.  Here ranks
are 64-bit names, which pair up inside a task, and Spark brings equal names
together three times: for short names at a content-chosen sample of positions,
for the stretches around those that repeat, and for single strings of full
length where stretches only partly agree.  Whatever is unique drops out early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from haulwise.llm import shingles
from haulwise.llm.tables import saved

#: Length in bytes of the short names.
SHORT = 24
#: A place in a text is kept with a tag of its text above these bits, so that texts that share a doc_id stay apart.
PLACE_BITS = 40
LAST = (1 << 63) - 1

NAMES = [("gram", "<u8"), ("run", "<u8"), ("doc", "<i8"), ("at", "<i8"), ("n", "<i4")]


def _pair(names: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Names of twice the reach: each position's name with that ``offset`` further on."""
    out = names * np.uint64(0x9E3779B97F4A7C15)
    out[: len(out) - offset] += later[offset:]
    return shingles.mixed(out)


def _names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of ``SHORT`` and of ``length`` bytes at each position, by doubling."""
    reach = {1: shingles.mixed(data.astype(np.uint64) + np.uint64(1))}
    size = 1
    while size * 2 <= length:
        reach[size * 2] = _pair(reach[size], reach[size], size)
        if size not in (8, 16):
            del reach[size]
        size *= 2
    return _pair(reach[16], reach[8], 16), _pair(reach[size], reach[size], length - size)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position on."""
    out, size = values.copy(), 1
    while size < width:
        step = min(size, width - size)
        out[:-step] = np.minimum(out[:-step], out[step:])
        size += step
    return out


def _runs(texts: list[bytes], doc: np.ndarray, tag: np.ndarray, length: int) -> np.ndarray:
    """Stretches of strings that share the sampled position within them.

    Each string of ``length`` bytes picks the lowest short name inside it, so
    equal strings pick the same place.
    """
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    if len(data) < length:
        return np.zeros(0, NAMES)
    short, full = _names(data, length)
    bits = np.uint64(len(data).bit_length())
    picked = _lowest((short >> bits << bits) | np.arange(len(data), dtype=np.uint64), length - SHORT + 1)
    ends = np.cumsum(sizes)
    valid = np.zeros(len(data) + 1, np.int8)
    long = sizes >= length
    np.add.at(valid, (ends - sizes)[long], 1)
    np.add.at(valid, (ends - length + 1)[long], -1)
    valid = np.cumsum(valid[:-1]).astype(bool)
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (picked[1:] != picked[:-1])
    first = np.flatnonzero(new)
    stop = valid.copy()
    stop[:-1] &= ~valid[1:] | new[1:]
    last = np.flatnonzero(stop)
    owner = np.searchsorted(ends, first, side="right")
    out = np.zeros(len(first), NAMES)
    out["gram"] = short[(picked[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    out["n"] = last - first + 1
    out["run"] = shingles.mixed(shingles.mixed(full[first]) * np.uint64(3) + full[last] + out["n"].astype(np.uint64))
    out["doc"], out["at"] = doc[owner], tag[owner] << PLACE_BITS | (first - (ends - sizes)[owner])
    return out


def _order(x: np.ndarray) -> np.ndarray:
    """The rows by name, then by place in the corpus; a row given twice counts once."""
    x = x[np.lexsort((x["at"], x["doc"], x["run"], x["gram"]))]
    return x[_first(x, ["gram", "run", "doc", "at"])]


def _first(x: np.ndarray, names: list[str]) -> np.ndarray:
    """Marks the first row of each group of equal ``names`` in sorted rows."""
    out = np.ones(len(x), bool)
    out[1:] = np.logical_or.reduce([x[k][1:] != x[k][:-1] for k in names])
    return out


def _dealt(x: np.ndarray, parts: int) -> pd.DataFrame:
    """Packs the rows by part; equal names meet in one part.

    Repeats seen here need not meet anything: they go without their names, spread evenly over as many parts below 0.
    """
    x = _order(x)
    first = _first(x, ["gram", "run"])
    place = shingles.mixed(shingles.mixed(x["doc"].view(np.uint64)) + x["at"].view(np.uint64))
    part = (shingles.mixed(np.where(first, x["gram"], place)) % np.uint64(parts)).astype(np.int64)
    part[~first] = -1 - part[~first]
    x["gram"][~first], x["run"][~first] = 0, 0
    order = np.argsort(part, kind="stable")
    x, part = x[order], part[order]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(x)]
    pieces = [(int(part[a]), b"".join(np.ascontiguousarray(x[k][a:b]).tobytes() for k, _ in NAMES)) for a, b in zip(cuts, cuts[1:]) if b > a]
    return pd.DataFrame(pieces, columns=["part", "packed"])


def _unpacked(packed: list[bytes]) -> np.ndarray:
    width = np.dtype(NAMES).itemsize
    out, done = np.zeros(sum(map(len, packed)) // width, NAMES), 0
    for piece in packed:
        n, at = len(piece) // width, 0
        for name, kind in NAMES:
            out[name][done : done + n] = np.frombuffer(piece, kind, n, at)
            at += n * np.dtype(kind).itemsize
        done += n
    return out


def _stretch_names(batches: Iterator[pd.DataFrame], length: int, parts: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        first, held = 0, []
        for texts in shingles.stretches(batch["text"].tolist()):
            rows = slice(first, first + len(texts))
            first += len(texts)
            held.append(_runs(texts, batch["doc"].to_numpy()[rows], batch["tag"].to_numpy()[rows], length))
            if len(held) == 8:
                yield _dealt(np.concatenate(held), parts)
                held = []
        if held:
            yield _dealt(np.concatenate(held), parts)


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches that repeat an earlier one as a whole, and those that may do so in part."""
    for group in shingles.grouped(batches, ["part"]):
        x = _unpacked(group["packed"].tolist())
        if group["part"].iloc[0] < 0:
            partly = np.zeros(len(x), bool)
        else:
            x = _order(x)
            start, first = _first(x, ["gram"]), _first(x, ["gram", "run"])
            kinds = np.bincount(np.cumsum(start) - 1, first)[np.cumsum(start) - 1]
            keep = ~first | (kinds > 1)
            x, partly = x[keep], first[keep]
        yield pd.DataFrame({"doc": x["doc"], "at": x["at"], "n": x["n"], "partly": partly})


def _full_names(batches: Iterator[pd.DataFrame], length: int, parts: int) -> Iterator[pd.DataFrame]:
    """Names of the single strings in the stretches that are still open."""
    for batch in batches:
        first = 0
        for texts in shingles.stretches(batch["text"].tolist()):
            rows = batch.iloc[first : first + len(texts)]
            first += len(texts)
            data = np.frombuffer(b"".join(texts), np.uint8)
            begin = np.cumsum([0, *map(len, texts)])
            spans = [np.array([(s["at"], s["n"]) for s in own], np.int64).reshape(-1, 2) for own in rows["stretches"]]
            counts = np.array([len(s) for s in spans])
            spans = np.concatenate(spans)
            owner = np.repeat(np.arange(len(texts)), counts)
            n = spans[:, 1]
            at = np.repeat(spans[:, 0], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            owner = np.repeat(owner, n)
            out = np.zeros(len(at), NAMES)
            out["gram"] = _names(data, length)[1][begin[owner] + (at & ((1 << PLACE_BITS) - 1))]
            out["doc"], out["at"], out["n"] = rows["doc"].to_numpy()[owner], at, 1
            yield _dealt(out, parts)


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [(t or "").encode("utf-8") for t in batch["text"]]
        rows = []
        for text, spans in zip(texts, batch["spans"]):
            change = np.zeros(len(text) + 1, np.int32)
            for s in spans if spans is not None else ():
                at = s["at"] & ((1 << PLACE_BITS) - 1)
                change[at] += 1
                change[at + s["n"] - 1 + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            edges = np.diff(np.concatenate(([False], gone)).astype(np.int8))
            rows.append((len(text), int(gone.sum()), int((edges == 1).sum()), kept))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def without_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every text of ``docs`` (doc_id, a whole number, and text) without what repeats earlier.

    A byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a lower doc_id, or before in the same text.  Strings do not
    cross texts and are judged on the input.  The result has doc_id, n_bytes,
    n_removed, n_spans (removed runs) and ``kept``, the bytes left.

    Null and empty texts give empty bytes.  A null doc_id comes last.  Rows
    that repeat id and text count as one document and get equal results;
    different texts of one id are ordered by a hash.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)).alias("tag"),
        "text",
    )
    meet = lambda named: named.repartition("part").sortWithinPartitions("part").mapInPandas(_repeats, "doc long, at long, n int, partly boolean")
    tagged = F.shiftright("at", PLACE_BITS).alias("tag")

    named = keyed.select("doc", "tag", "text").mapInPandas(lambda b: _stretch_names(b, length, parts), "part long, packed binary")
    found = saved(meet(named), "passage-stretches")
    still_open = found.where("partly").groupBy("doc", tagged).agg(F.collect_list(F.struct("at", "n")).alias("stretches"))
    texts = keyed.join(still_open, ["doc", "tag"]).select("doc", "text", "stretches")
    named = texts.mapInPandas(lambda b: _full_names(b, length, parts), "part long, packed binary")
    single = saved(meet(named).where("not partly"), "passage-strings")

    gone = found.where("not partly").unionByName(single).groupBy("doc", tagged).agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    return keyed.join(gone, ["doc", "tag"], "left").select("doc_id", "text", "spans").mapInPandas(
        lambda b: _cut(b, length), f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
