"""Parquet stores for the delivery ledger and the cursor log, shared by jobs that run at once.

A store consists of **parts**: folders of Parquet files that never change.
The ``n``-th file under ``<root>/log/`` lists all parts after the ``n``-th
commit, so a reader opens the last one and knows what is live.  To begin with,
that is the read-only **base** table, for example a ledger that a warehouse exported.

* An append writes a part and publishes a list that includes it.
* A merge puts small parts together.  Appends do that when parts get many.
* A purge replaces all parts that it read by one without the expired entries.
  A large one is laid out by pipeline and by the first digits of the key, so
  that a tick reads only the files where its keys can be.

Only one job can publish the ``n``-th list.  The others read that list and try
again with theirs: new parts are kept, appends take a higher commit number, and
a purge or merge whose parts are gone starts over.  So the outcome is that of
the jobs one after the other.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise import paths, schemas
from haulwise.operators import state
from haulwise.sources.tables import read_table

#: Parts beyond which an append merges small ones.
MOST_PARTS = 16
#: Ledger files are split by further key digits until they are about this large.
FILE_BYTES = 64 << 20
#: Key beginnings that a read looks up one by one; with more, it reads all.
MOST_PREFIXES = 1000


class Overtaken(Exception):
    """Another job's commit came first, and the own work has to be done anew."""


class _PartStore:
    schema = None

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._base = base

    def _latest(self) -> tuple[int, dict]:
        """The number and content of the last commit."""
        names = [n for n in paths.list_files(self.spark, f"{self.root}/log") if n.endswith(".json") and not n.startswith(".")]
        if names:
            return int(names[-1].split(".")[0]), json.loads(paths.read_text(self.spark, f"{self.root}/log/{names[-1]}"))
        # A first deployment may have no exported table yet.
        exists = self._base and paths.exists(self.spark, self._base)
        return 0, {"parts": [{"path": self._base, "base": True, "bytes": 0}] if exists else [], "seq": None, "next_id": 0, "open_runs": {}}

    def _commit(self, change: Callable[[dict], dict], seen: tuple[int, dict] | None = None) -> dict:
        """Publishes ``change`` applied to the last commit, again and again until no other job comes first."""
        number, latest = seen or self._latest()
        while True:
            new = change(latest)
            if paths.publish(self.spark, f"{self.root}/log/{number + 1:015d}.json", json.dumps(new)):
                return new
            number, latest = self._latest()

    def _rows(self, parts: Iterable[dict], pipeline: str | None = None, keys: DataFrame | None = None) -> DataFrame:
        """All rows of ``parts``, or those of ``pipeline`` that may have one of ``keys``."""
        names = [f.name for f in self.schema.fields]
        plain = [p["path"] for p in parts if not p.get("base") and "digits" not in p]
        frames = [read_table(self.spark, p["path"], self.schema) for p in parts if p.get("base")]
        if plain:
            frames.append(self.spark.read.schema(self.schema).parquet(*plain))
        for part in (p for p in parts if "digits" in p):
            laid_out = _with_prefix(self.schema) if part["digits"] else self.schema
            rows = self.spark.read.schema(laid_out).parquet(part["path"])
            if part["digits"] and keys is not None:
                prefix = F.substring("natural_key", 1, part["digits"])
                found = keys.where("natural_key is not null").select(prefix.alias("p")).distinct().take(MOST_PREFIXES + 1)
                if len(found) <= MOST_PREFIXES:
                    rows = rows.where(F.col("key_prefix").isin([r["p"] for r in found]))
            frames.append(rows)
        out = self.spark.createDataFrame([], self.schema)
        for n, frame in enumerate(frames):
            out = out.unionByName(frame.select(names)) if n else frame.select(names)
        return out if pipeline is None else out.where(F.col("pipeline") == F.lit(pipeline))

    def read(self, pipeline: str | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Every live row; or those of ``pipeline``, without files that hold none of ``keys`` (natural_key)."""
        return self._rows(self._latest()[1]["parts"], pipeline, keys)

    def _write(self, rows: DataFrame) -> dict:
        path = f"{self.root}/parts/{uuid.uuid4().hex}"
        rows.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        return {"path": path, "bytes": paths.size_of(self.spark, path)}

    def _highest(self, latest: dict) -> tuple[int, int]:
        """The highest commit number so far, and the next free entry id."""
        if latest["seq"] is not None:
            return latest["seq"], latest["next_id"]
        ids = F.max("ledger_entry_id") if "ledger_entry_id" in self.schema.names else F.lit(-1)
        seq, last = self._rows(latest["parts"]).agg(F.max("commit_seq"), ids).first()
        return -1 if seq is None else seq, 0 if last is None else last + 1

    def _append(self, batch: Callable[[int, int], DataFrame], closed: dict) -> int:
        """Adds the rows that ``batch`` makes for a commit number and a first entry id; returns the number."""
        while True:
            seen = self._latest()
            seq, next_id = self._highest(seen[1])
            seq += 1
            part = self._write(batch(seq, next_id))
            if "ledger_entry_id" in self.schema.names:
                last = self._rows([part]).agg(F.max("ledger_entry_id")).first()[0]
                next_id = next_id if last is None else last + 1

            def added(latest: dict) -> dict:
                if latest["seq"] is not None and latest["seq"] >= seq:
                    raise Overtaken
                return {**_without_runs(latest, closed), "parts": [*latest["parts"], part], "seq": seq, "next_id": next_id}

            try:
                latest = self._commit(added, seen)
            except Overtaken:
                continue
            if len(latest["parts"]) > MOST_PARTS:
                self.merge()
            return seq

    def _replace(self, old: list[dict], new: dict, seq: tuple[int, int]) -> None:
        """Publishes ``new`` in place of the parts ``old``; ``Overtaken`` if another job has replaced one of them."""
        gone = {p["path"] for p in old}

        def replaced(latest: dict) -> dict:
            if not gone <= {p["path"] for p in latest["parts"]}:
                raise Overtaken
            at = min((i for i, p in enumerate(latest["parts"]) if p["path"] in gone), default=0)
            rest = [p for p in latest["parts"] if p["path"] not in gone]
            numbers = {"seq": seq[0], "next_id": seq[1]} if latest["seq"] is None else {}
            return {**latest, **numbers, "parts": [*rest[:at], new, *rest[at:]]}

        self._commit(replaced)

    def merge(self) -> None:
        """Puts the newest parts together, back to one at least twice as large as all of them.

        So a store never has many parts, and a row is rewritten only a few
        times, however many commits follow.
        """
        latest = self._latest()[1]
        old = []
        for part in reversed(latest["parts"]):
            if part.get("base") or "digits" in part or (len(old) > 1 and part["bytes"] >= 2 * sum(p["bytes"] for p in old)):
                break
            old.insert(0, part)
        if len(old) < 2:
            return
        files = max(1, sum(p["bytes"] for p in old) // FILE_BYTES)
        try:
            self._replace(old, self._write(self._rows(old).coalesce(files)), self._highest(latest))
        except Overtaken:
            pass  # another job has put them together or purged them


class CursorLog(_PartStore):
    """The cursor log: one row per commit, the latest commit per pipeline wins."""

    schema = schemas.SYNC_CURSORS

    def current(self) -> DataFrame:
        return state.current_cursors(self.read())

    def append(self, pipeline: str, last_synced_at, status: str, run_at) -> int:
        """Append one commit for ``pipeline``; returns its commit_seq."""
        from haulwise.functions.columns import to_utc_naive

        row = (pipeline, to_utc_naive(last_synced_at), status, to_utc_naive(run_at))
        return self._append(lambda seq, _: self.spark.createDataFrame([(seq, *row)], self.schema).coalesce(1), {})


class LedgerStore(_PartStore):
    """The delivery ledger: versions per (pipeline, natural_key), latest wins.

    It also knows which runs are under way, so that the next run of a pipeline
    finds one that broke off.
    """

    schema = schemas.DELIVERY_LEDGER

    def current(self) -> DataFrame:
        return state.ledger_current(self.read())

    def open_run(self, pipeline: str, run_dir: str) -> list[str]:
        """Notes that ``run_dir`` is under way; returns earlier runs of the pipeline that never ended."""
        def opened(latest: dict) -> dict:
            return {**latest, "open_runs": {**latest["open_runs"], pipeline: [*latest["open_runs"].get(pipeline, []), run_dir]}}

        return self._commit(opened)["open_runs"][pipeline][:-1]

    def append(self, entries: DataFrame, closed: dict[str, list[str]] | None = None) -> int | None:
        """Append new entries (``LEDGER_ENTRY`` columns) under one new commit_seq; returns it, or None without entries.

        The same commit ends the runs ``closed`` (per pipeline).
        ``monotonically_increasing_id`` keeps entry ids apart without a global
        sort, and the batch is written once, so they never change afterwards.
        """
        closed = closed or {}
        if entries.isEmpty():
            if closed:
                self._commit(lambda latest: _without_runs(latest, closed))
            return None
        return self._append(lambda seq, first_id: entries.select(
            (F.lit(first_id) + F.monotonically_increasing_id()).alias("ledger_entry_id"),
            F.lit(seq).cast("long").alias("commit_seq"),
            *[F.col(f.name) for f in schemas.LEDGER_ENTRY.fields],
        ), closed)

    def _write_snapshot(self, resolved: DataFrame, n_bytes: int, digits: int | None = None) -> dict:
        """A part with one folder per pipeline and, if it is large, per beginning of the key."""
        while digits is None or n_bytes > FILE_BYTES * 16 ** digits:
            digits = 0 if digits is None else digits + 1
        folders = ["pipeline", "key_prefix"][: 2 if digits else 1]
        path = f"{self.root}/parts/{uuid.uuid4().hex}"
        rows = resolved.select(*[f.name for f in self.schema.fields], F.substring("natural_key", 1, digits).alias("key_prefix"))
        rows = rows if digits else rows.drop("key_prefix")
        rows.repartition(*folders).sortWithinPartitions(*folders, "natural_key").write.partitionBy(*folders).parquet(path)
        return {"path": path, "bytes": paths.size_of(self.spark, path), "digits": digits}

    def purge(self, pipelines, cutoff, digits: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Remove entries of ``pipelines`` whose terminal time is before ``cutoff``.

        Versions are resolved first, so an old version can never resurface.
        Returns the entries removed per pipeline, and those left of all that it read.
        The files are split by ``digits`` of the key, or as their size asks for.
        """
        while True:
            latest = self._latest()[1]
            parts = latest["parts"]
            resolved = resolve_with_ids(self._rows(parts))
            counts = state.purge_counts(resolved, pipelines, cutoff)
            counted = counts.collect()
            n_bytes = sum(paths.size_of(self.spark, p["path"]) if p.get("base") else p["bytes"] for p in parts)
            part = self._write_snapshot(state.purge(resolved, pipelines, cutoff), n_bytes, digits)
            try:
                self._replace(parts, part, self._highest(latest))
            except Overtaken:
                continue
            return self.spark.createDataFrame(counted, counts.schema), self._rows([part])

    def snapshot(self, digits: int | None = None) -> DataFrame:
        """Replace all parts by one that holds the current version of every key."""
        return self.purge([], "1970-01-01 00:00:00", digits)[1]


def _with_prefix(schema):
    """``schema`` with the column that names a folder's key beginning; a copy, as ``add`` changes a schema in place."""
    return type(schema)([*schema.fields]).add("key_prefix", "string")


def _without_runs(latest: dict, closed: dict[str, list[str]]) -> dict:
    """``latest`` without the runs that have ended."""
    left = {p: [r for r in runs if r not in closed.get(p, [])] for p, runs in latest["open_runs"].items()}
    return {**latest, "open_runs": {p: runs for p, runs in left.items() if runs}}


def resolve_with_ids(ledger: DataFrame) -> DataFrame:
    """Current version per key with every ledger column, ids included."""
    version = F.struct(F.col("commit_seq"), F.col("ledger_entry_id"))
    cols = [f.name for f in schemas.DELIVERY_LEDGER.fields if f.name not in state.LEDGER_KEY]
    cur = ledger.groupBy(*state.LEDGER_KEY).agg(F.max_by(F.struct(*cols), version).alias("r"))
    return cur.select(*state.LEDGER_KEY, *[F.col(f"r.{c}").alias(c) for c in cols])
