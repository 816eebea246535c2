"""Ledger and cursor stores that several jobs share, and zone labels of any year."""

import json
import zoneinfo
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from haulwise import paths, schemas
from haulwise.functions import zones
from haulwise.sources.stores import MOST_PARTS, CursorLog, LedgerStore

OLD, NEW = datetime(2025, 1, 1), datetime(2026, 4, 1)


@pytest.fixture
def ledger(spark):
    return LedgerStore(spark, paths.new_run_dir(spark, "test-ledger"))


def add(store, pipeline, key, at):
    store.append(store.spark.createDataFrame([(pipeline, key, "sent", 200, "", at, None)], schemas.LEDGER_ENTRY))


def keys(store):
    return {r["natural_key"] for r in store.current().collect()}


def test_cleanup_of_an_empty_ledger(ledger):
    ledger.purge(["trace"], NEW)
    assert keys(ledger) == set()
    add(ledger, "trace", "a", OLD)
    assert keys(ledger) == {"a"}


def test_purged_entries_stay_away_after_more_purges(ledger):
    add(ledger, "trace", "old", OLD)
    add(ledger, "milestone", "kept", OLD)
    ledger.purge(["trace"], NEW)
    for _ in range(3):
        ledger.purge(["trace"], NEW)
        assert keys(ledger) == {"kept"}
    ledger.snapshot()
    assert keys(ledger) == {"kept"}


def test_batch_appended_during_a_purge_stays(ledger, monkeypatch):
    add(ledger, "trace", "old", OLD)
    write = LedgerStore._write_snapshot

    def late(self, *args):
        add(self, "milestone", "meanwhile", NEW)
        return write(self, *args)

    monkeypatch.setattr(LedgerStore, "_write_snapshot", late)
    ledger.purge(["trace"], NEW)
    assert keys(ledger) == {"meanwhile"}


def test_purge_starts_over_when_its_parts_were_merged(ledger, monkeypatch):
    for key in ("old", "older"):
        add(ledger, "trace", key, OLD)
    write, calls = LedgerStore._write_snapshot, []

    def late(self, *args):
        calls.append(1)
        if len(calls) == 1:
            self.merge()
        return write(self, *args)

    monkeypatch.setattr(LedgerStore, "_write_snapshot", late)
    ledger.purge(["trace"], NEW)
    assert keys(ledger) == set() and len(calls) == 2


def test_jobs_that_commit_at_once_lose_nothing(spark, ledger):
    cursors = CursorLog(spark, paths.new_run_dir(spark, "test-cursors"))

    def job(n):
        add(ledger, ("trace", "milestone")[n % 2], f"key {n}", NEW)
        cursors.append("trace", NEW + timedelta(hours=n), "success", NEW)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(job, range(18)))
    assert keys(ledger) == {f"key {n}" for n in range(18)}
    rows = ledger.read().collect()
    assert len({r["commit_seq"] for r in rows}) == len({r["ledger_entry_id"] for r in rows}) == 18
    assert cursors.read().count() == 18
    assert len(ledger._latest()[1]["parts"]) <= MOST_PARTS and len(cursors._latest()[1]["parts"]) <= MOST_PARTS


def test_a_long_log_costs_few_calls(spark, ledger, monkeypatch):
    add(ledger, "trace", "a", NEW)
    number, latest = ledger._latest()
    paths.publish(spark, f"{ledger.root}/log/{number + 10_000:015d}.json", json.dumps(latest))
    calls, fs = [], paths._fs
    monkeypatch.setattr(paths, "_fs", lambda *args: calls.append(args) or fs(*args))
    ledger.read("trace")
    ledger.open_run("trace", "run")
    add(ledger, "trace", "b", NEW)
    assert keys(ledger) == {"a", "b"} and len(calls) < 20


def test_a_read_opens_only_the_files_of_its_keys(spark, ledger):
    hashed = spark.range(3000).select(F.lit("trace").alias("pipeline"), F.sha2(F.col("id").cast("string"), 256).alias("natural_key"),
                                      F.lit("sent").alias("status"), F.lit(200).alias("response_code"), F.lit("").alias("response_body"),
                                      F.lit(NEW).cast("timestamp_ntz").alias("sent_at_utc"), F.lit(None).cast("timestamp_ntz").alias("failed_at_utc"))
    ledger.append(hashed)
    ledger.snapshot(digits=2)
    add(ledger, "trace", "later", NEW)
    wanted = hashed.limit(3).select("natural_key").union(spark.createDataFrame([(None,), ("later",)], "natural_key string"))
    rows = ledger.read("trace", wanted)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert any("key_prefix" in filters.split("PushedFilters")[0] for filters in plan.split("PartitionFilters: [")[1:])
    found = {r["natural_key"] for r in rows.collect()}
    assert {r["natural_key"] for r in wanted.collect()} - {None} <= found and len(found) < 100
    assert ledger.read("trace").count() == 3001


def test_labels_of_any_year(spark):
    names = ["America/Chicago", "America/Recife", "America/Noronha", "Asia/Gaza", "Africa/Casablanca", "Europe/Dublin", "Pacific/Auckland", "America/Sao_Paulo"]
    times = [datetime(y, m, 11, 7, 30) for y in (1700, 1883, 1945, 1970, 1994, 2000, 2040, 2046, 2086, 2100, 2128, 2129, 2199, 2200, 2400, 2801) for m in (1, 3, 7, 10, 11)]
    times += [datetime(2000, 10, 8) + timedelta(hours=3 * h) for h in range(80)]
    rows = [(t, z) for t in times for z in names]
    df = spark.createDataFrame(rows, "t timestamp_ntz, z string")
    found = zones.with_time_labels(df, "t", "z").select("t", "z", "zone_code", "zone_offset").collect()
    assert len(found) == len(rows)
    for t, z, code, offset in found:
        local = t.replace(tzinfo=timezone.utc).astimezone(zoneinfo.ZoneInfo(z))
        hours, minutes = divmod(local.utcoffset() // timedelta(minutes=1), 60)
        assert (code, offset) == (local.tzname(), f"UTC{hours:+d}" + (f":{minutes:02d}" if minutes else "")), (t, z)
