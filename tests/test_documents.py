"""Properties that documents and time labels keep over whole tables."""

import json
from collections import Counter
from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from haulwise.operators import documents as D
from haulwise.plans import standard as ST


@pytest.mark.parametrize("labels, table, row_id, time, zone", [
    (ST.ping_time_labels, "tracking_updates", "tracking_update_id", "source_created_at_utc", "source_created_at_timezone"),
    (ST.stop_event_time_labels, "stop_events", "stop_event_id", "actual_event_at_utc", "actual_timezone"),
])
def test_labels_lead_back_to_local_time(spark, odd, labels, table, row_id, time, zone):
    facts = spark.read.parquet(f"{odd}/{table}.parquet").where(F.col(time).isNotNull()).select(row_id, time, zone).distinct()
    rows = labels(spark, odd).join(facts, row_id).collect()
    assert len(rows) == facts.count()
    for r in rows:
        if r["zone_ok"]:
            hours, _, minutes = r["zone_offset"].removeprefix("UTC").partition(":")
            local = r[time].replace(tzinfo=timezone.utc).astimezone(ZoneInfo(r[zone] or "UTC"))
            assert local.utcoffset() == timedelta(hours=int(hours), minutes=int(minutes or 0))
            assert r["zone_code"] == f"{local:%Z}"
        else:
            assert r["zone_code"] is None and r["zone_offset"] is None


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_one_key_per_ship_id_subject_and_time(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    place = F.concat_ws(",", "current_location_latitude", "current_location_longitude")
    trace = D.trace_documents(ST.trace_extract(spark, folder))
    milestone = D.milestone_documents(ST.milestone_extract(spark, folder))
    for docs, subject, time in [
        (trace, F.coalesce("resource_id", place), "source_created_at_utc"),
        (milestone, F.coalesce("event_type", F.lit("")), "actual_event_at_utc"),
    ]:
        valid = docs.where("reason is null").select("natural_key", F.struct("ship_id", subject, time).alias("parts")).distinct()
        n, keys, parts = valid.agg(F.count("*"), F.count_distinct("natural_key"), F.count_distinct("parts")).first()
        assert n == keys == parts > 0


def test_row_snapshots(spark, odd):
    ex = ST.trace_extract(spark, odd)
    snaps = ST.trace_row_snapshots(spark, odd).collect()
    assert len(snaps) == ex.count()
    rows = Counter()
    for r in ex.collect():
        d = {c: r[c] for c in D.TRACE_SNAPSHOT_COLUMNS}
        d["source_created_at_utc"] = d["source_created_at_utc"].isoformat() if d["source_created_at_utc"] else None
        for c in ("current_location_latitude", "current_location_longitude"):
            d[c] = float(d[c]) if d[c] is not None else None
        rows[(r["tracking_update_id"], json.dumps(d, sort_keys=True))] += 1
    got = Counter((s["tracking_update_id"], json.dumps(json.loads(s["row_json"]), sort_keys=True)) for s in snaps)
    assert got == rows


def test_batch_dedup_counts(spark, odd):
    docs = D.trace_documents(ST.trace_extract(spark, odd)).where("reason is null")
    keys = Counter(r["natural_key"] for r in docs.collect())
    got = {r["natural_key"]: (r["rows"], r["dedup_rows"]) for r in ST.trace_batch_dedup(spark, odd).collect()}
    assert got == {k: (n, n - 1) for k, n in keys.items()}


def test_quarantine_is_the_rejected_rows(spark, odd):
    q = ST.trace_quarantine(spark, odd)
    docs = D.trace_documents(ST.trace_extract(spark, odd))
    assert q.count() == docs.where("reason is not null").count()
    assert {r[0] for r in q.select("reason").distinct().collect()} <= {"invalid", "bad_zone"}


def test_ledger_dedup_drops_recorded_keys(spark, odd):
    docs = D.milestone_documents(ST.milestone_extract(spark, odd)).where("reason is null")
    led = spark.read.parquet(f"{odd}/delivery_ledger.parquet")
    recorded = {r[0] for r in led.where("pipeline = 'milestone'").select("natural_key").collect()}
    want = Counter(r["natural_key"] for r in docs.collect() if r["natural_key"] not in recorded)
    got = {r["natural_key"]: r["rows"] for r in ST.milestone_ledger_dedup(spark, odd).collect()}
    assert got == dict(want)


def test_preview_is_the_earliest_row(spark, sf001):
    (p,) = ST.trace_preview(spark, sf001).collect()
    ex = ST.trace_extract(spark, sf001, "2026-04-24 03:00:00", "2026-04-25 03:00:00")
    earliest = ex.agg(F.min("source_created_at_utc")).first()[0]
    assert p["source_created_at_utc"] == earliest


def test_previews_write_nothing_and_equal_the_documents(spark, sf001, tmp_path):
    rows = ST.trace_extract(spark, sf001).limit(40)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    assert sorted(map(str, D.trace_documents(rows, few_rows=True).collect())) == sorted(map(str, D.trace_documents(rows).collect()))
    before = spark.sparkContext.getCheckpointDir()
    try:
        spark.sparkContext.setCheckpointDir(str(tmp_path))
        assert ST.trace_preview(spark, sf001).count() == ST.milestone_preview(spark, sf001).count() == 1
        assert not [p for p in tmp_path.rglob("*") if p.is_file()]
    finally:
        spark.sparkContext.setCheckpointDir(before)


def test_milestone_preview_is_the_earliest_change(spark, sf001):
    rows = ST.milestone_preview(spark, sf001).collect()
    ex = ST.milestone_extract(spark, sf001, "2026-04-24 03:00:00", "2026-04-25 03:00:00")
    if ex.count() == 0:
        assert rows == []
        return
    (p,) = rows
    assert p["updated_at_utc"] == ex.agg(F.min("updated_at_utc")).first()[0]
    assert json.loads(p["row_json"])["ship_id"] is not None or p["reason"] == "invalid"


def test_texts_of_a_resource_are_stripped_once(spark):
    texts = ["tracking_updates_trailer_number", "stop_events_trailer_numbers_first", "driver_assignments_tractor_identifier",
             "stop_events_tractor_number", "driver_assignments_driver1_name"]
    rows = spark.range(2).select(*[F.concat(F.lit(" "), F.col("id").cast("string")).alias(c) for c in texts])
    assert D.with_resources(rows)._jdf.queryExecution().optimizedPlan().toString().count("trim(") == len(texts)
