"""Ledger lookups, dedup and the overlap report against plain Python over whole tables."""

from collections import Counter
from datetime import timedelta

from haulwise.operators import documents as D
from haulwise.plans import standard as ST
from haulwise.plans.overlap import late_overlap


def _current(spark, folder):
    rows = spark.read.parquet(f"{folder}/delivery_ledger.parquet").collect()
    best = {}
    for r in rows:
        k = (r["pipeline"], r["natural_key"])
        v = (r["commit_seq"], r["ledger_entry_id"])
        if k not in best or v > best[k][0]:
            best[k] = (v, r)
    return {k: r for k, (_, r) in best.items()}


def test_ledger_lookup(spark, odd):
    cur = _current(spark, odd)
    docs = D.milestone_documents(ST.milestone_extract(spark, odd)).where("reason is null")
    keys = {r[0] for r in docs.select("natural_key").collect()}
    got = {r["natural_key"]: r for r in ST.ledger_lookup(spark, odd).collect()}
    assert set(got) == keys
    for k in keys:
        entry = cur.get(("milestone", k))
        assert got[k]["found"] == (entry is not None)
        if entry is not None:
            assert (got[k]["status"], got[k]["response_code"]) == (entry["status"], entry["response_code"])


def test_trace_ledger_dedup(spark, odd):
    led = spark.read.parquet(f"{odd}/delivery_ledger.parquet").where("pipeline = 'trace'")
    recorded = {r[0] for r in led.select("natural_key").collect()}
    docs = D.trace_documents(ST.trace_extract(spark, odd)).where("reason is null")
    want = Counter(r[0] for r in docs.select("natural_key").collect() if r[0] not in recorded)
    got = {r["natural_key"]: r["rows"] for r in ST.trace_ledger_dedup(spark, odd).collect()}
    assert got == dict(want)


def test_milestone_batch_dedup(spark, odd):
    docs = D.milestone_documents(ST.milestone_extract(spark, odd)).where("reason is null")
    keys = Counter(r[0] for r in docs.select("natural_key").collect())
    got = {r["natural_key"]: (r["rows"], r["dedup_rows"]) for r in ST.milestone_batch_dedup(spark, odd).collect()}
    assert got == {k: (n, n - 1) for k, n in keys.items()}


def test_late_overlap_report(spark, sf001):
    report = {r["pipeline"]: r for r in late_overlap(spark, sf001).collect()}
    cursors = {r["pipeline"]: r["last_synced_at_utc"] for r in ST.current_cursors(spark, sf001).collect()}
    led = spark.read.parquet(f"{sf001}/delivery_ledger.parquet")
    for pipeline, docs_fn in (("trace", D.trace_documents), ("milestone", D.milestone_documents)):
        c = cursors[pipeline]
        edge = c - timedelta(minutes=5)
        extract = ST.trace_extract if pipeline == "trace" else ST.milestone_extract
        docs = docs_fn(extract(spark, sf001, c - timedelta(days=180), c)).where("reason is null").collect()
        rec = {r[0] for r in led.where(f"pipeline = '{pipeline}'").select("natural_key").collect()}
        inside = [d for d in docs if d["updated_at_utc"] > edge]
        missed = [d for d in docs if d["updated_at_utc"] <= edge and d["natural_key"] not in rec]
        r = report[pipeline]
        assert r["overlap_rows"] == len(inside)
        assert r["overlap_recorded_rows"] == sum(d["natural_key"] in rec for d in inside)
        assert r["missed_rows"] == len(missed)
        assert r["missed_keys"] == len({d["natural_key"] for d in missed})
