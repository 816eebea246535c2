"""Ledger and cursor stores: round trips, replacement, isolation, purge."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from haulwise import paths, schemas
from haulwise.operators import state as S
from haulwise.plans import cleanup as CL
from haulwise.sources.stores import CursorLog, LedgerStore

D = datetime


def entries(spark, rows):
    return spark.createDataFrame(rows, schemas.LEDGER_ENTRY)


def store(spark):
    return LedgerStore(spark, paths.new_run_dir(spark, "test-ledger") + "/ledger")


def current(st):
    return {(r["pipeline"], r["natural_key"]): r for r in st.current().collect()}


def test_round_trip_and_replace(spark):
    st = store(spark)
    st.append(entries(spark, [("trace", "k1", "failed_permanently", 400, "bad", None, D(2026, 1, 1))]))
    st.append(entries(spark, [("trace", "k1", "sent", 200, "ok", D(2026, 1, 2), None)]))
    cur = current(st)
    assert len(cur) == 1
    r = cur[("trace", "k1")]
    assert (r["status"], r["response_code"], r["failed_at_utc"]) == ("sent", 200, None)


def test_pipelines_are_isolated(spark):
    st = store(spark)
    st.append(entries(spark, [("trace", "k", "sent", 200, "", D(2026, 1, 1), None),
                              ("milestone", "k", "failed_permanently", 422, "", None, D(2026, 1, 1))]))
    cur = current(st)
    assert cur[("trace", "k")]["status"] == "sent"
    assert cur[("milestone", "k")]["status"] == "failed_permanently"


def test_commit_seq_rises_above_base(spark, odd):
    st = LedgerStore(spark, paths.new_run_dir(spark, "test-ledger") + "/ledger", f"{odd}/delivery_ledger.parquet")
    base_max = spark.read.parquet(f"{odd}/delivery_ledger.parquet").agg(F.max("commit_seq")).first()[0]
    seq = st.append(entries(spark, [("trace", "new", "sent", 200, "", D(2026, 4, 25), None)]))
    assert seq == base_max + 1
    ids = st.read().select("ledger_entry_id")
    assert ids.count() == ids.distinct().count()


def test_purge_takes_the_last_time_of_each_kind_and_nothing_else(spark):
    cutoff = D(2025, 11, 30, 12)
    st = store(spark)
    st.append(entries(spark, [
        ("milestone", "delivered in spring", "sent", 204, "", D(2025, 4, 9), None),
        ("milestone", "refused in spring", "failed_permanently", 410, "gone", None, D(2025, 4, 9)),
        ("milestone", "one microsecond early", "sent", 200, "", cutoff - timedelta(microseconds=1), None),
        ("milestone", "on the minute", "sent", 200, "", cutoff, None),
        ("milestone", "never dated", "failed_permanently", 400, "", None, None),
        ("arrival_eta", "delivered in spring", "sent", 200, "", D(2025, 4, 9), None),
    ]))
    counts, left = st.purge(["milestone"], cutoff)
    assert {r["pipeline"]: r["deleted"] for r in counts.collect()} == {"milestone": 3, "total": 3}
    expected = {("milestone", "on the minute"), ("milestone", "never dated"), ("arrival_eta", "delivered in spring")}
    assert set(current(st)) == expected == {(r["pipeline"], r["natural_key"]) for r in left.collect()}


def test_purge_resolves_versions_first(spark):
    st = store(spark)
    st.append(entries(spark, [("trace", "k", "sent", 200, "", D(2026, 4, 1), None)]))
    st.append(entries(spark, [("trace", "k", "failed_permanently", 400, "", None, D(2025, 1, 1))]))
    st.purge(["trace"], D(2026, 3, 1))
    assert current(st) == {}
    st.append(entries(spark, [("trace", "later", "sent", 200, "", D(2026, 4, 3), None)]))
    assert list(current(st)) == [("trace", "later")]


def test_cleanup_counts_zero_rows(spark):
    st = store(spark)
    st.append(entries(spark, [("arrival_eta", "k", "sent", 200, "", D(2020, 1, 1), None)]))
    counts, _ = CL.cleanup(st, D(2026, 4, 25), timedelta(days=180))
    assert {r["pipeline"]: r["deleted"] for r in counts.collect()} == {"trace": 0, "milestone": 0, "total": 0}


def test_cursor_last_write_wins(spark):
    log = CursorLog(spark, paths.new_run_dir(spark, "test-cursor") + "/cursors")
    log.append("trace", D(2026, 4, 25, 3), "success", D(2026, 4, 25, 3))
    log.append("trace", D(2026, 4, 24, 3), "success", D(2026, 4, 25, 4))
    log.append("milestone", D(2026, 4, 20), "success", D(2026, 4, 20))
    cur = {r["pipeline"]: r["last_synced_at_utc"] for r in log.current().collect()}
    assert cur == {"trace": D(2026, 4, 24, 3), "milestone": D(2026, 4, 20)}


def test_tick_windows(spark):
    log = spark.createDataFrame([
        (1, "a", D(2026, 4, 25, 2), "success", None),
        (2, "b", D(2026, 4, 1), "success", None),
    ], schemas.SYNC_CURSORS)
    w = {r["pipeline"]: r for r in S.tick_windows(log, ["a", "b", "c"], D(2026, 4, 25, 3)).collect()}
    assert w["a"]["cursor_start"] == D(2026, 4, 25, 1, 55) and not w["a"]["clamped"]
    assert w["a"]["window_hours"] == 1.08
    assert w["b"]["cursor_start"] == D(2026, 4, 22, 3) and w["b"]["clamped"]
    assert w["c"]["cursor_start"] == D(2026, 4, 22, 3) and not w["c"]["clamped"]
    assert w["c"]["window_hours"] == 72.0


def test_ledger_entries_rules(spark):
    results = spark.createDataFrame([
        ("trace", "s", "sent", 200, "ok", 1),
        ("trace", "p", "failed_permanently", 422, "x" * 9000, 1),
        ("trace", "n", "failed_permanently", 401, None, 1),
        ("trace", "t", "failed_transient", None, "err", 5),
    ], schemas.DELIVERY_RESULT)
    got = {r["natural_key"]: r for r in S.ledger_entries(results, D(2026, 4, 25, 3, 5)).collect()}
    assert set(got) == {"s", "p", "n"}
    assert got["s"]["sent_at_utc"] == D(2026, 4, 25, 3, 5) and got["s"]["failed_at_utc"] is None
    assert len(got["p"]["response_body"]) == 8000 and got["p"]["sent_at_utc"] is None
    assert got["n"]["response_body"] == ""


def test_zoned_source_times_become_utc(spark):
    from haulwise.sources.tables import read_table

    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        out = paths.new_run_dir(spark, "test-zoned")
        spark.sql(
            "select 1L as commit_seq, 'trace' as pipeline, "
            "timestamp'2026-11-01 06:30:00.123456Z' as last_synced_at_utc"
        ).write.parquet(out)
        (row,) = read_table(spark, out, schemas.SYNC_CURSORS).collect()
        assert row["last_synced_at_utc"] == D(2026, 11, 1, 6, 30, 0, 123456)
        assert row["last_run_status"] is None
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
