"""A whole tick over the sample tables against a plain-Python replay of its rules."""

import sys
from collections import Counter
from datetime import datetime, timedelta

from pyspark import cloudpickle

from haulwise import paths
from haulwise.operators import delivery as DL
from haulwise.operators import documents as D
from haulwise.operators import extract as X
from haulwise.plans.feeds import TRACE
from haulwise.plans.tick import State, TickOptions, run_tick
from haulwise.sources.tables import FreightSources, table_path

# The reply rule below runs on executors, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = datetime(2026, 4, 25, 3, 0)
CODES = ("BLUPK", "CRSTLN", "HRBGT")


# Made-up partner behaviour for the test, chosen by the key's first hex digit.
def reply(key, attempt):
    d = key[0]
    if d in "0123456789ab":
        return (200, "ok")
    if d == "c":
        return (422, "rejected")
    if d == "d":
        return (503, "busy") if attempt == 1 else (200, "ok")
    if d == "e":
        return (429, "slow down")
    return None


def final(key):
    for attempt in range(1, 4):
        r = reply(key, attempt)
        code = None if r is None else r[0]
        status = DL.classify(code)
        if status != "failed_transient":
            return status
    return "failed_transient"


def test_trace_tick_over_sample_tables(spark, sf001):
    lookback = timedelta(days=120)
    state = State.at(spark, paths.new_run_dir(spark, "test-sync"),
                     ledger_base=table_path(sf001, "delivery_ledger"))
    src = FreightSources.from_folder(spark, sf001)
    opts = TickOptions(customer_codes=CODES, lookback=lookback,
                       retry=DL.RetryPolicy(max_attempts=3, base_delay=0.0, jitter=False))
    res = run_tick(spark, TRACE, src, state, RUN, lambda: DL.RuleTransport(reply), opts, recorded_at=RUN)

    docs = D.trace_documents(X.trace_extract(src, RUN - lookback, RUN, CODES)).collect()
    led = spark.read.parquet(f"{sf001}/delivery_ledger.parquet").where("pipeline = 'trace'")
    recorded = {r[0] for r in led.select("natural_key").collect()}
    want, sent_keys = Counter(), set()
    for d in docs:
        if d["reason"] == "invalid":
            want["invalid"] += 1
        elif d["reason"] is not None:
            want["dlq"] += 1
        elif d["natural_key"] in recorded or d["natural_key"] in sent_keys:
            want["dedup"] += 1
        else:
            sent_keys.add(d["natural_key"])
            want[{"sent": "sent", "failed_permanently": "dlq", "failed_transient": "transient"}[final(d["natural_key"])]] += 1

    s = res.summary
    got = {"sent": s["rows_sent"], "dedup": s["rows_skipped_dedup"], "dlq": s["rows_dlq"],
           "invalid": s["rows_skipped_invalid"], "transient": s["rows_transient_failed"]}
    assert s["rows_seen"] == len(docs) > 1000
    assert got == {k: want.get(k, 0) for k in got}
    assert s["status"] == ("failed_transient" if want["transient"] else "success")

    replies = res.table(spark, "replies")
    assert {r[0] for r in replies.select("natural_key").collect()} == sent_keys
    new_entries = state.ledger.current().where("pipeline = 'trace'").join(
        led.select("natural_key").distinct(), "natural_key", "left_anti")
    assert {r[0] for r in new_entries.select("natural_key").collect()} == {
        k for k in sent_keys if final(k) != "failed_transient"}
    assert state.cursors.current().count() == (0 if want["transient"] else 1)
