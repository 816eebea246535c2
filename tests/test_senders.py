"""Documents are dealt to senders evenly and leave in time order."""

import time
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from haulwise import paths
from haulwise.operators.delivery import RetryPolicy, RuleTransport, balanced_sender, deliver
from haulwise.plans import tick
from haulwise.plans.feeds import TRACE


def test_senders_are_balanced(spark):
    # made-up sizes: one Ship ID with a quarter of all rows, some large ones, many small ones and rows without any
    sizes = {"big": 2500, **{f"mid{n}": 300 for n in range(10)}, **{f"small{n}": 3 for n in range(1500)}, None: 7}
    rows = spark.createDataFrame(list(sizes.items()), "ship string, n int").select("ship", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    dealt = rows.groupBy("ship", balanced_sender(rows, "ship", 5).alias("sender")).count().collect()
    assert len(dealt) == len(sizes)
    load = defaultdict(int)
    for r in dealt:
        load[r["sender"]] += r["count"]
    assert set(load) == set(range(5))
    assert max(load.values()) <= sum(sizes.values()) / 5 + 2500
    # the largest Ship ID alone exceeds the average, so it has a sender to itself and the others share the rest
    *others, largest = sorted(load.values())
    assert largest == 2500 and others[-1] - others[0] <= 10


def test_no_rows(spark):
    rows = spark.createDataFrame([], "ship string")
    assert rows.select(balanced_sender(rows, "ship", 5)).collect() == []


def test_documents_of_a_ship_id_leave_in_time_order(spark):
    start = datetime(2026, 1, 1)
    docs = [("trace", f"{ship}-{n:03d}", "{}", f"S{ship}", start + timedelta(minutes=(n * 37) % 101)) for ship in range(8) for n in range(40)]
    frame = spark.createDataFrame(docs, "pipeline string, natural_key string, payload_json string, load_number string, order_ts timestamp_ntz").repartition(7)
    clock = lambda: RuleTransport(lambda key, attempt: (200, str(time.monotonic_ns())))
    sent = {r["natural_key"]: int(r["response_body"]) for r in deliver(frame, "/v1/trace", clock, retry=RetryPolicy(base_delay=0)).collect()}
    assert len(sent) == len(docs)
    for ship in range(8):
        own = [d for d in docs if d[3] == f"S{ship}"]
        assert sorted(own, key=lambda d: d[4]) == sorted(own, key=lambda d: sent[d[1]])


def test_steps_of_a_backlog_stay_small_and_read_their_own_documents(spark, monkeypatch):
    monkeypatch.setattr(tick, "LARGEST_STEP", 2)
    docs = spark.range(200).selectExpr("'trace' as pipeline", "string(id) as natural_key", "'{}' as payload_json", "string(id) as group_key", "timestamp_ntz'2026-01-01' as send_ts")
    out = paths.new_run_dir(spark, "test-steps")
    accept = lambda: RuleTransport(lambda key, attempt: (200, "ok"))
    tick.deliver_in_steps(docs, TRACE, accept, tick.TickOptions(save_every=20, retry=RetryPolicy(base_delay=0)), out)
    assert len(paths.list_dirs(spark, out)) == 7  # four single ones, then three of two
    sent = [r["natural_key"] for r in spark.read.parquet(f"{out}/*").select("natural_key").collect()]
    assert sorted(sent) == sorted(str(i) for i in range(200))
    assert paths.is_committed(spark, f"{out}-due")
