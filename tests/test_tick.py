"""Delivery replies, and whole ticks of a made-up feed with in-process transports."""

import sys
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from haulwise import paths
from haulwise.operators import delivery as DL
from haulwise.plans.feeds import Feed
from haulwise.plans.tick import State, TickOptions, run_tick, saved_replies

# The transports below run on executors, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_WAIT = DL.RetryPolicy(max_attempts=3, base_delay=0.0, jitter=False)
RUN = datetime(2026, 4, 25, 3, 0)


class Script:
    """A transport replaying a fixed list of replies (None: no reply)."""

    def __init__(self, replies):
        self.replies = list(replies)
        self.calls = 0

    def post(self, endpoint, body, natural_key, attempt):
        r = self.replies[min(self.calls, len(self.replies) - 1)]
        self.calls += 1
        if r is None:
            raise ConnectionError("refused")
        return DL.Reply(*r)


@pytest.mark.parametrize("replies,status,attempts", [
    ([(200, "ok")], "sent", 1),
    ([(400, "bad")], "failed_permanently", 1),
    ([(401, "no")], "failed_permanently", 1),
    ([(500, "e")], "failed_transient", 3),
    ([(429, "e")], "failed_transient", 3),
    ([(301, "e")], "failed_transient", 3),
    ([(408, "e")], "failed_transient", 3),
    ([(503, "e"), (200, "ok")], "sent", 2),
    ([None], "failed_transient", 3),
])
def test_reply_classification(replies, status, attempts):
    got = DL.post_with_retry(Script(replies), "/x", "{}", "k", NO_WAIT)
    assert (got[0], got[3]) == (status, attempts)
    if status == "failed_transient":
        assert got[1] is None
    if status == "failed_permanently":
        assert got[2] == replies[0][1]


def test_backoff_is_capped():
    p = DL.RetryPolicy(base_delay=1.0, max_delay=16.0, jitter=False)
    assert [p.delay(a) for a in range(1, 7)] == [1, 2, 4, 8, 16, 16]


# A made-up feed: scale readings of trucks.  A reading without a weight is
# invalid, one in the future has a bad zone, and equal weights of a truck are
# the same document.
def weighed(rows):
    return rows.select(
        "*",
        F.when(F.col("tonnes").isNull(), F.lit("invalid")).when(F.col("weighed_at") > F.lit(RUN), F.lit("bad_zone")).alias("reason"),
        F.when(F.col("tonnes").isNotNull(), F.concat_ws(" ", "truck", "tonnes")).alias("natural_key"),
        F.to_json(F.struct("truck", "tonnes")).alias("payload_json"),
    )


SCALE = Feed(
    name="scale_readings", endpoint="/weights", extract=lambda readings, lo, hi, codes: readings, transform=weighed,
    id_columns=("reading",), order_ts="weighed_at", snapshot_columns=("truck", "tonnes"), group_col="truck",
)
OPTIONS = TickOptions(retry=NO_WAIT, coverage=False)


def readings(spark, *rows):
    """(truck, tonnes, minutes before the run) as readings numbered from 0 on."""
    rows = [(i, truck, tonnes, RUN - timedelta(minutes=ago)) for i, (truck, tonnes, ago) in enumerate(rows)]
    return spark.createDataFrame(rows, "reading int, truck string, tonnes int, weighed_at timestamp_ntz")


def tick(spark, state, rows, rule=lambda key, attempt: (200, "ok"), run=RUN, feed=SCALE, **options):
    return run_tick(spark, feed, rows, state, run, lambda: DL.RuleTransport(rule), replace(OPTIONS, **options), recorded_at=run)


@pytest.fixture
def state(spark):
    return State.at(spark, paths.new_run_dir(spark, "test-tick"))


def outcomes(spark, result):
    return {r["reading"]: (r["outcome"], r["reason"], r["response_code"]) for r in result.table(spark, "outcomes").collect()}


def cursors(state):
    return [r["last_synced_at_utc"] for r in state.cursors.current().collect()]


def test_every_reading_has_one_outcome(spark, state):
    def rule(key, attempt):
        return {"red 7": (451, "not here"), "blue 9": (502, "later")}.get(key, (200, "ok"))

    rows = readings(spark, ("red", 7, 40), ("red", 8, 50), ("red", 8, 55), ("blue", None, 10), ("blue", 9, 20), ("green", 3, -5))
    first = tick(spark, state, rows, rule)
    # the earlier of two equal readings is the one that goes out
    expected = {0: ("dlq", "rejected", 451), 1: ("dedup", "batch", None), 2: ("sent", None, 200),
                3: ("invalid", "invalid", None), 4: ("transient", None, None), 5: ("dlq", "bad_zone", None)}
    assert outcomes(spark, first) == expected
    counted = Counter(outcome for outcome, _, _ in expected.values())
    names = {"sent": "rows_sent", "dedup": "rows_skipped_dedup", "dlq": "rows_dlq", "invalid": "rows_skipped_invalid", "transient": "rows_transient_failed"}
    assert {k: first.summary[v] for k, v in names.items()} == counted and first.summary["rows_seen"] == 6
    assert first.summary["status"] == "failed_transient" and cursors(state) == []
    assert {r["reading"] for r in first.table(spark, "quarantine").collect()} == {3, 5}

    later = RUN + timedelta(minutes=15)
    second = tick(spark, state, rows, run=later)
    assert outcomes(spark, second) == {**expected, 0: ("dedup", "ledger", None), 1: ("dedup", "ledger", None), 2: ("dedup", "ledger", None), 4: ("sent", None, 200)}
    assert second.summary["status"] == "success" and cursors(state) == [later]


def test_a_tick_without_readings_moves_the_cursor(spark, state):
    result = tick(spark, state, readings(spark, ("red", 1, 1)).limit(0))
    assert result.summary["status"] == "no_data" and cursors(state) == [RUN] and state.ledger.read().isEmpty()


def test_documents_of_a_ship_id_go_out_in_time_order(spark, state):
    rows = readings(spark, *[(f"truck {i % 7}", i, (i * 37) % 100) for i in range(100)])
    result = tick(spark, state, rows, lambda key, attempt: (200, str(time.time_ns())), save_every=30)
    assert len(paths.list_dirs(spark, f"{result.run_dir}/replies")) == 4
    sent_at = {r["natural_key"]: int(r["response_body"]) for r in saved_replies(spark, result.run_dir).collect()}
    by_truck = {}
    for row in sorted(rows.collect(), key=lambda r: r["weighed_at"]):
        by_truck.setdefault(row["truck"], []).append(sent_at[f"{row['truck']} {row['tonnes']}"])
    assert all(times == sorted(times) for times in by_truck.values()) and len(sent_at) == 100


def test_a_backlog_takes_few_steps(spark, state):
    rows = readings(spark, *[(f"truck {i}", i, i) for i in range(200)])
    result = tick(spark, state, rows, save_every=2)
    # 4 steps of one part, then 2, 4, 8, 16, 32 and the rest of 100 parts
    assert len(paths.list_dirs(spark, f"{result.run_dir}/replies")) == 10
    assert result.summary["rows_sent"] == 200 and saved_replies(spark, result.run_dir).count() == 200


def test_a_failing_coverage_step_does_not_stop_the_tick(spark, state):
    def broken(*args):
        raise ValueError("no coverage today")

    result = tick(spark, state, readings(spark, ("red", 1, 1)), feed=replace(SCALE, coverage=broken), coverage=True)
    assert result.summary["status"] == "success" and result.summary["rows_sent"] == 1


@pytest.mark.parametrize("wait", [0, 15])
def test_a_broken_tick_is_finished_without_posting_twice(spark, state, wait):
    def breaks_off(key, attempt):
        if int(key.split()[1]) >= 10:
            raise RuntimeError("the process dies here")
        return (503, "busy") if key == "red 4" else (200, "first run")

    rows = readings(spark, *[("red" if i % 2 == 0 else "blue", i, i) for i in range(20)])
    step_of = "int(int(split(natural_key, ' ')[1]) >= 10)"
    with pytest.raises(Exception, match="the process dies here"):
        tick(spark, state, rows, breaks_off, step_of=step_of)
    assert state.ledger.read().isEmpty() and cursors(state) == []

    result = tick(spark, state, rows, lambda key, attempt: (200, "second run"), run=RUN + timedelta(minutes=wait), step_of=step_of)
    bodies = {r["natural_key"]: r["response_body"] for r in state.ledger.current().collect()}
    retried = {"red 4"} if wait else set()
    for i in range(20):
        key = f"{'red' if i % 2 == 0 else 'blue'} {i}"
        if key == "red 4" and not wait:
            assert key not in bodies  # the same run again keeps the transient reply, too
        else:
            assert bodies[key] == ("second run" if i >= 10 or key in retried else "first run")
    assert result.summary["rows_sent"] == (20 if wait else 19)
    assert result.summary["status"] == ("success" if wait else "failed_transient")
    # nothing is left to take over
    again = tick(spark, state, rows, run=RUN + timedelta(minutes=30))
    assert again.summary["rows_skipped_dedup"] == (20 if wait else 19) and again.summary["status"] == "success"
