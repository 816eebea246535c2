"""Latency of deliveries, exact percentiles, and jobs that share one ledger."""

import math
import random
import sys
from collections import defaultdict

from pyspark import cloudpickle
from pyspark.sql import functions as F

from haulwise.operators import delivery as DL
from haulwise.plans import standard as ST
from haulwise.plans import together as TG
from haulwise.plans.cleanup import cleanup

# The transport below runs on executors, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_WAIT = DL.RetryPolicy(max_attempts=2, base_delay=0.0, jitter=False)


def at_percent(values, percent):
    return sorted(values)[math.ceil(len(values) * percent / 100) - 1]


def reply(key, attempt):
    return [(200, "ok"), (200, "ok"), (200, "ok"), (400, "no"), None][int(key[:4], 16) % 5]


def test_jobs_together_leave_what_one_after_the_other_would(spark, sf001):
    def transport():
        return DL.RuleTransport(reply)

    def entries(state):
        found = defaultdict(set)
        for r in state.ledger.current().collect():
            found[r["pipeline"]].add((r["natural_key"], r["status"], r["response_code"]))
        return found

    serial = []
    for cleanup_first in (True, False):
        state = ST.fresh_state(spark, sf001, "test-serial")
        steps = [lambda: cleanup(state.ledger, ST.CLEANUP_NOW), *(lambda p=p: ST.sync(spark, sf001, p, transport, state=state, retry=NO_WAIT) for p in ST.EXPORT_PIPELINES)]
        for step in steps if cleanup_first else steps[1:] + steps[:1]:
            step()
        serial.append(entries(state))
    for _ in range(3):
        state = ST.fresh_state(spark, sf001, "test-together")
        results = TG.ticks_and_cleanup(spark, sf001, transport, state, NO_WAIT)
        together = entries(state)
        assert together.keys() == serial[0].keys() and all(together[p] in (serial[0][p], serial[1][p]) for p in together)
        held = {p for p in ST.EXPORT_PIPELINES if results[p][0]["status"] == "failed_transient"}
        moved = {r["pipeline"] for r in state.cursors.current().where(F.col("last_synced_at_utc") == F.lit(ST.RUN_STARTED).cast("timestamp_ntz")).collect()}
        assert moved & set(ST.EXPORT_PIPELINES) == set(ST.EXPORT_PIPELINES) - held
        assert results["cleanup"][-1]["pipeline"] == "total"
