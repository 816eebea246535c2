"""Several jobs at once on one ledger and cursor log."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from haulwise.plans import standard as ST
from haulwise.plans.cleanup import cleanup
from haulwise.plans.tick import State


def run_together(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Runs all ``jobs`` at the same time; returns their results by name.

    Spark shares its executors among them.  Every job runs to its end, even if
    another fails; then the first error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}


def ticks_and_cleanup(spark: SparkSession, folder: str, transport_factory, state: State, retry=None) -> dict[str, list[dict]]:
    """The trace tick, the milestone tick and the ledger cleanup at once over ``state``.

    Returns each job's summary rows.  The stores put the jobs' commits in some
    order, and leave what the jobs one after the other would.
    """
    def tick(pipeline: str) -> Callable[[], list[dict]]:
        return lambda: [ST.sync(spark, folder, pipeline, transport_factory, state=state, retry=retry).summary]

    return run_together({
        **{p: tick(p) for p in ST.EXPORT_PIPELINES},
        "cleanup": lambda: [r.asDict() for r in cleanup(state.ledger, ST.CLEANUP_NOW)[0].collect()],
    })


def scheduled_jobs(spark: SparkSession, folder: str, transport_factory, retry=None) -> DataFrame:
    """The current ledger after both ticks and the cleanup ran at once."""
    state = ST.fresh_state(spark, folder, "scheduled-jobs")
    ticks_and_cleanup(spark, folder, transport_factory, state, retry)
    return state.ledger.current().select("pipeline", "natural_key", "status", "response_code")
