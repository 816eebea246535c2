"""One tick of an export feed, the shared dataflow of every pipeline.

    cursor -> (start, run_started] window -> extract and enrich -> validate
    -> document + natural key -> drop keys in the ledger -> first row per key
    -> deliver -> record sent and rejected keys -> tally
    -> advance the cursor unless a row failed transiently

Side effects happen in a fixed order, each as one write under the run folder:

1. ``rows``: every extracted row with its document and a row id (written
   once, so ids and documents never change when later steps re-read them);
2. ``plan``: each row's outcome before delivery (invalid, bad zone, ledger
   or batch dedup, or to be sent), fixed before the ledger changes;
3. ``replies``: the delivery results, saved in steps while documents go out;
   ledger, log and tally read this copy and never post again;
4. ``outcomes`` and ``quarantine``: the per-row log and the rows set aside;
5. a ledger batch with the sent and rejected keys, which also marks the run as ended;
6. the cursor commit, last, and only when no row failed transiently.

If a tick breaks off between 3 and 5, the next one of its pipeline takes over
the saved replies and posts only the other documents.  Only those of the step
that was under way can go out twice.  Coverage diagnostics are written too;
their failure never stops a tick.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise import paths, schemas
from haulwise.functions import columns as C
from haulwise.operators import delivery as DL
from haulwise.operators import extract as X
from haulwise.operators import state as S
from haulwise.plans.feeds import Feed, prepared_rows
from haulwise.sources.stores import CursorLog, LedgerStore
from haulwise.sources.tables import FreightSources

log = logging.getLogger(__name__)

OUTCOMES = ("sent", "dedup", "dlq", "invalid", "transient")
#: Steps of a delivery that have the size asked for; later ones may grow.
STEADY_STEPS = 4
#: Steps grow as long as each takes fewer seconds than this.
QUICK_STEP = 60.0
#: Steps grow to so many times the size asked for, which senders still sort in memory.
LARGEST_STEP = 64


@dataclass
class State:
    """The stores a tick reads and writes, and the folder for its run tables."""

    ledger: LedgerStore
    cursors: CursorLog
    runs_root: str
    root: str = ""

    @property
    def checkpoints_root(self) -> str:
        return f"{self.root}/checkpoints"

    @classmethod
    def at(cls, spark: SparkSession, root: str, ledger_base: Optional[str] = None,
           cursor_base: Optional[str] = None) -> "State":
        root = root.rstrip("/")
        return cls(
            ledger=LedgerStore(spark, f"{root}/ledger", ledger_base),
            cursors=CursorLog(spark, f"{root}/cursors", cursor_base),
            runs_root=f"{root}/runs",
            root=root,
        )


@dataclass(frozen=True)
class TickOptions:
    customer_codes: Sequence[str] = ()
    overlap: timedelta = S.DEFAULT_OVERLAP
    lookback: timedelta = S.DEFAULT_LOOKBACK
    max_in_flight: int = 5
    retry: DL.RetryPolicy = DL.RetryPolicy()
    coverage: bool = True
    #: about so many documents go out before their replies are saved; more if that takes seconds only
    save_every: int = 20_000
    #: SQL for the step, from 0 on, in which a document goes out; by Ship ID if empty
    step_of: str = ""


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def plan_outcomes(rows: DataFrame, ledger: DataFrame, pipeline: str) -> DataFrame:
    """Each row's outcome before delivery; ``outcome`` NULL means 'send it'.

    Precedence: invalid, then a bad zone (dead-lettered), then a key already
    in this pipeline's ledger, then a repeat of a key an earlier row of the
    batch holds.  Exactly one row per remaining key is left to send.
    """
    return S.mark_keys(rows, ledger, pipeline).select(
        "*",
        F.when(F.col("reason") == "invalid", F.lit("invalid"))
        .when(F.col("reason").isNotNull(), F.lit("dlq"))
        .when(F.col("in_ledger"), F.lit("dedup"))
        .when(~F.col("is_first"), F.lit("dedup"))
        .alias("planned_outcome"),
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("in_ledger"), F.lit("ledger"))
        .when(~F.col("is_first"), F.lit("batch"))
        .alias("planned_reason"),
    )


def outcome_log(plan: DataFrame, replies: DataFrame) -> DataFrame:
    """Per-row outcome: the plan's, or the delivery's for rows that were sent."""
    rep = replies.select(
        "natural_key",
        F.col("status").alias("_status"),
        F.col("response_code"),
        F.col("attempts"),
    )
    sent_rows = plan.where(F.col("planned_outcome").isNull()).join(rep, "natural_key", "left")
    outcome = (
        F.when(F.col("_status") == "sent", F.lit("sent"))
        .when(F.col("_status") == "failed_permanently", F.lit("dlq"))
        .otherwise(F.lit("transient"))
    )
    reason = F.when(F.col("_status") == "failed_permanently", F.lit("rejected"))
    delivered = sent_rows.withColumn("outcome", outcome).withColumn("out_reason", reason)
    skipped = (
        plan.where(F.col("planned_outcome").isNotNull())
        .withColumn("outcome", F.col("planned_outcome"))
        .withColumn("out_reason", F.col("planned_reason"))
        .withColumn("response_code", F.lit(None).cast("int"))
        .withColumn("attempts", F.lit(None).cast("int"))
        .withColumn("_status", F.lit(None).cast("string"))
    )
    return delivered.unionByName(skipped).withColumnRenamed("out_reason", "outcome_reason")


def tally(outcomes: DataFrame, pipelines: Sequence[str]) -> DataFrame:
    """Counters per pipeline; zero rather than NULL, and they add up to rows_seen."""
    spark = outcomes.sparkSession
    wanted = spark.createDataFrame([(p,) for p in pipelines], "pipeline string")

    def n(o):
        return F.count_if(F.col("outcome") == F.lit(o)).cast("long")

    per = outcomes.groupBy("pipeline").agg(
        F.count(F.lit(1)).cast("long").alias("rows_seen"),
        n("sent").alias("rows_sent"),
        n("dedup").alias("rows_skipped_dedup"),
        n("dlq").alias("rows_dlq"),
        n("invalid").alias("rows_skipped_invalid"),
        n("transient").alias("rows_transient_failed"),
    )
    counters = [c for c in per.columns if c != "pipeline"]
    return wanted.join(F.broadcast(per), "pipeline", "left").select(
        "pipeline", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters]
    )


def run_status(counts: dict) -> str:
    if counts["rows_transient_failed"] > 0:
        return "failed_transient"
    if counts["rows_seen"] == 0:
        return "no_data"
    return "success"


@dataclass
class TickResult:
    summary: dict
    run_dir: str

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.RUN_RESULT).parquet(f"{self.run_dir}/summary")

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/{name}")


def deliver_rows(rows: DataFrame, feed: Feed, transport_factory, options: TickOptions) -> DataFrame:
    """Lazy delivery of rows planned for sending (one per key)."""
    to_send = rows.select(
        "pipeline", "natural_key", "payload_json",
        F.col("group_key").alias("load_number"), F.col("send_ts").alias("order_ts"),
    )
    return DL.deliver(
        to_send, feed.endpoint, transport_factory,
        max_in_flight=options.max_in_flight, retry=options.retry,
    )


def deliver_in_steps(to_send: DataFrame, feed: Feed, transport_factory, options: TickOptions, out: str) -> None:
    """Delivers ``to_send`` step by step; the replies of each are saved under ``out`` before the next begins.

    All documents of a Ship ID go out in the same step, so they stay in order.
    While the endpoint answers fast, each step is twice as large as the one
    before: a backlog of millions takes some dozen steps instead of hundreds, and
    a break still costs the replies of a short time only.  If there are many
    steps, the documents are first laid out in their order, so that each step
    reads its own ones only.
    """
    parts = max(1, -(-to_send.count() // options.save_every))
    part = F.pmod(F.xxhash64("group_key"), F.lit(parts))
    if options.step_of:
        part = F.expr(options.step_of)
        parts = 1 + (to_send.agg(F.max(part)).first()[0] or 0)
    if parts > STEADY_STEPS:
        in_order = to_send.select("pipeline", "natural_key", "payload_json", "group_key", "send_ts", part.alias("part"))
        in_order.repartitionByRange("part").sortWithinPartitions("part").write.parquet(f"{out}-due")
        to_send, part = to_send.sparkSession.read.parquet(f"{out}-due"), F.col("part")
    step, first, size = 0, 0, 1
    while first < parts:
        rows = to_send.where(part.between(first, first + size - 1)) if parts > 1 else to_send
        began = time.monotonic()
        deliver_rows(rows, feed, transport_factory, options).write.parquet(f"{out}/step={step:06d}")
        step, first = step + 1, first + size
        if time.monotonic() - began > QUICK_STEP:
            size = max(1, size // 2)
        elif step >= STEADY_STEPS and not options.step_of:
            size = min(LARGEST_STEP, size * 2)


def saved_replies(spark: SparkSession, run_dir: str) -> DataFrame:
    """The replies that a run has saved so far, in full steps, with those that it took over."""
    steps = [f"{run_dir}/replies/{n}" for n in paths.list_dirs(spark, f"{run_dir}/replies")]
    saved = [path for path in [*steps, f"{run_dir}/taken_over"] if paths.is_committed(spark, path)]
    if not saved:
        return spark.createDataFrame([], schemas.DELIVERY_RESULT)
    return spark.read.schema(schemas.DELIVERY_RESULT).parquet(*saved)


def _take_over(spark: SparkSession, broken: Sequence[str], run_dir: str) -> DataFrame:
    """Saves and returns the replies of runs that broke off, one per key.

    Transient failures count only if the run repeats the broken one; a later
    run tries those documents again.
    """
    final = F.col("status") != "failed_transient"
    replies = spark.createDataFrame([], schemas.DELIVERY_RESULT)
    for run in broken:
        found = saved_replies(spark, run)
        replies = replies.unionByName(found if run.rpartition("-")[0] == run_dir.rpartition("-")[0] else found.where(final))
    one = F.max_by(F.struct(*replies.columns), F.when(final, 1).otherwise(0)).alias("r")
    replies.groupBy("natural_key").agg(one).select("r.*").write.parquet(f"{run_dir}/taken_over")
    return spark.read.schema(schemas.DELIVERY_RESULT).parquet(f"{run_dir}/taken_over")


def process_rows(
    spark: SparkSession,
    feed: Feed,
    prepared: DataFrame,
    state: State,
    run_dir: str,
    transport_factory: Callable[[], DL.Transport],
    options: TickOptions,
    recorded_at=None,
) -> dict:
    """Steps 1-5 of a tick over already-extracted rows; returns the counters."""
    prepared.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")

    recorded = state.ledger.read(feed.name, rows.select("natural_key"))
    plan_outcomes(rows, recorded, feed.name).write.parquet(f"{run_dir}/plan")
    plan = spark.read.parquet(f"{run_dir}/plan")

    broken = state.ledger.open_run(feed.name, run_dir)
    to_send = plan.where(F.col("planned_outcome").isNull())
    if broken:
        to_send = to_send.join(_take_over(spark, broken, run_dir).select("natural_key"), "natural_key", "left_anti")
    deliver_in_steps(to_send, feed, transport_factory, options, f"{run_dir}/replies")
    replies = saved_replies(spark, run_dir)

    log_cols = [
        *feed.id_columns, "pipeline", "natural_key", "outcome",
        F.col("outcome_reason").alias("reason"), "response_code", "attempts",
        "row_json", "payload_json",
    ]
    outcome_log(plan, replies).select(*log_cols).write.parquet(f"{run_dir}/outcomes")
    plan.where(F.col("reason").isNotNull()).select(
        *feed.id_columns, "pipeline", "reason", "row_json"
    ).write.parquet(f"{run_dir}/quarantine")

    entries = S.ledger_entries(replies, recorded_at if recorded_at is not None else _now())
    state.ledger.append(entries, closed={feed.name: [*broken, run_dir]})

    outcomes = spark.read.parquet(f"{run_dir}/outcomes")
    return tally(outcomes, [feed.name]).first().asDict()


def _write_coverage(build, feed: Feed, run_dir: str) -> None:
    """Write the coverage diagnostic; a failure is logged and never stops the tick."""
    try:
        build().write.parquet(f"{run_dir}/coverage")
    except Exception:
        log.warning("coverage diagnostics failed for %s; the tick goes on", feed.name, exc_info=True)


def run_tick(
    spark: SparkSession,
    feed: Feed,
    sources: FreightSources,
    state: State,
    run_started,
    transport_factory: Callable[[], DL.Transport],
    options: TickOptions = TickOptions(),
    recorded_at=None,
) -> TickResult:
    """Run one tick of ``feed`` and return its summary row (also written)."""
    import uuid

    run_started = C.to_utc_naive(run_started)
    run_dir = f"{state.runs_root}/{feed.name}/{run_started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    win = S.tick_windows(
        state.cursors.read(), [feed.name], run_started, options.overlap, options.lookback
    ).first()
    lo, hi = win["cursor_start"], win["run_started"]

    if feed.candidates is not None and feed.extract_from is not None:
        feed.candidates(sources, lo, hi, options.customer_codes).write.parquet(f"{run_dir}/candidates")
        cands = spark.read.parquet(f"{run_dir}/candidates")
        if options.coverage:
            _write_coverage(lambda: X.coverage(cands), feed, run_dir)
        rows = feed.extract_from(cands, sources)
    else:
        if options.coverage and feed.coverage is not None:
            _write_coverage(lambda: feed.coverage(sources, lo, hi, options.customer_codes), feed, run_dir)
        rows = feed.extract(sources, lo, hi, options.customer_codes)

    counts = process_rows(
        spark, feed, prepared_rows(feed, rows), state, run_dir, transport_factory, options, recorded_at
    )
    status = run_status(counts)
    summary = {
        **counts, "pipeline": feed.name, "status": status,
        "cursor_start": lo, "run_started": hi, "window_hours": float(win["window_hours"]),
    }
    spark.createDataFrame(
        [tuple(summary[f.name] for f in schemas.RUN_RESULT.fields)], schemas.RUN_RESULT
    ).coalesce(1).write.parquet(f"{run_dir}/summary")

    commit = S.cursor_commit_row(summary)
    if commit is not None:
        state.cursors.append(*commit)
    return TickResult(summary, run_dir)
