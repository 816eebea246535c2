"""Ledger and cursor logic as DataFrame operators.

The delivery ledger and the cursor log are append-only tables.  Every write
adds rows under a ``commit_seq`` above all earlier ones; readers resolve the
current version per key.  Nothing is updated in place, so a failed writer
never leaves a half-changed table, and earlier versions stay readable.

Resolution uses ``max_by`` over a struct of the version columns: a partial
aggregate that combines on the map side, so a key with many versions never
gathers all of them into one task.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import columns as C

LEDGER_VALUE_COLUMNS = [
    "status", "response_code", "response_body", "sent_at_utc", "failed_at_utc",
]
LEDGER_KEY = ["pipeline", "natural_key"]

DEFAULT_OVERLAP = timedelta(minutes=5)
DEFAULT_LOOKBACK = timedelta(hours=72)
DEFAULT_RETENTION = timedelta(days=180)


# --- cursors -----------------------------------------------------------------

def _interval(delta: timedelta):
    micros = int(delta / timedelta(microseconds=1))
    return F.expr(f"make_dt_interval(0, 0, 0, {micros / 1e6:.6f})")


def current_cursors(cursor_log: DataFrame) -> DataFrame:
    """The latest commit of every pipeline; last write wins, even if earlier in time."""
    rec = F.struct("last_synced_at_utc", "last_run_status", "last_run_at_utc")
    cur = cursor_log.groupBy("pipeline").agg(
        F.max("commit_seq").alias("commit_seq"),
        F.max_by(rec, F.col("commit_seq")).alias("r"),
    )
    return cur.select(
        "pipeline", "commit_seq",
        F.col("r.last_synced_at_utc").alias("last_synced_at_utc"),
        F.col("r.last_run_status").alias("last_run_status"),
        F.col("r.last_run_at_utc").alias("last_run_at_utc"),
    )


def tick_windows(
    cursor_log: DataFrame,
    pipelines: Sequence[str],
    run_started,
    overlap: timedelta = DEFAULT_OVERLAP,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """The change window ``(cursor_start, run_started]`` of each pipeline's next tick.

    ``cursor_start = max(cursor - overlap, run_started - lookback)``; without a
    cursor it is ``run_started - lookback``.  ``clamped`` flags an outage
    longer than the lookback, whose older changes are skipped.
    """
    spark = cursor_log.sparkSession
    wanted = spark.createDataFrame([(p,) for p in pipelines], "pipeline string")
    cur = current_cursors(cursor_log).select("pipeline", "last_synced_at_utc")
    started = C.ntz_lit(run_started)
    floor_ = started - _interval(lookback)
    from_cursor = F.col("last_synced_at_utc") - _interval(overlap)
    start = F.coalesce(F.greatest(from_cursor, floor_), floor_)
    hours = F.timestamp_diff("MICROSECOND", start, started) / F.lit(3.6e9)
    return wanted.join(F.broadcast(cur), "pipeline", "left").select(
        "pipeline",
        start.alias("cursor_start"),
        started.alias("run_started"),
        F.coalesce(from_cursor < floor_, F.lit(False)).alias("clamped"),
        F.round(hours, 2).cast("double").alias("window_hours"),
    )


def cursor_commit_row(result: dict) -> tuple | None:
    """The cursor row a tick result appends, or None when it must hold.

    Any status but 'failed_transient' advances ('no_data' too).  The cursor
    moves to ``run_started``, never to the newest row's time, and the stored
    status is always 'success'.
    """
    if result["status"] == "failed_transient":
        return None
    return (result["pipeline"], result["run_started"], "success", result["run_started"])


# --- ledger ------------------------------------------------------------------

def ledger_current(ledger: DataFrame) -> DataFrame:
    """One current entry per (pipeline, natural_key): highest commit_seq, then entry id."""
    version = F.struct(F.col("commit_seq"), F.col("ledger_entry_id"))
    rec = F.struct(*LEDGER_VALUE_COLUMNS, "commit_seq")
    cur = ledger.groupBy(*LEDGER_KEY).agg(F.max_by(rec, version).alias("r"))
    return cur.select(*LEDGER_KEY, *[F.col(f"r.{c}").alias(c) for c in LEDGER_VALUE_COLUMNS + ["commit_seq"]])


def dead_letters(current: DataFrame) -> DataFrame:
    """Current entries the partner rejected permanently."""
    return current.where(F.col("status") == F.lit("failed_permanently")).select(
        "pipeline", "natural_key", "response_code", "response_body", "failed_at_utc", "commit_seq"
    )


def terminal_time():
    return F.coalesce(F.col("sent_at_utc"), F.col("failed_at_utc"))


def expired(pipeline: str, cutoff):
    """Entries of ``pipeline`` whose terminal time is strictly before ``cutoff``.

    Entries with both times NULL are never expired.
    """
    return F.coalesce(
        (F.col("pipeline") == F.lit(pipeline)) & (terminal_time() < C.ntz_lit(cutoff)), F.lit(False)
    )


def purge(current: DataFrame, pipelines: Sequence[str], cutoff) -> DataFrame:
    """Current entries left after purging ``pipelines`` at ``cutoff``."""
    cond = F.lit(False)
    for p in pipelines:
        cond = cond | expired(p, cutoff)
    return current.where(~cond)


def purge_counts(current: DataFrame, pipelines: Sequence[str], cutoff) -> DataFrame:
    """Entries each purged pipeline loses, zero included, plus a 'total' row."""
    spark = current.sparkSession
    wanted = spark.createDataFrame([(p,) for p in pipelines], "pipeline string")
    cond = F.lit(False)
    for p in pipelines:
        cond = cond | expired(p, cutoff)
    lost = (
        current.where(cond).groupBy("pipeline").agg(F.count(F.lit(1)).alias("deleted"))
    )
    per = wanted.join(F.broadcast(lost), "pipeline", "left").select(
        "pipeline", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted")
    )
    total = per.agg(F.lit("total").alias("pipeline"), F.coalesce(F.sum("deleted"), F.lit(0)).cast("long").alias("deleted"))
    return per.unionByName(total)


def ledger_keys(ledger: DataFrame, pipeline: str) -> DataFrame:
    """Distinct keys this pipeline has recorded, sent or rejected, any version."""
    return (
        ledger.where(F.col("pipeline") == F.lit(pipeline)).select("natural_key").distinct()
    )


def mark_keys(docs: DataFrame, ledger: DataFrame, pipeline: str, order_ts: str = "order_ts", row_id: str = "row_id") -> DataFrame:
    """Add ``in_ledger``, whether this pipeline has recorded the row's key, and ``is_first``.

    The first row of a key has the earliest ``order_ts`` (NULL last), then the
    smallest payload, then the smallest ``row_id``.  Keys are reduced to one
    row each before they meet the ledger, and the documents join them once.
    Shuffled for that join alone, the rows of a key carried by a huge number of them can
    be split over many tasks.
    """
    rank = F.struct(
        F.col(order_ts).isNull(), F.col(order_ts), F.col("payload_json"), F.col(row_id)
    )
    keyed = docs.where(F.col("natural_key").isNotNull())
    first = keyed.where(F.col("reason").isNull()).groupBy("natural_key").agg(F.min(rank)[row_id].alias("_first"))
    recorded = ledger_keys(ledger, pipeline).withColumn("_recorded", F.lit(True))
    keys = first.join(recorded, "natural_key", "left").hint("rebalance")
    marked = keyed.join(keys, "natural_key", "left").select(
        *docs.columns,
        F.coalesce("_recorded", F.lit(False)).alias("in_ledger"),
        F.coalesce(F.col("_first") == F.col(row_id), F.lit(False)).alias("is_first"),
    )
    # rows without a key stay out of the join, where they would all meet in one task
    unkeyed = docs.where(F.col("natural_key").isNull())
    return marked.unionByName(unkeyed.select("*", F.lit(False).alias("in_ledger"), F.lit(False).alias("is_first")))


def first_documents(rows: DataFrame) -> DataFrame:
    """The first of the valid documents of each key, with what its delivery needs.

    It has the earliest ``order_ts`` (NULL last), then the smallest payload.
    Rows of one key with the same payload are the same document.
    """
    first = F.min(F.struct(F.col("order_ts").isNull().alias("untimed"), "order_ts", "payload_json", "group_key", "send_ts")).alias("first")
    return (
        rows.where(F.col("reason").isNull())
        .groupBy("pipeline", "natural_key")
        .agg(first)
        .select("pipeline", "natural_key", "first.order_ts", "first.payload_json", "first.group_key", "first.send_ts")
    )


def ledger_lookup(keys: DataFrame, current: DataFrame, pipeline: str) -> DataFrame:
    """Current entry, if any, of each probe key under ``pipeline``."""
    probe = keys.select("natural_key").distinct()
    cur = current.where(F.col("pipeline") == F.lit(pipeline)).join(probe, "natural_key", "left_semi")
    cur = cur.select(
        "natural_key", F.lit(True).alias("found"), "status", "response_code",
        "sent_at_utc", "failed_at_utc",
    )
    return probe.join(cur, "natural_key", "left").select(
        "natural_key", F.coalesce("found", F.lit(False)).alias("found"),
        "status", "response_code", "sent_at_utc", "failed_at_utc",
    )


def unrecorded_keys(docs: DataFrame, ledger: DataFrame, pipeline: str) -> DataFrame:
    """Valid document keys with no entry for ``pipeline``; rows per key.

    Rows are counted per key before they meet the ledger, so a key carried by
    very many rows is reduced to one row a task before any shuffle.
    """
    counts = (
        docs.where(F.col("reason").isNull())
        .groupBy("natural_key")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    seen = ledger.where(F.col("pipeline") == F.lit(pipeline)).select("natural_key")
    return counts.join(seen, "natural_key", "left_anti")


def ledger_entries(results: DataFrame, recorded_at) -> DataFrame:
    """Ledger entries for delivery results: sent and rejected keys only.

    Transient results write nothing, so the next tick tries them again.
    Bodies keep their first 8,000 characters, NULL as ''.
    """
    at = C.ntz_lit(recorded_at)
    kept = results.where(F.col("status").isin("sent", "failed_permanently"))
    return kept.select(
        "pipeline", "natural_key", "status", F.col("response_code").cast("int").alias("response_code"),
        C.ledger_body("response_body").alias("response_body"),
        F.when(F.col("status") == "sent", at).alias("sent_at_utc"),
        F.when(F.col("status") == "failed_permanently", at).alias("failed_at_utc"),
    )


def merge_entries(current: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Current ledger after a merge: a new entry replaces the whole old one."""
    cols = LEDGER_KEY + LEDGER_VALUE_COLUMNS
    old = current.select(*cols).join(new_entries.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
    return old.unionByName(new_entries.select(*cols))


def response_code_classes(ledger: DataFrame) -> DataFrame:
    """Each recorded reply code with how delivery treats it and its entry count."""
    return (
        ledger.where(F.col("response_code").isNotNull())
        .groupBy("response_code")
        .agg(F.count(F.lit(1)).cast("long").alias("entries"))
        .select("response_code", C.classify_response("response_code").alias("outcome"), "entries")
    )


def dead_letter_summary(current: DataFrame) -> DataFrame:
    """Dead letters per pipeline and reply code, with the latest rejection time."""
    return (
        dead_letters(current)
        .groupBy("pipeline", "response_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.max("failed_at_utc").alias("last_failed_at_utc"),
        )
    )
