"""Jobs over a folder of source tables, with the export's standard settings.

Every function takes ``(spark, folder, ...)`` where ``folder`` holds one
``<table>.parquet`` per source table (``freight_orders``, ``order_references``,
``routes``, ``route_stops``, ``driver_assignments``, ``tracking_updates``,
``stop_events``, ``delivery_ledger``, ``sync_cursors``) and returns a
DataFrame.  Jobs with side effects (ticks, cleanup, delivery) write only under
a fresh folder below ``spark.checkpoint.dir``; the input folder is read-only
to them.  Jobs that deliver take a ``transport_factory``: a picklable callable
returning the transport each partition posts through.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise import paths, schemas
from haulwise.operators import delivery as DL
from haulwise.operators import documents as D
from haulwise.operators import explore as E
from haulwise.operators import extract as X
from haulwise.operators import state as S
from haulwise.plans import cleanup as CL
from haulwise.plans import preview as PV
from haulwise.plans.feeds import FEEDS, MILESTONE, TRACE, Feed, prepared_rows
from haulwise.plans.tick import State, TickOptions, run_tick, tally
from haulwise.sources.tables import FreightSources, read_named, table_path

# Standard settings of the export.
CUSTOMER_CODES = ("BLUPK", "CRSTLN", "HRBGT")
EXTRACT_WINDOW = ("2025-01-01 00:00:00", "2026-06-01 00:00:00")
CHANGE_WINDOW = ("2026-04-22 03:00:00", "2026-04-25 03:00:00")
RUN_STARTED = "2026-04-25 03:00:00"
RECORDED_AT = "2026-04-25 03:05:00"
CLEANUP_NOW = "2026-04-25 00:00:00"
PURGE_CUTOFF = "2025-10-27 00:00:00"
CURSOR_PIPELINES = ("trace", "milestone", "arrival_eta", "legacy_feed", "eta_v2")
EXPORT_PIPELINES = ("trace", "milestone")

TransportFactory = Callable[[], DL.Transport]


def sources(spark: SparkSession, folder: str) -> FreightSources:
    return FreightSources.from_folder(spark, folder)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "delivery_ledger")


def cursor_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "sync_cursors")


def fresh_state(spark: SparkSession, folder: str, label: str) -> State:
    """Stores seeded (read-only) with the folder's ledger and cursor log."""
    return State.at(
        spark, paths.new_run_dir(spark, label),
        ledger_base=table_path(folder, "delivery_ledger"),
        cursor_base=table_path(folder, "sync_cursors"),
    )


def options(codes: Sequence[str] = CUSTOMER_CODES, retry: DL.RetryPolicy | None = None) -> TickOptions:
    return TickOptions(customer_codes=tuple(codes), retry=retry or DL.RetryPolicy())


# --- extraction ----------------------------------------------------------------

def latest_ship_id(spark, folder):
    return X.latest_ship_id(sources(spark, folder).order_references)


def route_equipment(spark, folder):
    return X.route_equipment(sources(spark, folder).stop_events)


def changed_pings(spark, folder, lo=CHANGE_WINDOW[0], hi=CHANGE_WINDOW[1]):
    pings = X.changed_pings(sources(spark, folder).tracking_updates, lo, hi)
    return pings.select("tracking_update_id", "route_id", "updated_at_utc", "source_created_at_utc").dropDuplicates(["tracking_update_id"])


def changed_stop_events(spark, folder, lo=CHANGE_WINDOW[0], hi=CHANGE_WINDOW[1]):
    ev = X.changed_stop_events(sources(spark, folder).stop_events, lo, hi)
    return ev.select("stop_event_id", "route_stop_id", "updated_at_utc", "actual_event_at_utc").dropDuplicates(["stop_event_id"])


def trace_candidates(spark, folder, lo=EXTRACT_WINDOW[0], hi=EXTRACT_WINDOW[1], codes=CUSTOMER_CODES):
    return X.trace_candidates(sources(spark, folder), lo, hi, codes)


def milestone_candidates(spark, folder, lo=EXTRACT_WINDOW[0], hi=EXTRACT_WINDOW[1], codes=CUSTOMER_CODES):
    return X.milestone_candidates(sources(spark, folder), lo, hi, codes)


def trace_coverage(spark, folder, lo=EXTRACT_WINDOW[0], hi=EXTRACT_WINDOW[1], codes=CUSTOMER_CODES):
    return X.coverage(trace_candidates(spark, folder, lo, hi, codes))


def milestone_coverage(spark, folder, lo=EXTRACT_WINDOW[0], hi=EXTRACT_WINDOW[1], codes=CUSTOMER_CODES):
    return X.coverage(milestone_candidates(spark, folder, lo, hi, codes))


def trace_extract(spark, folder, lo=EXTRACT_WINDOW[0], hi=EXTRACT_WINDOW[1], codes=CUSTOMER_CODES):
    return X.trace_extract(sources(spark, folder), lo, hi, codes)


def milestone_extract(spark, folder, lo=EXTRACT_WINDOW[0], hi=EXTRACT_WINDOW[1], codes=CUSTOMER_CODES):
    return X.milestone_extract(sources(spark, folder), lo, hi, codes)


# --- columns and documents -----------------------------------------------------

def ping_time_labels(spark, folder):
    return D.time_labels(
        sources(spark, folder).tracking_updates, "tracking_update_id",
        "source_created_at_utc", "source_created_at_timezone",
    )


def stop_event_time_labels(spark, folder):
    return D.time_labels(
        sources(spark, folder).stop_events, "stop_event_id", "actual_event_at_utc", "actual_timezone"
    )


def zone_range_rows(spark, folder, first_year=1995, last_year=2045):
    """Pings, stored pings and stop events with unlikely years, and the labels that they carry."""
    src = sources(spark, folder)
    ping = ("source_created_at_utc", "source_created_at_timezone")
    return D.labels_outside_years({
        "tracking_updates": (src.tracking_updates, "tracking_update_id", *ping),
        "device_backlog": (read_named(spark, folder, "device_backlog"), "backlog_ping_id", *ping),
        "stop_events": (src.stop_events, "stop_event_id", "actual_event_at_utc", "actual_timezone"),
    }, first_year, last_year)


def stop_event_codes(spark, folder):
    src = sources(spark, folder)
    return D.stop_event_codes(src.stop_events, src.route_stops)


def trace_resources(spark, folder):
    return D.with_resources(trace_extract(spark, folder)).select(
        "tracking_update_id", "order_id", "resource_id", "resource_type"
    )


def trace_resource_mix(spark, folder):
    return trace_resources(spark, folder).groupBy("resource_type").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


_TRACE_DOC_COLUMNS = [
    "tracking_update_id", "order_id", "reason", "natural_key", "load_number", "date_time",
    "zone_code", "zone_offset", "latitude", "longitude", "resource_id", "resource_type",
    "stop_sequence", "event_city", "event_state", "payload_json",
]
_MILESTONE_DOC_COLUMNS = [
    "stop_event_id", "order_id", "reason", "natural_key", "load_number", "event_code",
    "reason_code", "date_time", "zone_code", "zone_offset", "event_city", "event_state",
    "stop_sequence", "payload_json",
]


def trace_documents_full(spark, folder):
    return D.trace_documents(trace_extract(spark, folder))


def milestone_documents_full(spark, folder):
    return D.milestone_documents(milestone_extract(spark, folder))


def trace_documents(spark, folder):
    return trace_documents_full(spark, folder).select(*_TRACE_DOC_COLUMNS)


def milestone_documents(spark, folder):
    return milestone_documents_full(spark, folder).select(*_MILESTONE_DOC_COLUMNS)


def trace_row_snapshots(spark, folder):
    ex = trace_extract(spark, folder)
    return ex.select(
        "tracking_update_id", "order_id",
        D.snapshot_json(ex, D.TRACE_SNAPSHOT_COLUMNS).alias("row_json"),
    )


def _write_quarantine(spark, docs, id_col, zone_col, label):
    out = paths.new_run_dir(spark, label)
    D.quarantine(docs, id_col, zone_col).write.parquet(out)
    return spark.read.parquet(out)


def trace_quarantine(spark, folder):
    """Trace rows set aside with their reason, written to their own table."""
    return _write_quarantine(
        spark, trace_documents_full(spark, folder), "tracking_update_id",
        "source_created_at_timezone", "trace-quarantine",
    )


def milestone_quarantine(spark, folder):
    """Milestone rows set aside with their reason, written to their own table."""
    return _write_quarantine(
        spark, milestone_documents_full(spark, folder), "stop_event_id",
        "actual_timezone", "milestone-quarantine",
    )


def _batch_dedup(docs: DataFrame) -> DataFrame:
    return D.key_multiplicity(docs)


def trace_batch_dedup(spark, folder):
    return _batch_dedup(trace_documents_full(spark, folder))


def milestone_batch_dedup(spark, folder):
    return _batch_dedup(milestone_documents_full(spark, folder))


# --- exploration -----------------------------------------------------------------

def reference_type_counts(spark, folder):
    return E.reference_type_counts(sources(spark, folder).order_references)


def ship_like_references(spark, folder):
    return E.ship_like_references(sources(spark, folder).order_references)


def reference_sample(spark, folder, n: int = 10):
    return E.reference_sample(sources(spark, folder).order_references, n)


def ship_id_lookup(spark, folder, ship_ids: DataFrame | None = None):
    src = sources(spark, folder)
    return E.ship_id_lookup(src.order_references, src.orders, src.routes, ship_ids)


def shared_ship_ids(spark, folder):
    return E.shared_ship_ids(sources(spark, folder).order_references)


def trace_preview(spark, folder, run_started=RUN_STARTED, codes=CUSTOMER_CODES):
    return PV.preview(TRACE, sources(spark, folder), run_started, codes)


def milestone_preview(spark, folder, run_started=RUN_STARTED, codes=CUSTOMER_CODES):
    return PV.preview(MILESTONE, sources(spark, folder), run_started, codes)


# --- ledger and cursor -------------------------------------------------------------

def current_cursors(spark, folder):
    return S.current_cursors(cursor_log(spark, folder))


def tick_windows(spark, folder, run_started=RUN_STARTED, pipelines=CURSOR_PIPELINES):
    return S.tick_windows(cursor_log(spark, folder), pipelines, run_started)


def ledger_current(spark, folder):
    return S.ledger_current(ledger(spark, folder))


def dead_letters(spark, folder):
    return S.dead_letters(ledger_current(spark, folder))


def dead_letter_summary(spark, folder):
    return S.dead_letter_summary(ledger_current(spark, folder))


def response_code_classes(spark, folder):
    return S.response_code_classes(ledger(spark, folder))


def ledger_lookup(spark, folder):
    docs = milestone_documents_full(spark, folder).where(F.col("reason").isNull())
    return S.ledger_lookup(docs, ledger_current(spark, folder), "milestone")


def trace_ledger_dedup(spark, folder):
    return S.unrecorded_keys(trace_documents_full(spark, folder), ledger(spark, folder), "trace")


def milestone_ledger_dedup(spark, folder):
    return S.unrecorded_keys(milestone_documents_full(spark, folder), ledger(spark, folder), "milestone")


def ledger_purge(spark, folder, pipeline="trace", cutoff=PURGE_CUTOFF):
    """Purge one pipeline at ``cutoff``; returns the remaining ledger."""
    st = fresh_state(spark, folder, "ledger-purge")
    _, left = st.ledger.purge([pipeline], cutoff)
    return left.select(*S.LEDGER_KEY, *S.LEDGER_VALUE_COLUMNS)


def ledger_cleanup(spark, folder, now=CLEANUP_NOW):
    """The monthly retention job: counts per purged pipeline and in total."""
    st = fresh_state(spark, folder, "ledger-cleanup")
    counts, _ = CL.cleanup(st.ledger, now)
    return counts


# --- delivery and ticks ---------------------------------------------------------------

def new_documents(spark, folder, feed: Feed, ledger_df: DataFrame | None = None) -> DataFrame:
    """The first document of each unrecorded key of a feed (one per key).

    Nothing is logged here, so other rows and the snapshots are left out, and
    documents are neither written nor moved before they are reduced to one per key.
    """
    rows = prepared_rows(feed, feed.extract(sources(spark, folder), EXTRACT_WINDOW[0], EXTRACT_WINDOW[1], CUSTOMER_CODES))
    led = ledger_df if ledger_df is not None else ledger(spark, folder)
    return S.first_documents(rows).join(S.ledger_keys(led, feed.name), "natural_key", "left_anti")


def deliver_documents(spark, folder, transport_factory: TransportFactory,
                      retry: DL.RetryPolicy | None = None):
    """Deliver each pipeline's new documents; replies are written once and re-read."""
    from haulwise.plans.tick import deliver_rows

    opts = options(retry=retry)
    out = paths.new_run_dir(spark, "deliver")
    parts = []
    for feed in (TRACE, MILESTONE):
        new_documents(spark, folder, feed).write.parquet(f"{out}/{feed.name}")
        parts.append(deliver_rows(spark.read.parquet(f"{out}/{feed.name}"), feed, transport_factory, opts))
    out = f"{out}/replies"
    parts[0].unionByName(parts[1]).write.parquet(out)
    return spark.read.schema(schemas.DELIVERY_RESULT).parquet(out)


def ledger_entries(spark, folder, transport_factory: TransportFactory, recorded_at=RECORDED_AT,
                   retry: DL.RetryPolicy | None = None):
    return S.ledger_entries(deliver_documents(spark, folder, transport_factory, retry), recorded_at)


def ledger_upsert(spark, folder, transport_factory: TransportFactory, recorded_at=RECORDED_AT,
                  retry: DL.RetryPolicy | None = None):
    """Append the tick's entries under a new commit and return the current ledger."""
    entries = ledger_entries(spark, folder, transport_factory, recorded_at, retry)
    st = fresh_state(spark, folder, "ledger-upsert")
    st.ledger.append(entries)
    return st.ledger.current().select(*S.LEDGER_KEY, *S.LEDGER_VALUE_COLUMNS)


def sync(spark, folder, pipeline: str, transport_factory: TransportFactory, run_started=RUN_STARTED,
         state: State | None = None, codes=CUSTOMER_CODES, retry: DL.RetryPolicy | None = None):
    """One tick of ``pipeline``; returns the tick result (summary and run folder)."""
    st = state or fresh_state(spark, folder, f"{pipeline}-sync")
    return run_tick(
        spark, FEEDS[pipeline], sources(spark, folder), st, run_started, transport_factory,
        options(codes, retry),
    )


def trace_sync(spark, folder, transport_factory: TransportFactory, run_started=RUN_STARTED,
               retry: DL.RetryPolicy | None = None):
    """One trace tick; returns its summary row."""
    return sync(spark, folder, "trace", transport_factory, run_started, retry=retry).frame(spark)


def milestone_sync(spark, folder, transport_factory: TransportFactory, run_started=RUN_STARTED,
                   retry: DL.RetryPolicy | None = None):
    """One milestone tick; returns its summary row."""
    return sync(spark, folder, "milestone", transport_factory, run_started, retry=retry).frame(spark)


_LOG_COLUMNS = ["order_id", "natural_key", "outcome", "reason", "response_code", "attempts", "row_json", "payload_json"]


def outcome_log_of(spark, folder, pipeline: str, transport_factory: TransportFactory,
                   retry: DL.RetryPolicy | None = None):
    """Run one tick and return its per-row outcome log (a written table)."""
    feed = FEEDS[pipeline]
    res = sync(spark, folder, pipeline, transport_factory, retry=retry)
    return res.table(spark, "outcomes").select(feed.id_columns[0], *_LOG_COLUMNS)


def trace_outcome_log(spark, folder, transport_factory: TransportFactory, retry=None):
    return outcome_log_of(spark, folder, "trace", transport_factory, retry)


def milestone_outcome_log(spark, folder, transport_factory: TransportFactory, retry=None):
    return outcome_log_of(spark, folder, "milestone", transport_factory, retry)


def run_tally(spark, folder, transport_factory: TransportFactory, retry=None):
    """Run both ticks over one state and tally their outcome logs per pipeline."""
    st = fresh_state(spark, folder, "tally")
    logs = []
    for p in EXPORT_PIPELINES:
        res = sync(spark, folder, p, transport_factory, state=st, retry=retry)
        logs.append(res.table(spark, "outcomes").select("pipeline", "outcome"))
    return tally(logs[0].unionByName(logs[1]), EXPORT_PIPELINES)


def cursor_commit(spark, folder, transport_factory: TransportFactory, retry=None):
    """Run both ticks over one state, then return the current cursors."""
    st = fresh_state(spark, folder, "cursor-commit")
    for p in EXPORT_PIPELINES:
        sync(spark, folder, p, transport_factory, state=st, retry=retry)
    return st.cursors.current().select(
        "pipeline", "last_synced_at_utc", "last_run_status", "last_run_at_utc", "commit_seq"
    )


def replay(spark, folder, pipeline: str, first_transport: TransportFactory,
           second_transport: TransportFactory, second_run_started, retry=None):
    """Two ticks over one state; the second rereads the window the first held."""
    st = fresh_state(spark, folder, f"{pipeline}-replay")
    r1 = sync(spark, folder, pipeline, first_transport, state=st, retry=retry)
    r2 = sync(spark, folder, pipeline, second_transport, run_started=second_run_started,
              state=st, retry=retry)
    return r1.frame(spark).select(F.lit(1).alias("tick"), "*").unionByName(
        r2.frame(spark).select(F.lit(2).alias("tick"), "*")
    )
