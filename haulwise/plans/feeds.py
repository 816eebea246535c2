"""Feeds: what a pipeline exports and how its rows become documents.

A ``Feed`` bundles the pieces the shared tick needs.  The trace and milestone
feeds are presets; a new feed is a ``Feed`` with its own name (its ledger
partition and cursor key), endpoint, extract and transform.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.operators import documents as D
from haulwise.operators import extract as X
from haulwise.sources.tables import FreightSources

Extract = Callable[[FreightSources, object, object, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Feed:
    """One export pipeline.

    * ``extract(sources, lo, hi, codes)`` returns the window's rows (that of
      the presets also takes the names of order columns to add, ``also``);
    * ``transform(rows)`` adds ``reason``, ``natural_key`` and ``payload_json``
      (and may add more), keeping one row per input row;
    * ``order_ts`` picks the first row of a
      repeated key; ``group_col`` is the Ship ID column;
    * ``coverage(sources, lo, hi, codes)`` is an optional one-row diagnostic;
    * optionally ``candidates(sources, lo, hi, codes)`` gives the window's
      pairs with ``ship_id`` and ``has_ship_reference`` and
      ``extract_from(candidates, sources)`` the rows from them: the tick then
      writes the candidates once and derives coverage and rows from that copy.
    """

    name: str
    endpoint: str
    extract: Extract
    transform: Callable[[DataFrame], DataFrame]
    id_columns: tuple
    order_ts: str
    snapshot_columns: tuple
    group_col: str = "ship_id"
    coverage: Optional[Extract] = None
    fact_table: str = "tracking_updates"
    candidates: Optional[Extract] = None
    extract_from: Optional[Callable[[DataFrame, FreightSources], DataFrame]] = None
    #: document time, which orders sends within a Ship ID; ``order_ts`` if empty
    send_ts: str = ""
    #: as ``transform``, but for a handful of rows and without writing anything; ``transform`` if None
    preview_transform: Optional[Callable[[DataFrame], DataFrame]] = None


def _trace_coverage(src, lo, hi, codes):
    return X.coverage(X.trace_candidates(src, lo, hi, codes))


def _milestone_coverage(src, lo, hi, codes):
    return X.coverage(X.milestone_candidates(src, lo, hi, codes))


TRACE = Feed(
    name="trace",
    endpoint="/v1/trace",
    extract=X.trace_extract,
    transform=D.trace_documents,
    id_columns=("tracking_update_id", "order_id"),
    order_ts="source_created_at_utc",
    snapshot_columns=tuple(D.TRACE_SNAPSHOT_COLUMNS),
    coverage=_trace_coverage,
    fact_table="tracking_updates",
    candidates=X.flagged_trace_candidates,
    extract_from=X.trace_extract_from,
    preview_transform=partial(D.trace_documents, few_rows=True),
)

MILESTONE = Feed(
    name="milestone",
    endpoint="/v1/milestone",
    extract=X.milestone_extract,
    transform=D.milestone_documents,
    id_columns=("stop_event_id", "order_id"),
    order_ts="updated_at_utc",
    snapshot_columns=tuple(D.MILESTONE_SNAPSHOT_COLUMNS),
    coverage=_milestone_coverage,
    fact_table="stop_events",
    candidates=X.flagged_milestone_candidates,
    extract_from=X.milestone_extract_from,
    send_ts="actual_event_at_utc",
    preview_transform=partial(D.milestone_documents, few_rows=True),
)

FEEDS = {TRACE.name: TRACE, MILESTONE.name: MILESTONE}


def prepared_rows(feed: Feed, rows: DataFrame) -> DataFrame:
    """Documents of ``rows`` with the snapshot, send-order and group columns the tick uses."""
    docs = D.apply_transform(rows, feed.transform)
    return docs.select(
        *[F.col(c) for c in feed.id_columns],
        F.lit(feed.name).alias("pipeline"),
        F.col(feed.group_col).cast("string").alias("group_key"),
        F.col(feed.order_ts).alias("order_ts"),
        F.col(feed.send_ts or feed.order_ts).alias("send_ts"),
        "reason", "natural_key", "payload_json",
        D.snapshot_json(docs, list(feed.snapshot_columns)).alias("row_json"),
    )
