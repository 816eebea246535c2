"""Dry run of a feed: the first row of a recent window with its document.

A preview reads the sources only: no ledger, cursor or delivery, and nothing
is written.  It shows what the next tick would send for the earliest row of
the window, or why that row would be set aside.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import columns as C
from haulwise.plans.feeds import Feed
from haulwise.sources.tables import FreightSources


def preview(feed: Feed, sources: FreightSources, run_started, codes,
            lookback: timedelta = timedelta(hours=24), n: int = 1) -> DataFrame:
    """The first ``n`` rows of ``(run_started - lookback, run_started]`` by ``feed.order_ts``."""
    hi = C.to_utc_naive(run_started)
    lo = hi - lookback
    order = [F.asc_nulls_last(feed.order_ts), *[F.asc(c) for c in feed.id_columns]]
    rows = feed.extract(sources, lo, hi, codes).orderBy(*order).limit(n)
    rows = rows.sparkSession.createDataFrame(rows.collect(), rows.schema)
    docs = (feed.preview_transform or feed.transform)(rows)
    from haulwise.operators.documents import snapshot_json

    return (
        docs.orderBy(*order)
        .select(
            *feed.id_columns,
            feed.order_ts,
            snapshot_json(docs, list(feed.snapshot_columns)).alias("row_json"),
            "reason", "natural_key", "payload_json",
        )
    )
