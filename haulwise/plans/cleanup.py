"""Retention cleanup of the delivery ledger.

Resolves versions first, then drops the current entries of the export
pipelines whose terminal time (sent, else failed) is before ``now -
retention``.  Other pipelines are never touched.  The result replaces the
parts of the ledger that were read, so the next ticks open few files; the
input stays as it was.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import DataFrame

from haulwise.functions import columns as C
from haulwise.operators import state as S
from haulwise.sources.stores import LedgerStore

EXPORT_PIPELINES = ("trace", "milestone")


def cleanup(ledger: LedgerStore, now, retention: timedelta = S.DEFAULT_RETENTION,
            pipelines: Sequence[str] = EXPORT_PIPELINES) -> tuple[DataFrame, DataFrame]:
    """Purge expired entries; returns per-pipeline counts with a 'total' row, and the entries left."""
    cutoff = C.to_utc_naive(now) - retention
    return ledger.purge(list(pipelines), cutoff)
