"""User-defined transforms and feeds, with a worked example of each.

A transform maps export rows to ``reason``/``natural_key``/``payload_json``
and may reject rows; a feed bundles an extract, a transform, an endpoint and
its own ledger partition and cursor, and runs through the shared tick.

The examples:

* ``position_transform`` turns trace rows into a compact position document
  (Ship ID, coordinates, whole-second UTC time) keyed on Ship ID, place and
  time, rejecting rows without a Ship ID or time;
* ``STOP_ARRIVALS`` is a feed of arrival events only (EDI 214 code X3), one
  document per arrival with the stop's sequence and place, under its own
  pipeline name ``stop_arrivals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import columns as C
from haulwise.operators import documents as D
from haulwise.operators import extract as X
from haulwise.plans.feeds import Feed
from haulwise.sources.tables import FreightSources


def position_transform(rows: DataFrame) -> DataFrame:
    """Trace rows to compact position documents."""
    t = "source_created_at_utc"
    bad = F.col("ship_id").isNull() | (F.col("ship_id") == "") | F.col(t).isNull()
    lat = F.col("current_location_latitude")
    lon = F.col("current_location_longitude")
    doc = F.struct(
        F.col("ship_id").alias("shipId"),
        lat.cast("double").alias("latitude"),
        lon.cast("double").alias("longitude"),
        C.zulu_datetime(t).alias("at"),
    )
    return rows.select(
        "*",
        F.when(bad, F.lit("invalid")).alias("reason"),
        C.natural_key(F.lit("position"), "ship_id", lat.cast("string"), lon.cast("string"), C.key_time(t)).alias("natural_key"),
        F.to_json(doc).alias("payload_json"),
    )


def stop_arrivals_extract(src: FreightSources, lo, hi, codes) -> DataFrame:
    """Milestone rows of arrival events only."""
    rows = X.milestone_extract(src, lo, hi, codes)
    return rows.where(C.event_code("event_type") == F.lit("X3"))


def stop_arrivals_transform(rows: DataFrame) -> DataFrame:
    docs = D.milestone_documents(rows)
    arrival = F.struct(
        F.col("load_number").alias("loadNumber"),
        F.col("stop_sequence").alias("stopSequence"),
        F.col("date_time").alias("arrivedAt"),
        F.col("zone_code").alias("timeZoneCode"),
        F.col("event_city").alias("city"),
        F.col("event_state").alias("state"),
    )
    return docs.withColumn(
        "natural_key",
        F.when(
            F.col("reason").isNull(),
            C.natural_key(F.lit("stop_arrivals"), "ship_id", "sequence", C.key_time("actual_event_at_utc")),
        ),
    ).withColumn("payload_json", F.when(F.col("reason").isNull(), F.to_json(arrival)))


STOP_ARRIVALS = Feed(
    name="stop_arrivals",
    endpoint="/v1/arrivals",
    extract=stop_arrivals_extract,
    transform=stop_arrivals_transform,
    id_columns=("stop_event_id", "order_id"),
    order_ts="actual_event_at_utc",
    snapshot_columns=tuple(D.MILESTONE_SNAPSHOT_COLUMNS),
    fact_table="stop_events",
)


def custom_transform(spark, folder) -> DataFrame:
    """The position transform over the standard trace export rows."""
    from haulwise.plans import standard as ST

    rows = ST.trace_extract(spark, folder)
    out = D.apply_transform(rows, position_transform)
    return out.select("tracking_update_id", "order_id", "reason", "natural_key", "payload_json")


def custom_feed_sync(spark, folder, transport_factory, retry=None, run_started=None):
    """One tick of the stop-arrivals feed with its own ledger partition and cursor."""
    from haulwise.plans import standard as ST
    from haulwise.plans.tick import run_tick

    st = ST.fresh_state(spark, folder, "stop-arrivals")
    res = run_tick(spark, STOP_ARRIVALS, ST.sources(spark, folder), st,
                   run_started or ST.RUN_STARTED, transport_factory, ST.options(retry=retry))
    return res.frame(spark)
