"""Change slices, Ship ID resolution and the two export queries.

The trace export joins each live ping changed inside the window to its route,
every order on the route's load, the order's latest Ship ID, the stop, every
live driver assignment and the route's fallback equipment.  The milestone
export joins each stop event that happened to its stop, the stop's route, the
orders on that load and the latest Ship ID.

Scale notes
-----------
* The change window and the fact filters are plain comparisons on the scan, so
  they reach the Parquet reader as pushed filters.
* ``latest_ship_id`` and ``route_equipment`` aggregate whole tables.  Inside
  the exports their inputs are first semi-joined to the orders or routes the
  window touches; that is exact because those ids are the grouping keys.  The
  semi-join's build side is the slice's distinct ids, which AQE broadcasts
  when it is small and shuffles otherwise.
* Joins fan out (repeated pings, orders sharing a load, several drivers) and
  nothing is deduplicated, by design.  The aggregates combine partially before
  their shuffle.
* What belongs to a route (its orders, their Ship IDs, drivers and equipment) is
  put together first, and the facts join that once.  The rows of a busy route
  or stop are dealt into shares of limited size for their join, and its details
  go to each share.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions import columns as C
from haulwise.sources.tables import FreightSources

SHIP_ID_TYPE = "Ship ID"
#: Facts of one route or stop that a task joins together; of busier ones it gets a share.
ROUTE_SHARE = 100_000


def in_window(ts: str, lo, hi) -> Column:
    """``lo < ts <= hi`` on a change time; NULL never matches.

    A bound of None leaves that side open (a stream's micro-batch is its own
    slice), but a NULL change time still never matches.
    """
    c = F.col(ts)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c > C.ntz_lit(lo))
    if hi is not None:
        cond = cond & (c <= C.ntz_lit(hi))
    return cond


def is_live(flag: str = "is_deleted") -> Column:
    """Not soft-deleted; a NULL flag counts as deleted."""
    return F.col(flag) == F.lit(False)


def customer_filter(codes: Sequence[str], column: str = "customer_code") -> Column:
    """Exact-match allow-list; an empty list keeps nothing."""
    codes = list(codes)
    if not codes:
        return F.lit(False)
    return F.col(column).isin(codes)


def changed_pings(pings: DataFrame, lo, hi) -> DataFrame:
    """Live pings with both coordinates changed inside ``(lo, hi]``."""
    return pings.where(
        in_window("updated_at_utc", lo, hi)
        & is_live()
        & F.col("current_location_latitude").isNotNull()
        & F.col("current_location_longitude").isNotNull()
    )


def changed_stop_events(events: DataFrame, lo, hi) -> DataFrame:
    """Stop events that happened and changed inside ``(lo, hi]``."""
    return events.where(
        in_window("updated_at_utc", lo, hi) & F.col("actual_event_at_utc").isNotNull()
    )


def usable_ship_references(refs: DataFrame, reference_type: str = SHIP_ID_TYPE) -> DataFrame:
    """Live references of the exact type whose value is not blank.

    Blank means empty after removing ASCII spaces only; a tab or no-break
    space counts as content.  The value itself is kept untrimmed.
    """
    return refs.where(
        (F.col("reference_type") == F.lit(reference_type))
        & is_live()
        & F.col("value").isNotNull()
        & (C.strip_spaces("value") != F.lit(""))
    )


def latest_ship_id(refs: DataFrame, orders_of_interest: DataFrame | None = None) -> DataFrame:
    """Each order's most recently updated usable Ship ID value.

    Rows without an update time take no part in the ranking, so an order whose
    usable rows all lack one gets a NULL ship_id.  Ties on time go to the
    greatest value.  ``orders_of_interest`` (a frame with ``order_id``) limits
    the work to those orders.
    """
    usable = usable_ship_references(refs).select("order_id", "value", "updated_at_utc")
    if orders_of_interest is not None:
        usable = usable.join(orders_of_interest.select("order_id").distinct(), "order_id", "left_semi")
    rank = F.when(
        F.col("updated_at_utc").isNotNull(), F.struct(F.col("updated_at_utc"), F.col("value"))
    )
    return usable.groupBy("order_id").agg(F.max_by("value", rank).alias("ship_id"))


def route_equipment(events: DataFrame, routes_of_interest: DataFrame | None = None) -> DataFrame:
    """Per route, the greatest trailer list and greatest tractor over its events.

    The two maxima are independent and compare whole texts, so '9' beats '10'
    and 'UNKNOWN' can win.  No time, delete or validity filter applies.
    """
    ev = events.select("route_id", "trailer_numbers", "tractor_number")
    if routes_of_interest is not None:
        ev = ev.join(routes_of_interest.select("route_id").distinct(), "route_id", "left_semi")
    return (
        ev.groupBy("route_id")
        .agg(F.max("trailer_numbers").alias("trailer_numbers"), F.max("tractor_number").alias("tractor_number"))
        .withColumn("first_trailer", C.first_list_item("trailer_numbers"))
    )


def _routes_of(facts: DataFrame, src: FreightSources) -> DataFrame:
    """``route_id`` and load of the routes that ``facts`` mention."""
    touched = facts.select("route_id").distinct()
    return src.routes.join(touched, "route_id", "left_semi").select("route_id", F.col("load_number").alias("_route_load"))


def _with_orders(routes: DataFrame, src: FreightSources, codes: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """``routes`` with every allowed order on the route's load, and the order's columns ``also``."""
    orders = src.orders.where(customer_filter(codes)).select(
        "order_id", *also, F.col("load_number").alias("_order_load")
    )
    return routes.join(orders, F.col("_route_load") == F.col("_order_load")).drop("_route_load", "_order_load")


def _with_equipment(routes: DataFrame, src: FreightSources) -> DataFrame:
    """``routes`` with each live driver assignment and the fallback equipment."""
    drivers = src.driver_assignments.where(is_live()).select(
        "route_id",
        F.col("tractor_identifier").alias("driver_assignments_tractor_identifier"),
        F.col("driver1_name").alias("driver_assignments_driver1_name"),
    )
    equipment = route_equipment(src.stop_events, routes).select(
        "route_id",
        F.col("first_trailer").alias("stop_events_trailer_numbers_first"),
        F.col("tractor_number").alias("stop_events_tractor_number"),
    )
    return routes.join(drivers, "route_id", "left").join(equipment, "route_id", "left")


def _in_shares(facts: DataFrame, details: DataFrame, key: str, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """Joins ``facts`` to the small table ``details``, the rows of a busy ``key`` in shares of about ``ROUTE_SHARE``.

    Rows are counted in ``counted``, if given: the facts before other joins repeated them.
    Those without a key match nothing and are spread, too.
    """
    rows = (facts if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # at most one key per ROUTE_SHARE facts
    busy = rows.where(F.col("_rows") > ROUTE_SHARE).select(key, F.ceil(F.col("_rows") / ROUTE_SHARE).alias("_shares"))
    busy = F.broadcast(busy)
    fact_id = "tracking_update_id" if "tracking_update_id" in facts.columns else "stop_event_id"
    any_share = F.xxhash64(fact_id)
    share = F.when(F.col(key).isNull(), any_share).otherwise(F.coalesce(F.pmod(any_share, "_shares"), F.lit(0)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_shares", F.lit(1)) - 1))
    dealt = facts.join(busy, key, "left").withColumn("_share", share).drop("_shares")
    copied = details.join(busy, key, "left").withColumn("_share", every).drop("_shares")
    return dealt.join(copied, [key, "_share"], how).drop("_share")


def _on_route(facts: DataFrame, details: DataFrame) -> DataFrame:
    """Joins ``facts`` to the ``details`` of their route."""
    return _in_shares(facts, details, "route_id")


def _with_ship_id(pairs: DataFrame, src: FreightSources, how: str) -> DataFrame:
    latest = latest_ship_id(src.order_references, pairs)
    if how == "flag":
        flagged = latest.withColumn("has_ship_reference", F.lit(True))
        return pairs.join(flagged, "order_id", "left").withColumn(
            "has_ship_reference", F.coalesce(F.col("has_ship_reference"), F.lit(False))
        )
    return pairs.join(latest, "order_id", how)


def _pairs(facts: DataFrame, src: FreightSources, codes: Sequence[str], how: str, also: Sequence[str] = ()) -> DataFrame:
    """Every fact-order pair with the order's latest Ship ID."""
    return _on_route(facts, _with_ship_id(_with_orders(_routes_of(facts, src), src, codes, also), src, how))


def flagged_trace_candidates(src: FreightSources, lo, hi, codes: Sequence[str]) -> DataFrame:
    """Every ping-order pair of the window with its Ship ID and a flag telling
    whether the order has a latest Ship ID row at all.

    Coverage counts and the trace export both derive from this one frame, so
    a tick scans and joins the window's facts once for both.
    """
    return _pairs(changed_pings(src.tracking_updates, lo, hi), src, codes, "flag")


def flagged_milestone_candidates(src: FreightSources, lo, hi, codes: Sequence[str]) -> DataFrame:
    """As ``flagged_trace_candidates`` for stop events."""
    return _pairs(_events_with_stops(src, lo, hi), src, codes, "flag")


def trace_slice(src: FreightSources, lo, hi, codes: Sequence[str]) -> DataFrame:
    """Ping-order pairs of the window before the Ship ID requirement."""
    pings = changed_pings(src.tracking_updates, lo, hi)
    return _on_route(pings, _with_orders(_routes_of(pings, src), src, codes))


def _events_with_stops(src: FreightSources, lo, hi) -> DataFrame:
    """Stop events of the window with their stop's place and route."""
    events = changed_stop_events(src.stop_events, lo, hi).drop("route_id")
    stops = src.route_stops.select(
        "route_stop_id", "route_id", "sequence", "locality", "administrative_area1_code"
    )
    return events.join(stops, "route_stop_id")


def trace_candidates(src: FreightSources, lo, hi, codes: Sequence[str]) -> DataFrame:
    return _pairs(changed_pings(src.tracking_updates, lo, hi), src, codes, "left").select(
        "tracking_update_id", "order_id", "ship_id"
    )


def milestone_candidates(src: FreightSources, lo, hi, codes: Sequence[str]) -> DataFrame:
    return _pairs(_events_with_stops(src, lo, hi), src, codes, "left").select(
        "stop_event_id", "order_id", "ship_id"
    )


def coverage(candidates: DataFrame) -> DataFrame:
    """One row: candidate rows, those with a Ship ID, and those without."""
    return candidates.agg(
        F.count(F.lit(1)).cast("long").alias("rows_before_ship_id_filter"),
        F.count("ship_id").cast("long").alias("rows_with_ship_id"),
    ).withColumn(
        "rows_without_ship_id", F.col("rows_before_ship_id_filter") - F.col("rows_with_ship_id")
    )


TRACE_COLUMNS = [
    "tracking_update_id", "order_id", "ship_id", "current_location_city",
    "current_location_state", "source_created_at_utc", "source_created_at_timezone",
    "current_location_latitude", "current_location_longitude", "sequence",
    "tracking_updates_trailer_number", "stop_events_trailer_numbers_first",
    "driver_assignments_tractor_identifier", "stop_events_tractor_number",
    "driver_assignments_driver1_name", "updated_at_utc",
]

MILESTONE_COLUMNS = [
    "stop_event_id", "order_id", "ship_id", "event_type", "late_arrival_reason_code",
    "actual_event_at_utc", "actual_timezone", "locality", "administrative_area1_code",
    "sequence", "updated_at_utc",
]


def trace_extract(src: FreightSources, lo, hi, codes: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """The trace export rows of the window (every join combination is a row), with the order's columns ``also``."""
    pings = changed_pings(src.tracking_updates, lo, hi)
    routes = _with_equipment(_routes_of(pings, src), src)
    details = _with_ship_id(_with_orders(routes, src, codes, also), src, "inner")
    return _trace_rows(_on_route(pings, details), pings, src, also)


def trace_extract_from(cands: DataFrame, src: FreightSources) -> DataFrame:
    """Trace export rows from ping-order pairs that have a Ship ID row.

    Accepts flagged candidates too (rows without a Ship ID row drop).
    """
    if "has_ship_reference" in cands.columns:
        cands = cands.where(F.col("has_ship_reference")).drop("has_ship_reference")
    return _trace_rows(_on_route(cands, _with_equipment(cands.select("route_id").distinct(), src)), cands, src)


def _trace_rows(rows: DataFrame, pings: DataFrame, src: FreightSources, also: Sequence[str] = ()) -> DataFrame:
    """The export's columns of ``rows``, which have all but their stop's sequence and come from ``pings``."""
    stops = src.route_stops.select(F.col("route_stop_id").alias("stop_id"), "sequence")
    joined = _in_shares(rows, stops, "stop_id", "left", counted=pings)
    return joined.withColumnRenamed("trailer_number", "tracking_updates_trailer_number").select(*TRACE_COLUMNS, *also)


def milestone_extract(src: FreightSources, lo, hi, codes: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """The milestone export rows of the window (every join combination is a row), with the order's columns ``also``."""
    return milestone_extract_from(_pairs(_events_with_stops(src, lo, hi), src, codes, "inner", also), src, also)


def milestone_extract_from(cands: DataFrame, src: FreightSources, also: Sequence[str] = ()) -> DataFrame:
    """Milestone export rows from stop-event-order pairs that have a Ship ID row."""
    if "has_ship_reference" in cands.columns:
        cands = cands.where(F.col("has_ship_reference"))
    return cands.select(*MILESTONE_COLUMNS, *also)

