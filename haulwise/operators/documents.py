"""Validation, natural keys and partner documents for export rows.

Each function adds columns to an export frame and keeps every input row, so
the caller can route rows by ``reason``:

* ``invalid``  - the Ship ID is NULL or '' (not stripped) or the time is NULL;
* ``bad_zone`` - the zone is not an exact IANA database name ('' and 'CST'
  included), so no abbreviation or offset exists;
* NULL - the row becomes a document; only then are key and document set.

Documents are built as structs and serialised with ``to_json``, which leaves
out NULL fields at every depth, so optional keys are omitted, never null.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulwise.functions import columns as C
from haulwise.functions import zones

SOURCE = "carrier"

TRACE_SNAPSHOT_COLUMNS = [
    "ship_id", "current_location_city", "current_location_state",
    "source_created_at_utc", "source_created_at_timezone",
    "current_location_latitude", "current_location_longitude", "sequence",
    "tracking_updates_trailer_number", "stop_events_trailer_numbers_first",
    "driver_assignments_tractor_identifier", "stop_events_tractor_number",
    "driver_assignments_driver1_name",
]

MILESTONE_SNAPSHOT_COLUMNS = [
    "ship_id", "event_type", "late_arrival_reason_code", "actual_event_at_utc",
    "actual_timezone", "locality", "administrative_area1_code", "sequence",
]


def snapshot_json(df: DataFrame, cols: list[str]) -> Column:
    """The named input columns as a JSON object for the outcome log.

    NULLs are written as null, timestamps as their key text, decimals as
    numbers of equal value, text unchanged.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields = []
    for name in cols:
        c = F.col(name)
        if isinstance(types.get(name), (T.TimestampNTZType, T.TimestampType)):
            c = C.key_time(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _reason(ship_id: str, ts: str) -> Column:
    invalid = F.col(ship_id).isNull() | (F.col(ship_id) == F.lit("")) | F.col(ts).isNull()
    return (
        F.when(invalid, F.lit("invalid"))
        .when(~F.col("zone_ok"), F.lit("bad_zone"))
    )


def _only_valid(c: Column) -> Column:
    return F.when(F.col("reason").isNull(), c)


def with_resources(df: DataFrame) -> DataFrame:
    """Adds the resource that a ping reports and its type.

    A trailer from the ping, else from the route's fallback list; a tractor
    from the driver assignment, else from the route; else the driver's name
    (stripped, kept even when it reads UNKNOWN); else nothing.

    Each text is stripped once, in a step of its own: written out wherever it
    is needed, that is most of the work for a document.
    """
    texts = {
        "_trailer": "tracking_updates_trailer_number", "_route_trailer": "stop_events_trailer_numbers_first",
        "_truck": "driver_assignments_tractor_identifier", "_route_truck": "stop_events_tractor_number",
        "_driver": "driver_assignments_driver1_name",
    }
    stripped = df.select("*", *[C.strip(c).alias(name) for name, c in texts.items()])
    found = stripped.select(
        *df.columns,
        C.first_usable("_trailer", "_route_trailer").alias("_trailer"),
        C.first_usable("_truck", "_route_truck").alias("_truck"),
        F.when(F.col("_driver") != F.lit(""), F.col("_driver")).alias("_driver"),
    )
    kind = (
        F.when(F.col("_trailer").isNotNull(), F.lit("Trailer"))
        .when(F.col("_truck").isNotNull(), F.lit("Truck"))
        .when(F.col("_driver").isNotNull(), F.lit("Driver"))
    )
    return found.select(*df.columns, F.coalesce("_trailer", "_truck", "_driver").alias("resource_id"), kind.alias("resource_type"))


def _coordinate_text(c: str) -> Column:
    # Decimals print with their scale ('0.000500'), matching the stored value.
    return F.col(c).cast("string")


def trace_documents(extract: DataFrame, *, exact_offsets: bool = False, few_rows: bool = False) -> DataFrame:
    """Validate trace rows and add natural_key, document fields and payload_json."""
    df = with_resources(extract)
    df = zones.with_time_labels(
        df, "source_created_at_utc", "source_created_at_timezone", exact_offsets=exact_offsets, few_rows=few_rows
    )
    df = df.withColumn("reason", _reason("ship_id", "source_created_at_utc"))
    fallback = F.concat(
        _coordinate_text("current_location_latitude"), F.lit(","),
        _coordinate_text("current_location_longitude"),
    )
    key = C.natural_key(
        F.lit("trace"), F.col("ship_id"), F.coalesce(F.col("resource_id"), fallback), F.col("key_time")
    )
    lat = F.col("current_location_latitude").cast("double")
    lon = F.col("current_location_longitude").cast("double")
    seq = C.stop_sequence("sequence")
    city = C.optional_text("current_location_city")
    state = C.optional_text("current_location_state")
    time = F.struct(
        F.col("date_time").alias("dateTime"),
        F.col("zone_code").alias("timeZoneCode"),
        F.col("zone_offset").alias("timeZoneOffset"),
    )
    trace = F.struct(
        time.alias("time"),
        F.struct(lat.alias("latitude"), lon.alias("longitude")).alias("coordinate"),
        F.col("resource_id").alias("resourceId"),
        F.col("resource_type").alias("resourceType"),
        seq.alias("stopsequenceNumber"),
    )
    payload = F.struct(
        F.col("ship_id").cast("string").alias("loadNumber"),
        F.lit(SOURCE).alias("source"),
        F.array(trace).alias("traces"),
        city.alias("eventCity"),
        state.alias("eventState"),
    )
    return df.select(
        *extract.columns,
        "reason",
        _only_valid(key).alias("natural_key"),
        _only_valid(F.col("ship_id").cast("string")).alias("load_number"),
        _only_valid(F.col("date_time")).alias("date_time"),
        _only_valid(F.col("zone_code")).alias("zone_code"),
        _only_valid(F.col("zone_offset")).alias("zone_offset"),
        _only_valid(lat).alias("latitude"),
        _only_valid(lon).alias("longitude"),
        _only_valid(F.col("resource_id")).alias("resource_id"),
        _only_valid(F.col("resource_type")).alias("resource_type"),
        _only_valid(seq).alias("stop_sequence"),
        _only_valid(city).alias("event_city"),
        _only_valid(state).alias("event_state"),
        _only_valid(F.to_json(payload)).alias("payload_json"),
    )


def milestone_documents(extract: DataFrame, *, exact_offsets: bool = False, few_rows: bool = False) -> DataFrame:
    """Validate milestone rows and add natural_key, EDI 214 fields and payload_json.

    The key holds the raw event type and the time only: stop, city and reason
    corrections do not produce a new key.
    """
    df = zones.with_time_labels(
        extract, "actual_event_at_utc", "actual_timezone", exact_offsets=exact_offsets, few_rows=few_rows
    )
    df = df.withColumn("reason", _reason("ship_id", "actual_event_at_utc"))
    key = C.natural_key(F.lit("milestone"), F.col("ship_id"), F.col("event_type"), F.col("key_time"))
    code = C.event_code("event_type")
    reason_code = C.reason_code("late_arrival_reason_code")
    seq = C.stop_sequence("sequence")
    city = C.optional_text("locality")
    state = C.optional_text("administrative_area1_code")
    time = F.struct(
        F.col("date_time").alias("dateTime"),
        F.col("zone_code").alias("timeZoneCode"),
        F.col("zone_offset").alias("timeZoneOffset"),
    )
    payload = F.struct(
        code.alias("eventCode"),
        reason_code.alias("reasonCode"),
        F.col("ship_id").cast("string").alias("loadNumber"),
        F.lit(SOURCE).alias("source"),
        time.alias("time"),
        city.alias("eventCity"),
        state.alias("eventState"),
        seq.alias("stopsequenceNumber"),
    )
    return df.select(
        *extract.columns,
        "reason",
        _only_valid(key).alias("natural_key"),
        _only_valid(F.col("ship_id").cast("string")).alias("load_number"),
        _only_valid(code).alias("event_code"),
        _only_valid(reason_code).alias("reason_code"),
        _only_valid(F.col("date_time")).alias("date_time"),
        _only_valid(F.col("zone_code")).alias("zone_code"),
        _only_valid(F.col("zone_offset")).alias("zone_offset"),
        _only_valid(city).alias("event_city"),
        _only_valid(state).alias("event_state"),
        _only_valid(seq).alias("stop_sequence"),
        _only_valid(F.to_json(payload)).alias("payload_json"),
    )


def stop_event_codes(events: DataFrame, stops: DataFrame) -> DataFrame:
    """EDI 214 event and reason codes, stop sequence and place of each event."""
    one = events.dropDuplicates(["stop_event_id"])
    st = stops.select("route_stop_id", "sequence", "locality", "administrative_area1_code")
    return one.join(st, "route_stop_id", "left").select(
        "stop_event_id",
        C.event_code("event_type").alias("event_code"),
        C.reason_code("late_arrival_reason_code").alias("reason_code"),
        C.stop_sequence("sequence").alias("stop_sequence"),
        C.optional_text("locality").alias("event_city"),
        C.optional_text("administrative_area1_code").alias("event_state"),
    )


def time_labels(facts: DataFrame, id_col: str, ts: str, zone: str) -> DataFrame:
    """Document time fields of every distinct fact with a time."""
    one = facts.where(F.col(ts).isNotNull()).dropDuplicates([id_col]).select(id_col, ts, zone)
    return zones.with_time_labels(one, ts, zone).select(
        id_col, "date_time", "key_time", "zone_ok", "zone_code", "zone_offset"
    )


def labels_outside_years(facts: dict[str, tuple[DataFrame, str, str, str]], first_year: int, last_year: int) -> DataFrame:
    """Time labels of facts in a valid zone dated before ``first_year`` or after ``last_year``.

    ``facts`` maps a table's name to its rows and the names of its id, time and
    zone columns.  Such dates mostly come from a device's wrong clock.
    """
    parts = []
    for name, (rows, id_col, ts, zone) in facts.items():
        far = rows.where(F.col(zone).isNotNull() & ~F.year(ts).between(first_year, last_year))
        one = far.dropDuplicates([id_col]).select(
            F.lit(name).alias("source_table"), F.col(id_col).alias("row_id"), F.col(ts).alias("event_at_utc"), F.col(zone).alias("zone")
        )
        parts.append(one)
    labelled = zones.with_time_labels(reduce(DataFrame.unionByName, parts), "event_at_utc", "zone")
    return labelled.where("zone_ok").select("source_table", "row_id", "event_at_utc", "zone", "zone_code", "zone_offset")


def quarantine(documents: DataFrame, id_col: str, zone_col: str) -> DataFrame:
    """Rows that cannot become documents, with the reason."""
    return documents.where(F.col("reason").isNotNull()).select(
        id_col, "order_id", "reason", zone_col, "ship_id"
    )


def key_multiplicity(documents: DataFrame) -> DataFrame:
    """Per natural key of valid documents: rows carrying it, and the repeats."""
    return (
        documents.where(F.col("reason").isNull())
        .groupBy("natural_key")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .withColumn("dedup_rows", F.col("rows") - F.lit(1))
    )


def apply_transform(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a user transform and check it returns the columns a feed needs.

    A transform maps export rows to rows with ``reason`` (NULL to send),
    ``natural_key`` and ``payload_json``; it must keep one row per input row.
    """
    out = transform(rows)
    missing = {"reason", "natural_key", "payload_json"} - set(out.columns)
    if missing:
        raise ValueError(f"transform result lacks columns {sorted(missing)}")
    return out.withColumn(
        "natural_key", F.when(F.col("reason").isNull(), F.col("natural_key"))
    ).withColumn("payload_json", F.when(F.col("reason").isNull(), F.col("payload_json")))
