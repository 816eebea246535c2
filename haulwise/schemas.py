"""Fixed schemas of the source tables and of the export's own state.

Sources are read with these schemas instead of inferring them, so a tick never
changes behaviour because one file carries an unexpected type.  All times are
UTC wall-clock values held as ``TIMESTAMP_NTZ``: no session time zone ever
touches them.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_COORD = T.DecimalType(9, 6)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FREIGHT_ORDERS = _schema(
    ("order_id", _L), ("order_number", _S), ("customer_order_number", _S),
    ("load_number", _L), ("customer_code", _S), ("customer_name", _S),
)

ORDER_REFERENCES = _schema(
    ("order_reference_id", _L), ("order_id", _L), ("order_number", _S),
    ("reference_type", _S), ("value", _S), ("edi_qualifier", _S),
    ("updated_at_utc", _TS), ("is_deleted", _B),
)

ROUTES = _schema(
    ("route_id", _L), ("load_number", _L), ("carrier_id", _L),
    ("carrier_code", _S), ("carrier_name", _S),
)

ROUTE_STOPS = _schema(
    ("route_stop_id", _L), ("route_id", _L), ("sequence", _I),
    ("locality", _S), ("administrative_area1_code", _S),
)

DRIVER_ASSIGNMENTS = _schema(
    ("driver_assignment_id", _L), ("route_id", _L), ("tractor_identifier", _S),
    ("driver1_name", _S), ("is_deleted", _B),
)

TRACKING_UPDATES = _schema(
    ("tracking_update_id", _L), ("route_id", _L), ("stop_id", _L),
    ("current_location_city", _S), ("current_location_state", _S),
    ("current_location_latitude", _COORD), ("current_location_longitude", _COORD),
    ("source_created_at_utc", _TS), ("source_created_at_timezone", _S),
    ("trailer_number", _S), ("updated_at_utc", _TS), ("is_deleted", _B),
)

STOP_EVENTS = _schema(
    ("stop_event_id", _L), ("route_stop_id", _L), ("route_id", _L),
    ("event_type", _S), ("late_arrival_reason_code", _S),
    ("actual_event_at_utc", _TS), ("actual_timezone", _S),
    ("trailer_numbers", _S), ("tractor_number", _S), ("updated_at_utc", _TS),
)

DELIVERY_LEDGER = _schema(
    ("ledger_entry_id", _L), ("commit_seq", _L), ("pipeline", _S),
    ("natural_key", _S), ("status", _S), ("response_code", _I),
    ("response_body", _S), ("sent_at_utc", _TS), ("failed_at_utc", _TS),
)

SYNC_CURSORS = _schema(
    ("commit_seq", _L), ("pipeline", _S), ("last_synced_at_utc", _TS),
    ("last_run_status", _S), ("last_run_at_utc", _TS),
)

# A ledger entry as a tick produces it, before it is given a commit number.
LEDGER_ENTRY = _schema(
    ("pipeline", _S), ("natural_key", _S), ("status", _S), ("response_code", _I),
    ("response_body", _S), ("sent_at_utc", _TS), ("failed_at_utc", _TS),
)

# The final reply of one delivered document.
DELIVERY_RESULT = _schema(
    ("pipeline", _S), ("natural_key", _S), ("status", _S), ("response_code", _I),
    ("response_body", _S), ("attempts", _I),
)

# One tick's summary, as returned to the caller.
RUN_RESULT = _schema(
    ("pipeline", _S), ("status", _S), ("rows_seen", _L), ("rows_sent", _L),
    ("rows_skipped_dedup", _L), ("rows_dlq", _L), ("rows_skipped_invalid", _L),
    ("rows_transient_failed", _L), ("cursor_start", _TS), ("run_started", _TS),
    ("window_hours", T.DoubleType()),
)

DEVICE_BACKLOG = T.StructType([
    T.StructField("backlog_ping_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("current_location_latitude", T.DecimalType(9, 6)),
    T.StructField("current_location_longitude", T.DecimalType(9, 6)),
    T.StructField("source_created_at_utc", T.TimestampNTZType()),
    T.StructField("source_created_at_timezone", T.StringType()),
    T.StructField("uploaded_at_utc", T.TimestampNTZType()),
])

SOURCE_SCHEMAS = {
    "device_backlog": DEVICE_BACKLOG,
    "freight_orders": FREIGHT_ORDERS,
    "order_references": ORDER_REFERENCES,
    "routes": ROUTES,
    "route_stops": ROUTE_STOPS,
    "driver_assignments": DRIVER_ASSIGNMENTS,
    "tracking_updates": TRACKING_UPDATES,
    "stop_events": STOP_EVENTS,
    "delivery_ledger": DELIVERY_LEDGER,
    "sync_cursors": SYNC_CURSORS,
}
