"""Documents, keys, labels and column rules on small made-up rows with answers worked out by hand."""

import hashlib
import json
from datetime import datetime
from decimal import Decimal

from haulwise.functions import columns as C
from haulwise.functions import zones as Z
from haulwise.operators import documents as D
from haulwise.operators import extract as X

SEEN = datetime(2026, 2, 11, 16, 45, 20)

PING = {
    "order_id": (7, "bigint"), "ship_id": ("SHP-70318", "string"),
    "current_location_city": ("Boise", "string"), "current_location_state": ("ID", "string"),
    "source_created_at_utc": (SEEN, "timestamp_ntz"), "source_created_at_timezone": ("America/Boise", "string"),
    "current_location_latitude": (Decimal("43.615020"), "decimal(9,6)"),
    "current_location_longitude": (Decimal("-116.202300"), "decimal(9,6)"),
    "sequence": (2, "int"), "tracking_updates_trailer_number": ("TL-5501", "string"),
    "stop_events_trailer_numbers_first": (None, "string"), "driver_assignments_tractor_identifier": (None, "string"),
    "stop_events_tractor_number": (None, "string"), "driver_assignments_driver1_name": (None, "string"),
}

EVENT = {
    "order_id": (7, "bigint"), "ship_id": ("SHP-70318", "string"), "event_type": ("Hook Loaded", "string"),
    "late_arrival_reason_code": ("BG", "string"), "actual_event_at_utc": (SEEN, "timestamp_ntz"),
    "actual_timezone": ("America/Boise", "string"), "locality": ("Nampa", "string"),
    "administrative_area1_code": ("ID", "string"), "sequence": (4, "int"),
}

NO_RESOURCE = {"tracking_updates_trailer_number": None}


def documents(spark, build, usual, changes):
    """The document of the usual row under each of ``changes``, in their order."""
    types = "n int, " + ", ".join(f"{name} {kind}" for name, (_, kind) in usual.items())
    rows = [(n, *(change.get(name, value) for name, (value, _) in usual.items())) for n, change in enumerate(changes)]
    return build(spark.createDataFrame(rows, types)).orderBy("n").collect()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_full_and_bare_ping_documents(spark):
    bare = {
        **NO_RESOURCE, "ship_id": "9", "current_location_city": None, "current_location_state": "", "sequence": 0,
        "source_created_at_timezone": None, "current_location_latitude": Decimal("0.000500"),
        "current_location_longitude": Decimal("-12.25"),
    }
    full, bare = documents(spark, D.trace_documents, PING, [{}, bare])
    assert json.loads(full["payload_json"]) == {
        "source": "carrier", "loadNumber": "SHP-70318", "eventCity": "Boise", "eventState": "ID",
        "traces": [{
            "resourceType": "Trailer", "resourceId": "TL-5501", "stopsequenceNumber": 2,
            "coordinate": {"longitude": -116.2023, "latitude": 43.61502},
            "time": {"timeZoneOffset": "UTC-7", "timeZoneCode": "MST", "dateTime": "2026-02-11T16:45:20Z"},
        }],
    }
    assert full["natural_key"] == sha("trace|SHP-70318|TL-5501|2026-02-11T16:45:20")
    assert json.loads(bare["payload_json"]) == {
        "source": "carrier", "loadNumber": "9",
        "traces": [{
            "coordinate": {"longitude": -12.25, "latitude": 0.0005},
            "time": {"timeZoneOffset": "UTC+0", "timeZoneCode": "UTC", "dateTime": "2026-02-11T16:45:20Z"},
        }],
    }
    assert bare["natural_key"] == sha("trace|9|0.000500,-12.250000|2026-02-11T16:45:20")


def test_reported_resource(spark):
    trailer, tractor, driver = "stop_events_trailer_numbers_first", "driver_assignments_tractor_identifier", "driver_assignments_driver1_name"
    expected = [
        ({trailer: "TL-88", tractor: "K-17"}, ("TL-5501", "Trailer")),
        ({"tracking_updates_trailer_number": "\tUnKnown ", trailer: " TL-88", tractor: "K-17"}, ("TL-88", "Trailer")),
        ({**NO_RESOURCE, tractor: "K-17\t", "stop_events_tractor_number": "K-90", driver: "Ada Quill"}, ("K-17", "Truck")),
        ({**NO_RESOURCE, tractor: "UNKNOWN", "stop_events_tractor_number": "K-90"}, ("K-90", "Truck")),
        ({**NO_RESOURCE, trailer: "  ", driver: " Ada Quill"}, ("Ada Quill", "Driver")),
        ({**NO_RESOURCE, driver: "unknown"}, ("unknown", "Driver")),
        ({**NO_RESOURCE, driver: "\t"}, (None, None)),
    ]
    found = documents(spark, D.trace_documents, PING, [change for change, _ in expected])
    assert [(r["resource_id"], r["resource_type"]) for r in found] == [resource for _, resource in expected]


def test_rows_without_document(spark):
    zone = "source_created_at_timezone"
    expected = [
        ({"ship_id": None}, "invalid"), ({"ship_id": "", zone: "nowhere"}, "invalid"), ({"source_created_at_utc": None}, "invalid"),
        ({zone: ""}, "bad_zone"), ({zone: "MDT"}, "bad_zone"), ({zone: "america/boise"}, "bad_zone"), ({zone: "America/Boise "}, "bad_zone"),
        ({"ship_id": " "}, None), ({"ship_id": " "}, None),
    ]
    for r, (_, reason) in zip(documents(spark, D.trace_documents, PING, [change for change, _ in expected]), expected):
        assert r["reason"] == reason
        assert (r["payload_json"] is None) == (r["natural_key"] is None) == (reason is not None)


def test_event_documents(spark):
    plain = {"event_type": None, "late_arrival_reason_code": "", "locality": "", "administrative_area1_code": None, "sequence": -1}
    corrected = {"locality": "Caldwell", "late_arrival_reason_code": None, "sequence": 5}
    full, plain, corrected, undated = documents(spark, D.milestone_documents, EVENT, [{}, plain, corrected, {"actual_event_at_utc": None}])
    time = {"dateTime": "2026-02-11T16:45:20Z", "timeZoneCode": "MST", "timeZoneOffset": "UTC-7"}
    assert json.loads(full["payload_json"]) == {
        "source": "carrier", "loadNumber": "SHP-70318", "eventCode": "AF", "reasonCode": "BG",
        "stopsequenceNumber": 4, "eventCity": "Nampa", "eventState": "ID", "time": time,
    }
    assert json.loads(plain["payload_json"]) == {
        "source": "carrier", "loadNumber": "SHP-70318", "eventCode": "A9", "reasonCode": "NS", "time": time,
    }
    assert full["natural_key"] == corrected["natural_key"] == sha("milestone|SHP-70318|Hook Loaded|2026-02-11T16:45:20")
    assert plain["natural_key"] == sha("milestone|SHP-70318||2026-02-11T16:45:20")
    assert undated["reason"] == "invalid"


def test_event_codes_need_the_exact_type(spark):
    types = ["Terminal Arrival", "Terminal Departure", "Drop Empty", "Drop Unloading Begin", "terminal arrival", "Drop Empty ", "Check Call"]
    found = documents(spark, D.milestone_documents, EVENT, [{"event_type": t} for t in types])
    assert [r["event_code"] for r in found] == ["X3", "X1", "CP", "X6", "A9", "A9", "A9"]


def test_zone_labels_around_clock_changes(spark):
    expected = [
        # the hour that the clock skips in Denver, and the one it repeats
        (datetime(2026, 3, 8, 8, 59, 59, 999999), "America/Denver", "MST", "UTC-7"),
        (datetime(2026, 3, 8, 9), "America/Denver", "MDT", "UTC-6"),
        (datetime(2026, 11, 1, 7, 59), "America/Denver", "MDT", "UTC-6"),
        (datetime(2026, 11, 1, 8), "America/Denver", "MST", "UTC-7"),
        # a daylight-saving period of one week
        (datetime(2000, 10, 10, 12), "America/Recife", "-02", "UTC-2"),
        # years before and long after the published rules
        (datetime(1970, 7, 1), "America/Denver", "MDT", "UTC-6"),
        (datetime(2150, 7, 1), "America/Denver", "MDT", "UTC-6"),
        # minutes count up from the full hour below
        (datetime(2026, 7, 1), "Asia/Kathmandu", "+0545", "UTC+5:45"),
        (datetime(2026, 7, 1), "Pacific/Marquesas", "-0930", "UTC-10:30"),
        (datetime(2026, 7, 1), None, "UTC", "UTC+0"),
    ]
    rows = spark.createDataFrame([(n, at, zone) for n, (at, zone, _, _) in enumerate(expected)], "n int, t timestamp_ntz, z string")
    found = Z.with_time_labels(rows, "t", "z").orderBy("n").collect()
    assert [(r["zone_ok"], r["zone_code"], r["zone_offset"]) for r in found] == [(True, code, offset) for _, _, code, offset in expected]
    minutes = spark.createDataFrame([(-570,), (345,), (0,)], "m int")
    assert [r[0] for r in minutes.select(Z.offset_text("m", exact=True)).collect()] == ["UTC-9:30", "UTC+5:45", "UTC+0"]


def test_time_text_in_any_session_zone(spark):
    times = [datetime(2026, 3, 8, 2, 15, 9, 70), datetime(2026, 3, 8, 2, 15, 9)]
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        found = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(C.zulu_datetime("t"), C.key_time("t")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [r[0] for r in found] == ["2026-03-08T02:15:09Z"] * 2
    assert [r[1] for r in found] == ["2026-03-08T02:15:09.000070", "2026-03-08T02:15:09"]


def test_text_rules(spark):
    texts = spark.createDataFrame([(0, "T1, T2"), (1, ", T2"), (2, ""), (3, None), (4, " BG")], "n int, s string").orderBy("n")
    found = texts.select(C.first_list_item("s"), C.reason_code("s"), C.natural_key(C.F.lit("x"), C.F.col("s"))).collect()
    assert [r[0] for r in found] == ["T1", "", "", None, " BG"]
    assert [r[1] for r in found] == ["T1, T2", ", T2", "NS", "NS", " BG"]
    assert found[3][2] == found[2][2] == sha("x|")


def test_reply_classes(spark):
    expected = {
        "sent": {200, 201, 299}, "failed_permanently": {400, 403, 409, 451},
        "failed_transient": {None, 302, 408, 425, 429, 500, 502, 599},
    }
    codes = spark.createDataFrame([(code,) for some in expected.values() for code in some], "c int")
    for code, found in codes.select("c", C.classify_response("c")).collect():
        assert code in expected[found], code


def test_no_customer_codes_select_no_rows(spark):
    assert spark.createDataFrame([("BLUPK",), (None,)], "customer_code string").where(X.customer_filter([])).isEmpty()
