"""Rows of a busy route, and pings without a stop, are spread over many tasks."""

from datetime import datetime

from pyspark.sql import functions as F

from haulwise import schemas
from haulwise.operators import extract as X
from haulwise.operators import state as S
from haulwise.plans import standard as ST
from haulwise.plans.feeds import FEEDS
from haulwise.plans.overlap import late_overlap
from haulwise.plans.tick import plan_outcomes
from haulwise.sources.tables import FreightSources


def table(spark, name, rows):
    """A source table with ``rows`` (dicts); columns left out are null."""
    schema = schemas.SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_pings_without_a_stop_do_not_meet_in_one_task(spark):
    day = datetime(2026, 4, 1)
    ping = {"route_id": 1, "updated_at_utc": day, "source_created_at_utc": day, "is_deleted": False}
    pings = table(spark, "tracking_updates", [{**ping, "tracking_update_id": i, "stop_id": 5 if i < 3 else None} for i in range(400)])
    pings = pings.withColumns({c: F.lit(1).cast(pings.schema[c].dataType) for c in ("current_location_latitude", "current_location_longitude")})
    src = FreightSources(
        tracking_updates=pings,
        stop_events=table(spark, "stop_events", []),
        route_stops=table(spark, "route_stops", [{"route_stop_id": 5, "route_id": 1, "sequence": 2}]),
        routes=table(spark, "routes", [{"route_id": 1, "load_number": 9}]),
        orders=table(spark, "freight_orders", [{"order_id": 3, "order_number": "3", "load_number": 9, "customer_code": "A"}]),
        order_references=table(spark, "order_references", [
            {"order_reference_id": 1, "order_id": 3, "reference_type": "Ship ID", "value": "S", "is_deleted": False, "updated_at_utc": day}
        ]),
        driver_assignments=table(spark, "driver_assignments", [{"driver_assignment_id": n, "route_id": 1, "is_deleted": False} for n in (1, 2)]),
    )
    # as for large tables: shuffled joins, and no small partitions put together
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = X.trace_extract(src, None, None, ["A"]).select("sequence", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 800 and sum(r["sequence"] is not None for r in rows) == 6
    assert len({r["task"] for r in rows if r["sequence"] is None}) > 4


def test_a_busy_route_is_joined_in_shares(spark, monkeypatch):
    monkeypatch.setattr(X, "ROUTE_SHARE", 50)
    facts = spark.range(401).select(F.col("id").alias("tracking_update_id"), F.when(F.col("id") < 400, 1).otherwise(2).alias("route_id"))
    details = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "route_id int, detail string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = X._on_route(facts, details).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r["tracking_update_id"], r["detail"]) for r in rows) == [(i, d) for i in range(400) for d in "ab"] + [(400, "c")]
    assert len({r["task"] for r in rows if r["route_id"] == 1}) > 3


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_documents_meet_their_keys_in_one_join(spark):
    rows = spark.createDataFrame([], "row_id long, natural_key string, reason string, order_ts timestamp_ntz, payload_json string, row_json string")
    rows = rows.union(spark.range(1).selectExpr("id", "'k'", "null", "null", "'p'", "'r'"))
    ledger = spark.range(1).selectExpr("'trace' as pipeline", "string(id) as natural_key")
    # one join of keys and ledger, and one of documents and keys
    assert optimized(plan_outcomes(rows, ledger, "trace")).count("Join ") == 2


def test_only_the_first_document_of_a_key_is_kept(spark):
    columns = "natural_key string, reason string, order_ts timestamp_ntz, payload_json string, group_key string"
    day = datetime(2026, 4, 1)
    rows = spark.createDataFrame([
        ("k", None, None, "a", "S"), ("k", None, day, "c", "S"), ("k", None, day, "b", "S"), ("k", None, datetime(2026, 4, 2), "a", "S"),
        ("l", None, None, "d", "T"), ("l", None, None, "d", "T"), (None, "invalid", day, None, "S"),
    ], columns).selectExpr("'trace' as pipeline", "*", "order_ts as send_ts")
    first = S.first_documents(rows).select("natural_key", "payload_json", "order_ts", "group_key").collect()
    assert sorted(map(tuple, first)) == [("k", "b", day, "S"), ("l", "d", None, "T")]


def test_documents_are_not_written_before_the_first_of_each_key_is_chosen(spark, sf0001):
    files = ST.new_documents(spark, sf0001, FEEDS["trace"]).inputFiles()
    assert any("tracking_updates.parquet" in f for f in files)


def test_the_overlap_report_builds_documents_once(spark, sf0001):
    # the documents of each of the two feeds take their time labels from the zone table
    assert optimized(late_overlap(spark, sf0001)).count("Relation [tz_zone") == 2


def test_a_busy_stop_is_joined_in_shares(spark, monkeypatch):
    monkeypatch.setattr(X, "ROUTE_SHARE", 50)
    day = datetime(2026, 4, 1)
    ping = {"updated_at_utc": day, "source_created_at_utc": day, "is_deleted": False}
    pings = table(spark, "tracking_updates", [{**ping, "tracking_update_id": i, "route_id": i, "stop_id": 5 if i < 400 else 6} for i in range(410)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    stops = table(spark, "route_stops", [{"route_stop_id": 5, "route_id": 1, "sequence": 2}])
    src = FreightSources(pings, *[None] * 6).replace(route_stops=stops)
    rows = pings.withColumns({c: F.lit("x") for c in X.TRACE_COLUMNS if c not in (*pings.columns, "sequence", "tracking_updates_trailer_number")})
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = X._trace_rows(rows, pings, src).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r["tracking_update_id"], r["sequence"]) for r in rows) == [(i, 2 if i < 400 else None) for i in range(410)]
    assert len({r["task"] for r in rows if r["sequence"]}) > 3


def order_reads(report):
    """How often ``report`` reads the orders for each time that it builds documents, which look up their zone once."""
    return optimized(report).count("Relation [order_id#") / optimized(report).count("Relation [tz_zone#")
