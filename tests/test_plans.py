"""Physical plan checks: pushdown, pruning, broadcast of bounded tables, no Python."""

import contextlib
import io

from haulwise.plans import standard as ST


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_reaches_parquet_scan(spark, sf0001):
    text = plan_text(ST.trace_extract(spark, sf0001))
    pushed = [ln for ln in text.splitlines() if "PushedFilters" in ln and "updated_at_utc" in ln]
    assert any("GreaterThan(updated_at_utc" in ln and "LessThanOrEqual(updated_at_utc" in ln for ln in pushed)


def test_milestone_window_reaches_scan(spark, sf0001):
    text = plan_text(ST.milestone_extract(spark, sf0001))
    assert "IsNotNull(actual_event_at_utc)" in text
    assert "GreaterThan(updated_at_utc" in text


def test_documents_run_without_python(spark, sf0001):
    for df in (ST.trace_documents(spark, sf0001), ST.milestone_documents(spark, sf0001)):
        text = plan_text(df)
        for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert op not in text


def test_zone_table_is_broadcast(spark, sf0001):
    text = plan_text(ST.ping_time_labels(spark, sf0001))
    assert "BroadcastExchange" in text and "tz_zone" in text


def test_projection_is_pruned_at_scan(spark, sf0001):
    text = plan_text(ST.ship_like_references(spark, sf0001))
    schemas = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert schemas and all("updated_at_utc" not in ln for ln in schemas)


def test_ledger_resolution_combines_partially(spark, sf0001):
    text = plan_text(ST.ledger_current(spark, sf0001))
    assert text.count("Aggregate") >= 2
