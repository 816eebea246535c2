"""Exploration queries over order references, orders and routes.

These answer the questions an operator asks while onboarding a customer or
chasing a missing shipment: which reference types exist, how the Ship ID type
is spelled, and which orders, routes and carriers carry a given Ship ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.operators.extract import SHIP_ID_TYPE, is_live


def reference_type_counts(refs: DataFrame) -> DataFrame:
    """Live references per exact type (NULL type included), most frequent first."""
    return (
        refs.where(is_live())
        .groupBy("reference_type")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("reference_type"))
    )


def ship_like_references(refs: DataFrame, word: str = "ship") -> DataFrame:
    """Live references whose type contains ``word`` in any case."""
    return refs.where(is_live() & F.col("reference_type").ilike(f"%{word}%")).select(
        "order_reference_id", "order_id", "order_number", "reference_type", "value", "edi_qualifier"
    )


def reference_sample(refs: DataFrame, n: int = 10, word: str = "ship") -> DataFrame:
    """A quick look at ``n`` ship-like references (a sample is the point)."""
    return (
        ship_like_references(refs, word)
        .orderBy("order_reference_id")
        .limit(n)
        .drop("order_reference_id")
    )


def ship_id_matches(refs: DataFrame, ship_ids: DataFrame | None = None) -> DataFrame:
    """Live Ship ID references whose value equals a probe exactly.

    Superseded references match too.  Without probes, every distinct value
    of a live Ship ID reference is a probe, which matches every such row.
    """
    ship = refs.where((F.col("reference_type") == F.lit(SHIP_ID_TYPE)) & is_live() & F.col("value").isNotNull())
    if ship_ids is not None:
        ship = ship.join(ship_ids.select(F.col("ship_id").alias("value")).distinct(), "value", "left_semi")
    return ship.select(F.col("value").alias("ship_id"), "order_id")


def ship_id_lookup(refs: DataFrame, orders: DataFrame, routes: DataFrame,
                   ship_ids: DataFrame | None = None) -> DataFrame:
    """Orders carrying each Ship ID with customer, plus the routes and carriers on their load."""
    m = ship_id_matches(refs, ship_ids)
    o = orders.select(
        "order_id", "order_number", "customer_order_number", "load_number", "customer_name", "customer_code"
    )
    r = routes.select(
        F.col("load_number").alias("_route_load"), "route_id", "carrier_name", "carrier_code", "carrier_id"
    )
    return (
        m.join(o, "order_id")
        .join(r, F.col("load_number") == F.col("_route_load"), "left")
        .select(
            "ship_id", "order_id", "order_number", "customer_order_number", "load_number",
            "customer_name", "customer_code", "route_id", "carrier_name", "carrier_code", "carrier_id",
        )
    )


def shared_ship_ids(refs: DataFrame) -> DataFrame:
    """Ship ID values that more than one order carries as its latest usable value.

    Such values make a partner merge two shipments; they are listed with the
    number of orders and the smallest and largest order id for follow-up.
    """
    from haulwise.operators.extract import latest_ship_id

    latest = latest_ship_id(refs).where(F.col("ship_id").isNotNull())
    return (
        latest.groupBy("ship_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .where(F.col("orders") > 1)
    )
