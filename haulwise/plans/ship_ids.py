"""Each order's latest Ship ID, kept up to date from the references that changed.

The index has one row per order: its best usable references, best first, and
the ``floor``, the best of those left out.  A withdrawn or corrected Ship ID
thus gives way to the runner-up without another look at the order's history.
Only when all kept references of an order are gone, or fell below the floor,
are the references of that order read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise import paths
from haulwise.functions import columns as C
from haulwise.operators import extract as X
from haulwise.plans import standard as ST

#: References kept per order.
KEPT = 3

_REFERENCE = "struct<at: timestamp_ntz, value: string, id: bigint>"
INDEX_SCHEMA = f"order_id bigint, best array<{_REFERENCE}>, floor {_REFERENCE}"


def _usable(refs: DataFrame) -> DataFrame:
    """``order_id`` and ``ref``, which compares as the references rank; without an update time a value never counts."""
    value = F.when(F.col("updated_at_utc").isNotNull(), F.col("value"))
    ref = F.struct(F.col("updated_at_utc").alias("at"), value.alias("value"), F.col("order_reference_id").alias("id"))
    return X.usable_ship_references(refs).select("order_id", ref.alias("ref"))


def _best(usable: DataFrame) -> DataFrame:
    """The index rows for ``usable``.  Each task passes on only the few best per order, so a large order is no burden."""
    place = F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("ref")))
    few = usable.withColumn("place", place).where(F.col("place") <= KEPT + 1)
    kept = F.collect_list(F.when(F.col("place") <= KEPT, F.col("ref")))
    return few.groupBy("order_id").agg(F.sort_array(kept, asc=False).alias("best"), F.max(F.when(F.col("place") > KEPT, F.col("ref"))).alias("floor"))


def build_index(refs: DataFrame) -> DataFrame:
    """The index of all ``refs``."""
    return _best(_usable(refs))


def update_index(index: DataFrame, changes: DataFrame, refs: DataFrame, run_dir: str) -> DataFrame:
    """``index`` after ``changes``: the present rows of references that were added, updated or soft-deleted.

    A reference may also have moved to another order.  ``refs`` holds all
    references as they are now; only orders that ran out of kept ones are
    looked up there.  Intermediate tables go to ``run_dir``.
    """
    spark = index.sparkSession
    ids = changes.select(F.col("order_reference_id").alias("id")).distinct()
    kept = index.select("order_id", F.explode("best").alias("ref")).withColumn("id", F.col("ref.id"))
    moved = kept.join(ids, "id", "left_semi").select("order_id")
    moved.unionByName(_usable(changes).select("order_id")).distinct().write.parquet(f"{run_dir}/orders")
    orders = spark.read.parquet(f"{run_dir}/orders")

    old = index.join(orders, "order_id", "left_semi")
    stayed = kept.join(orders, "order_id", "left_semi").join(ids, "id", "left_anti").select("order_id", "ref")
    floors = old.where("floor is not null").select("order_id", F.col("floor").alias("old_floor"))
    certain = stayed.unionByName(_usable(changes)).join(floors, "order_id", "left").where("old_floor is null or ref > old_floor")
    again = _best(certain.select("order_id", "ref")).join(floors, "order_id", "full")
    again.select("order_id", "best", F.greatest("floor", "old_floor").alias("floor")).write.parquet(f"{run_dir}/updated")
    updated = spark.read.schema(INDEX_SCHEMA).parquet(f"{run_dir}/updated")

    exhausted = updated.where("best is null").select("order_id")
    refilled = build_index(refs.join(exhausted, "order_id", "left_semi"))
    return index.join(orders, "order_id", "left_anti").unionByName(updated.where("best is not null")).unionByName(refilled)


def ship_ids(index: DataFrame) -> DataFrame:
    """``order_id`` and ``ship_id``, as ``latest_ship_id`` finds them among all references."""
    return index.select("order_id", F.col("best")[0]["value"].alias("ship_id"))


def refresh(spark: SparkSession, refs: DataFrame, root: str, until) -> DataFrame:
    """Brings the index under ``root`` up to ``until`` and returns it; the first call builds it.

    Each refresh writes a version of its own, named by its end, and reads only
    references that changed since the last complete one.  References without an update time
    enter with the first version.
    """
    until = C.to_utc_naive(until)
    known = refs.where(F.col("updated_at_utc").isNull() | X.in_window("updated_at_utc", None, until))
    done = [n for n in paths.list_dirs(spark, root) if paths.is_committed(spark, f"{root}/{n}/index")]
    own = f"{root}/{until:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    if done:
        since = C.to_utc_naive(done[-1].rpartition("-")[0])
        last = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/{done[-1]}/index")
        if until <= since:
            return last
        index = update_index(last, refs.where(X.in_window("updated_at_utc", since, until)), known, own)
    else:
        index = build_index(known)
    index.write.parquet(f"{own}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{own}/index")


def refreshed_ship_ids(spark: SparkSession, folder: str, lo="2026-04-10 00:00:00", hi="2026-04-18 00:00:00") -> DataFrame:
    """Orders whose latest Ship ID a refresh from ``lo`` to ``hi`` changed, with the value before and after."""
    refs, root = ST.sources(spark, folder).order_references, paths.new_run_dir(spark, "ship-ids")
    before = ship_ids(refresh(spark, refs, root, lo)).withColumnRenamed("ship_id", "previous_ship_id")
    after = ship_ids(refresh(spark, refs, root, hi))
    changed = ~F.col("previous_ship_id").eqNullSafe(F.col("ship_id"))
    return before.join(after, "order_id", "full").where(changed).select("order_id", "previous_ship_id", "ship_id")
