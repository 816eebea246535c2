"""How well the cursor overlap catches late commits, and what it misses.

A tick reads rows whose change time lies after ``cursor - overlap``.  Rows
committed late but stamped inside the overlap are reread by the next tick and
sent if new; rows stamped earlier than the overlap are never read again.  For
each export pipeline this report rereads both stretches against the ledger:

* ``overlap_rows``: valid document rows stamped in ``(cursor - overlap, cursor]``;
  ``overlap_recorded_rows`` of them already hold a ledger entry (absorbed),
  ``overlap_new_rows`` do not and will be sent by the next tick (caught late);
* ``missed_rows``/``missed_keys``: valid rows stamped up to ``cursor - overlap``
  whose key has no entry: no future tick rereads them, so they are lost unless
  replayed by hand.  The report goes back as far as the ledger keeps entries,
  since older documents may have been sent and purged.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators import state as S
from haulwise.plans.feeds import FEEDS
from haulwise.sources.tables import FreightSources


def overlap_report(spark: SparkSession, src: FreightSources, ledger: DataFrame, cursor_log: DataFrame,
                   codes, pipelines=("trace", "milestone"),
                   overlap: timedelta = S.DEFAULT_OVERLAP, retention: timedelta = S.DEFAULT_RETENTION) -> DataFrame:
    cur = {r["pipeline"]: r["last_synced_at_utc"] for r in
           S.current_cursors(cursor_log.where(F.col("pipeline").isin(list(pipelines)))).collect()}
    parts = []
    for p in pipelines:
        feed = FEEDS[p]
        c = cur.get(p)
        if c is None:
            continue
        edge = c - overlap
        docs = feed.transform(feed.extract(src, c - retention, c, codes)).where(F.col("reason").isNull())
        in_overlap = F.col("updated_at_utc") > F.lit(edge.isoformat(sep=" ")).cast("timestamp_ntz")
        # rows are counted per key before they meet the ledger, so the documents are built only once
        keys = docs.groupBy("natural_key").agg(F.count_if(in_overlap).alias("late"), F.count_if(~in_overlap).alias("older"))
        keys = keys.join(S.ledger_keys(ledger, p).withColumn("recorded", F.lit(True)), "natural_key", "left")
        new = F.col("recorded").isNull()

        def total(n):
            return F.coalesce(F.sum(n), F.lit(0)).cast("long")

        parts.append(keys.agg(
            F.lit(p).alias("pipeline"),
            F.lit(c).cast("timestamp_ntz").alias("cursor"),
            F.lit(edge).cast("timestamp_ntz").alias("overlap_start"),
            total("late").alias("overlap_rows"),
            total(F.when(~new, F.col("late"))).alias("overlap_recorded_rows"),
            total(F.when(new, F.col("late"))).alias("overlap_new_rows"),
            total(F.when(new, F.col("older"))).alias("missed_rows"),
            F.count_if(new & (F.col("older") > 0) & F.col("natural_key").isNotNull()).cast("long").alias("missed_keys"),
        ))
    if not parts:
        return spark.createDataFrame([], "pipeline string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_overlap(spark, folder) -> DataFrame:
    """The overlap report for trace and milestone with the standard settings."""
    from haulwise.plans import standard as ST

    return overlap_report(
        spark, ST.sources(spark, folder), ST.ledger(spark, folder), ST.cursor_log(spark, folder),
        ST.CUSTOMER_CODES,
    )
