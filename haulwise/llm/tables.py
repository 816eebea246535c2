"""Helpers that several operators share: saved tables, row keys and text measures."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from haulwise.paths import new_run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Whether Spark removes the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read again.

    Later steps read the files, so they neither repeat the work nor depend on
    any one executor.  The shuffle files behind the table have then served
    their purpose, and Spark removes them at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key for a document: equal for rows that repeat both id and text."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``item`` (the key of id and text) and ``row``, where no column can clash with those of a step."""
    return docs.select(document_key().alias("item"), F.struct("*").alias("row"))


def small_enough_to_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    Beyond that the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(df) if len(df.select(F.lit(1)).take(max_rows + 1)) <= max_rows else df


def balanced_sample(df: DataFrame, by: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, with about equal chances for every value of ``by``.

    A row's place in the order is a hash of the row, stretched by how common
    its value is, so reruns give the same sample and rare values are not lost.
    """
    counts = df.groupBy(F.col(by).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    draw = (F.pmod(F.xxhash64(F.lit(11), *df.columns), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return df.join(counts, F.col(by) == F.col("_value")).orderBy(-F.log(draw) * F.col("_n")).limit(max_rows).select(df.columns)


def sampled_texts(docs: DataFrame, by: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` distinct rows of ``docs`` (text and ``by``), drawn as by ``balanced_sample``.

    Only hashes are sorted.  The few texts drawn are fetched afterwards.
    """
    keyed = docs.select(F.xxhash64("text", by).alias("item"), "text", by)
    drawn = balanced_sample(keyed.select("item", by).distinct(), by, max_rows).select("item")
    return keyed.join(F.broadcast(drawn), "item", "left_semi").dropDuplicates(["item"]).drop("item")
