"""A corpus from raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``,
works on all that the step before it kept, and returns documents; the last
returns how often the mix takes each.  ``run`` applies them to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.llm import queries
from haulwise.llm.decontamination import without_benchmark_items
from haulwise.llm.fuzzy_lines import without_repeated_lines
from haulwise.llm.similarity_join import one_of_each_group
from haulwise.llm.source_mixing import mix_by_words
from haulwise.llm.tables import saved
from haulwise.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    return without_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that repeat an earlier line, exactly or nearly."""
    return without_repeated_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of a benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often a mix of the sources at their target weights takes each document."""
    return mix_by_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("similarity_join", drop_similar_documents),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
