"""The text operators on the standard tables of a folder, with production settings.

Each function takes ``(spark, sf_dir)``; ``sf_dir`` holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from haulwise.llm import (
    adaptive_quality,
    centroid_clusters,
    chat_snapshots,
    decontamination,
    exact_copies,
    fuzzy_lines,
    importance_sampling,
    language_labels,
    repeated_passages,
    similarity_join,
    source_mixing,
    toxicity,
    url_rules,
)
from haulwise.llm.tables import lower_ascii, saved


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all sources with one and a half times their words, weighted 3, 1, 2 in turn."""
    return source_mixing.mix_by_words(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base rule and adaptive verdict for every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reasons"]
    return adaptive_quality.quality_verdicts(_table(spark, sf_dir, "documents")).select(columns)


#: Sites blocked or allowed as a whole or in part.
SITE_RULES = (
    url_rules.site_rule("block", "net", "/"),
    url_rules.site_rule("allow", "example.net", "/en/"),
    url_rules.site_rule("block", "example.com", "/de/"),
    url_rules.site_rule("allow", "org", "/fr/"),
)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict for every crawled page."""
    judged = url_rules.judge_urls(_table(spark, sf_dir, "pages"), [*SITE_RULES, *url_rules.SPAM_RULES])
    site = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("matched"))


def training_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maximal logged conversations as training text."""
    return chat_snapshots.maximal_conversations(_table(spark, sf_dir, "conversations"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and number of links of every document under a similarity of 0.8 on five-word sequences."""
    return similarity_join.similar_documents(_table(spark, sf_dir, "documents")).drop("item", "group_key")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item that it holds, with the place and similarity."""
    found = decontamination.benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.drop("item")


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the places of lines that repeat an earlier line exactly or nearly."""
    found = fuzzy_lines.repeated_lines(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.size("repeats").alias("n_repeats"), "repeats")


def _held_out(folds: int, fold: int):
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document and of its words; a fifth of the documents is not learned from."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _held_out(5, 0))
    model = language_labels.fit_languages(docs.where("not held_out").select("text", "lang"))
    return language_labels.label_languages(docs, model)


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    labels = _table(spark, sf_dir, "labels").where(~_held_out(4, 2)).select("doc_id", "toxic")
    return toxicity.fit_toxicity(_table(spark, sf_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is not learned from."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", _held_out(4, 2).alias("held_out"), "text")
    scored = toxicity.toxicity_scores(docs, toxicity_model(spark, sf_dir))
    score = F.col("toxicity")
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    kept = repeated_passages.without_repeated_passages(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stands for each text, the number of copies, and a digest of the text."""
    marked = exact_copies.mark_copies(_table(spark, sf_dir, "documents"))
    text = lower_ascii(F.coalesce("text", F.lit("")))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.sha2(text, 256).alias("text_sha256"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by their likeness to the benchmark texts."""
    return importance_sampling.draw_like_target(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the inertia and a digest of the centroid."""
    labels, centroids = centroid_clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))
    labels = saved(labels, "cluster-labels")
    numbers = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    clusters = labels.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = clusters.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row per cluster
    clusters = clusters.join(centroids.select("cluster", F.sha2(numbers, 256).alias("centroid_sha256")), "cluster")
    return labels.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
