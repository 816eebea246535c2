"""Toxicity scores learned from many weak voters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from haulwise.llm.tables import balanced_sample, document_key, packed

#: Common English insults, a voter of their own besides those learned from labels.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "garbage", "pathetic", "worthless", "disgusting", "clown", "imbecile", "freak", "vermin")

#: Lengths of the word beginnings that may become terms: inflected insults share them.
STEMS = (4, 5, 6)
#: Voters that the learned terms are dealt to.
TERM_VOTERS = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms in a linear classifier; ``stem*`` stands for words that begin with the stem."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float


def _features(text: Column) -> Column:
    """Distinct lower-cased words, and the beginnings of longer ones marked by ``*``."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    return words, [
        F.array_distinct(F.transform(F.filter("_words", lambda w, k=k: F.length(w) > k), lambda w, k=k: F.concat(F.substring(w, 1, k), F.lit("*"))))
        for k in STEMS
    ]


def with_features(docs: DataFrame) -> DataFrame:
    words, stems = _features(F.col("text"))
    return docs.withColumn("_words", words).withColumn("_features", F.concat("_words", *stems)).drop("_words")


def toxic_terms(sample: DataFrame, n_toxic: int, n_clean: int, most: int = 400) -> list[str]:
    """Terms at least five times as common in toxic documents, best first."""
    tox, clean = F.sum("toxic"), F.count(F.lit(1)) - F.sum("toxic")
    ratio = (tox + 0.5) / (n_toxic + 1) / ((clean + 0.5) / (n_clean + 1))
    found = (
        with_features(sample).select("toxic", F.explode("_features").alias("term")).where("term <> ''").groupBy("term")
        .agg(tox.alias("n"), ratio.alias("ratio")).where((F.col("n") >= 4) & (F.col("ratio") >= 5))
        .orderBy(F.desc(F.col("n") * F.log("ratio")), "term").limit(most)
    )
    return [row["term"] for row in found.collect()]  # at most ``most`` rows


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior of the hidden label for each row of 0/1 ``votes``.

    Estimates each voter's firing rates for either label by expectation
    maximisation.  Voters that still agree once the label is accounted for are
    correlated; their evidence is divided among them.
    """
    share = np.ones(votes.shape[1])
    posterior = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    for step in range(rounds):
        rates = [(w @ votes + 0.5) / (w.sum() + 1) for w in (posterior, 1 - posterior)]
        for_toxic, for_clean = rates
        evidence = votes * np.log(for_toxic / for_clean) + (1 - votes) * np.log((1 - for_toxic) / (1 - for_clean))
        if step % 10 == 9:
            rest = votes - (posterior[:, None] * for_toxic + (1 - posterior[:, None]) * for_clean)
            spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
            correlation = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(correlation, 0)
            share = 1 / (1 + correlation.sum(axis=1))
        posterior = 1 / (1 + np.exp(-np.clip(evidence @ share + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def linear_classifier(present: np.ndarray, target: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, with a small ridge penalty."""
    x = np.hstack([present, np.ones((len(present), 1))]).astype(np.float64)
    weights, pace = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    for _ in range(rounds):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - target) / len(x) + 1e-4 * np.append(weights[:-1], 0)
        pace += gradient**2
        weights -= 0.3 * gradient / np.sqrt(pace)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> ToxicityModel:
    """Learns a model from at most ``max_rows`` of the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic 0/1).

    The sample is drawn from the labels alone, before any text is read.
    Labels serve to find terms.  The terms are dealt to voters, beside a
    lexicon of insults, patterns, and counts of terms.  A label model weighs
    the voters, and the classifier is trained on its posterior labels.  Rows
    with a null label are skipped; without both labels every score is 0.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {row["toxic"]: row["n"] for row in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel((), (), -30.0)
    drawn_labels = F.broadcast(balanced_sample(labels, "toxic", max_rows))
    sample = docs.select("doc_id", "text").join(drawn_labels, "doc_id").select("text", "toxic").checkpoint()
    drawn = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(drawn) < 2:
        return ToxicityModel((), (), -30.0)
    terms = toxic_terms(sample, drawn.get(1, 0), drawn.get(0, 0))
    terms += [w for w in INSULTS if w not in terms]
    found = with_features(sample).select(
        F.array_intersect("_features", F.array(*map(F.lit, terms))).alias("terms"),
        F.regexp_like("text", F.lit(r"(?i)\b(you|your|du|tu|vous|usted)\b")).alias("addressed"),
        F.regexp_like("text", F.lit(r"!{2,}")).alias("shouted"),
    ).collect()  # at most max_rows rows of few terms each
    place = {t: i for i, t in enumerate(terms)}
    present = np.zeros((len(found), len(terms)), np.float32)
    for row, x in zip(found, present):
        x[[place[t] for t in row["terms"] or ()]] = 1
    insults = present[:, [place[w] for w in INSULTS]].any(axis=1)
    n_terms = present.sum(axis=1)
    voters = [present[:, k::TERM_VOTERS].any(axis=1) for k in range(min(TERM_VOTERS, len(terms)))]
    voters += [insults, n_terms >= 2, n_terms >= 5, n_terms >= 10]
    voters += [insults & np.array([bool(r[name]) for r in found]) for name in ("addressed", "shouted")]
    posterior = label_model(np.stack(voters, axis=1).astype(np.float64), drawn.get(1, 0) / len(found))
    weights, intercept = linear_classifier(present, posterior)
    # the sample holds more toxic rows than the table
    intercept += np.log(totals[1] / totals[0]) - np.log(drawn[1] / drawn[0])
    return ToxicityModel(tuple(terms), tuple(map(float, weights)), float(intercept))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a null or empty text has the score of a text without terms."""
    if not model.terms:
        return docs.withColumn("toxicity", F.lit(0.0))
    weights = F.map_from_arrays(F.array(*map(F.lit, model.terms)), F.array(*map(F.lit, model.weights)))
    found = F.array_intersect("_features", F.array(*map(F.lit, model.terms)))
    total = F.aggregate("_terms", F.lit(model.intercept), lambda a, t: a + F.element_at(weights, t))
    rows = docs.drop("toxicity").select(F.struct("*").alias("row"), "text")
    return with_features(rows).withColumn("_terms", found).select("row.*", (1 / (1 + F.exp(-total))).alias("toxicity"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``."""
    text = docs.select(document_key().alias("item"), "text")
    toxic = toxicity_scores(text, model).where(F.col("toxicity") >= threshold).select("item").distinct()
    return packed(docs).join(toxic, "item", "left_anti").select("row.*")
