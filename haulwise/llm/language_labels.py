"""Word-level language labels by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from haulwise.llm import shingles
from haulwise.llm.tables import sampled_texts

#: Size of the table that word features are hashed to.
SLOTS = 1 << 15
#: Lengths in bytes of the beginnings and endings that are features.
AFFIXES = (1, 2, 3, 4)

SPAN = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: one row per feature slot, one column per language
    emission: np.ndarray
    #: score of one language following another
    transition: np.ndarray


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, and for each word with a letter its start, stop and text.

    Words are runs of letters; every byte over 127 counts as one.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    letter = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 65) & (data <= 90))
    edge = np.diff(np.concatenate(([False], letter)).astype(np.int8))
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return data, start, stop, np.searchsorted(ends, start, side="right")


def _slot(x: np.ndarray, kind: int) -> np.ndarray:
    return (shingles.mixed(x * np.uint64(64) + np.uint64(kind)) >> np.uint64(49)).astype(np.int64)


def _word_features(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of affixes and whole words (one row per word), and of the three-byte window at each byte."""
    wide = data.astype(np.uint64)
    padded = np.concatenate((wide, np.zeros(8, np.uint64)))
    columns = []
    for n in AFFIXES:
        head, tail = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
        for k in range(n):
            head = head * np.uint64(256) + np.where(start + k < stop, padded[start + k], np.uint64(0))
            tail = tail * np.uint64(256) + np.where(stop - 1 - k >= start, wide[np.maximum(stop - 1 - k, 0)], np.uint64(0))
        columns += [_slot(head, n), _slot(tail, 16 + n)]
    place = np.arange(len(data)) - np.repeat(np.concatenate(([0], start)), np.diff(np.concatenate(([0], start, [len(data)]))))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles.mixed(wide * np.uint64(65536) + place.astype(np.uint64)), dtype=np.uint64)))
    columns.append(_slot(total[stop] - total[start], 40))  # lexicon
    grams = _slot(padded[: len(data)] * np.uint64(65536) + padded[1 : len(data) + 1] * np.uint64(256) + padded[2 : len(data) + 2], 50)
    return np.stack(columns, axis=1), grams


def _emissions(model_table: np.ndarray, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    fixed, grams = _word_features(data, start, stop)
    scores = np.zeros((len(start), model_table.shape[1]))
    for column in fixed.T:
        scores += model_table[column]
    for label in range(model_table.shape[1]):
        total = np.concatenate(([0.0], np.cumsum(model_table[grams, label], dtype=np.float64)))
        scores[:, label] += total[np.maximum(stop - 2, start)] - total[start]
    return scores


def forward_backward(scores: np.ndarray, counts: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Posterior label probabilities for each word of many chains at a time."""
    order = np.argsort(-counts, kind="stable")
    first, counts = (np.cumsum(counts) - counts)[order], counts[order]
    step = np.exp(transition)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    for t, n in enumerate(active):
        at = first[:n] + t
        now = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        now = (backward[at] * local[at]) @ step.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame, max_rows: int = 1200, chains: int = 6000, rounds: int = 40, most_chars: int = 20_000) -> LanguageModel:
    """Learns from ``labelled`` (text, lang), of which it takes at most ``max_rows`` rows and ``most_chars`` characters of each.

    Every word of a document carries the document's language.  The chains
    trained on splice passages of different documents, so that changes of
    language occur and transitions can be learned.  Without a labelled text
    there is no language to predict.
    """
    drawn = sampled_texts(labelled.where("lang is not null and text is not null"), "lang", max_rows)
    rows = sorted(drawn.select(F.substring("text", 1, most_chars).alias("text"), "lang").collect())  # the same order in every run
    languages = tuple(sorted({row["lang"] for row in rows}))
    texts = [row["text"].lower().encode("utf-8", "replace") for row in rows]
    data, start, stop, owner = _words(texts) if rows else (np.zeros(1, np.uint8), *[np.zeros(0, np.int64)] * 3)
    table, transition = np.zeros((SLOTS, len(languages))), np.zeros((len(languages), len(languages)))
    if not len(start):
        return LanguageModel(languages, table, transition)
    label = np.array([languages.index(row["lang"]) for row in rows])[owner]

    rng = np.random.default_rng(7)
    passages = []
    for _ in range(chains):
        for length in rng.integers(5, 40, rng.integers(1, 4)):
            at = np.searchsorted(owner, owner[rng.integers(len(owner))])  # a document, then a place in it
            end = np.searchsorted(owner, owner[at], side="right")
            at = rng.integers(at, end)
            passages.append(np.arange(at, min(at + length, end)))
        passages.append(None)
    counts, words, length = [], [], 0
    for p in passages:
        if p is None:
            counts.append(length)
            length = 0
        else:
            words.append(p)
            length += len(p)
    counts, words = np.array(counts), np.concatenate(words)
    fixed, grams = _word_features(data, start, stop)
    inside = np.maximum(stop - 2 - start, 0)[words]
    gram_at = np.repeat(start[words] - (np.cumsum(inside) - inside), inside) + np.arange(inside.sum())
    slot = np.concatenate([fixed[words].ravel(), grams[gram_at]])
    of_word = np.concatenate([np.repeat(np.arange(len(words)), fixed.shape[1]), np.repeat(np.arange(len(words)), inside)])
    truth = np.eye(len(languages))[label[words]]
    follows = np.ones(len(words), bool)
    follows[np.cumsum(counts) - counts] = False
    second = np.flatnonzero(follows)
    seen_changes = truth[second - 1].T @ truth[second]
    pace, pace_of_changes = np.full_like(table, 1e-6), np.full_like(transition, 1e-6)
    for _ in range(rounds):
        scores = np.stack([np.bincount(of_word, table[slot, k], len(words)) for k in range(len(languages))], axis=1)
        posterior = forward_backward(scores, counts, transition)
        gap = truth - posterior
        gradient = np.stack([np.bincount(slot, gap[of_word, k], SLOTS) for k in range(len(languages))], axis=1) / len(words) - 1e-6 * table
        # expected changes under the model, from the posteriors of neighbouring words
        pairs = posterior[second - 1][:, :, None] * np.exp(transition) * posterior[second][:, None, :]
        changes = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        step = (seen_changes - changes) / len(words)
        pace += gradient**2
        pace_of_changes += step**2
        table += 0.3 * gradient / np.sqrt(pace)
        transition += 0.1 * step / np.sqrt(pace_of_changes)
    return LanguageModel(languages, table.astype(np.float32), transition)


def _labelled(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, "und"], object)
    for batch in batches:
        first = 0
        for texts in shingles.stretches(batch.column("text").to_pylist()):
            data, start, stop, owner = _words(texts)
            n, some = len(texts), batch.slice(first, len(texts))
            first += n
            share = np.zeros((n, len(model.languages)))
            best = np.zeros(0, np.int64)
            if len(start) and model.languages:
                chained = np.bincount(owner, minlength=n)
                posterior = forward_backward(_emissions(model.emission, data, start, stop), chained, model.transition)
                best = posterior.argmax(axis=1)
                share = np.stack([np.bincount(owner, p, n) for p in posterior.T], axis=1) / np.maximum(chained, 1)[:, None]
            else:
                owner = np.zeros(0, np.int64)
            some_words = np.bincount(owner, minlength=n) > 0
            top = np.where(some_words, share.argmax(axis=1) if model.languages else 0, len(model.languages))
            # spans: runs of words of one document with one label
            new = np.ones(len(best), bool)
            new[1:] = (best[1:] != best[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(new)
            place = at - np.searchsorted(owner, owner[at])
            spans = pa.StructArray.from_arrays(
                [pa.array(names[best[at]], pa.string()), pa.array(place, pa.int32()), pa.array(np.diff(np.append(at, len(best))), pa.int32())], fields=list(SPAN)
            )
            offsets = np.concatenate(([0], np.cumsum(np.bincount(owner[at], minlength=n))))
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("doc_id"), some.column("held_out"),
                    pa.array(names[top], pa.string()),
                    pa.array(np.clip(np.where(some_words, share.max(axis=1, initial=0.0), 0.0), 0.0, 1.0)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                ],
                names=["doc_id", "held_out", "lang_pred", "score", "spans"],
            )


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every word of ``docs`` (doc_id, held_out, text), as spans, and of the whole text.

    The whole text is one chain.  ``lang_pred`` has the largest share of the
    words' probability and ``score`` is that share.  A null or empty text, or
    one without letters, is ``und`` with score 0 and no spans.  Repeated rows
    each get their row.
    """
    kind = dict(docs.dtypes)["doc_id"]
    # the model takes every byte over 127 for a letter, so texts of dashes or emoji only are emptied here
    text = docs.select("doc_id", "held_out", F.when(F.regexp_like("text", F.lit(r"\p{L}")), F.lower("text")).alias("text"))
    return text.mapInArrow(
        lambda batches: _labelled(batches, model),
        f"doc_id {kind}, held_out boolean, lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>",
    )
