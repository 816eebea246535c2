"""Quality rules whose thresholds follow the documents of each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from haulwise.llm.tables import WORD, saved

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SHOUTS = "!?"

#: Signals that mark junk when high, each with the least spread that counts as a difference.
SIGNALS = {
    "symbol_share": 0.05,
    "shout_share": 0.05,
    "upper_share": 0.10,
    "dup_line_share": 0.35,
    "repeat_share": 0.35,
    "word_length": 1.0,
}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds word, character, line and repetition counts of ``text``.

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the document, the first occurrence included.  It sorts the
    window hashes of the row, and only where some window repeats.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    counted = (
        docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_lines", lines)
        .withColumn(
            "_windows",
            F.when(
                F.col("n_words") > 3,
                F.expr("transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))"),
            ),
        )
        .withColumn("word_chars", _without(text, SPACES).cast("long"))
        .withColumn("n_symbols", (F.length(text) - _without(text, SYMBOLS)).cast("long"))
        .withColumn("n_shouts", (F.length(text) - _without(text, SHOUTS)).cast("long"))
        .withColumn("n_upper", F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_words", "_lines")
    )
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    counted = counted.withColumn(
        "_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ).drop("_windows")
    # places of windows equal to a neighbour in sorted order, in text order again
    counted = counted.withColumn(
        "_places",
        F.expr(
            """sort_array(transform(filter(_sorted, (x, k) ->
                 (k > 0 and x.h = _sorted[greatest(k - 1, 0)].h)
                 or (k < size(_sorted) - 1 and x.h = _sorted[least(k + 1, size(_sorted) - 1)].h)), x -> x.i))"""
        ),
    ).drop("_sorted")
    # each such window adds the words that the one before it has not covered
    covered = F.expr(
        "aggregate(_places, named_struct('n', 0L, 'last', -3), (a, p) -> named_struct('n', a.n + least(3, p - a.last), 'last', p), a -> a.n)"
    )
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places")


def _signals() -> dict[str, Column]:
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "shout_share": per("n_shouts", "word_chars"),
        "upper_share": per("n_upper", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
    }


def quality_verdicts(docs: DataFrame, fences: float = 4.0, even_at: int = 200) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, lang, source).

    A document fails the base rule with under 50 words or when over half of
    its words lie in repeated windows.  Documents that pass it feed a quantile
    sketch per signal, language and source.  A signal's threshold is the upper
    quartile plus ``fences`` times the spread between median and upper
    quartile, so it follows the group instead of being fixed.  The
    fewer documents a group has, the more its threshold leans on that of its
    language, and a language's on that of all: at ``even_at`` documents both
    count half.  A document above any threshold is not kept.

    Null or empty text counts as no words and fails.  Null languages and
    sources form groups of their own.  Repeated rows each get their row.
    """
    names = list(SIGNALS)
    measured = text_measures(docs.select("doc_id", "text", "lang", "source")).withColumn(
        "n_lines", F.greatest(F.lit(1), F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1)
    ).drop("text")
    measured = measured.withColumns(_signals()).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    measured = saved(measured, "quality-measures")

    groups = saved(
        measured.where("not base_failed").groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in names)),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(s).alias(s) for s in names)]
    limits = lambda to: F.struct(*(_limit(s, fences).alias(s) for s in names)).alias(to)
    by_language = groups.groupBy(F.col("lang").alias("lang_")).agg(*merged).select("lang_", F.col("n").alias("n_language"), limits("of_language"))
    overall = groups.agg(*merged).select(limits("overall"))

    def blended(n: str, own: Column, wider: Column) -> Column:
        share = F.col(n) / (F.col(n) + even_at)
        return share * own + (1 - share) * wider

    limit = (
        groups.select("lang", "source", "n", limits("own"))
        .join(by_language, F.col("lang").eqNullSafe(F.col("lang_")))
        .join(F.broadcast(overall))  # one row
        .select(F.col("lang").alias("lang_"), F.col("source").alias("source_"), F.struct(*(
            blended("n", F.col(f"own.{s}"), blended("n_language", F.col(f"of_language.{s}"), F.col(f"overall.{s}"))).alias(s) for s in names
        )).alias("limit"))
    )
    above = F.array_compact(F.array(*(F.when(F.col(s) > F.col(f"limit.{s}"), F.lit(s)) for s in names)))
    return (
        measured.join(limit, F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")), "left")
        .withColumn("reasons", F.coalesce(above, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("lang_", "source_", "limit")
    )


def _limit(signal: str, fences: float) -> Column:
    at = lambda q: F.kll_sketch_get_quantile_double(F.col(signal), F.lit(q))
    return at(0.75) + fences * F.greatest(at(0.75) - at(0.5), F.lit(SIGNALS[signal] / fences))
