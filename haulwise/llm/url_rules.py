"""URL filtering by pattern rules behind an index of literal tokens."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from haulwise.llm.tables import saved, small_enough_to_broadcast


@dataclass(frozen=True)
class Rule:
    """A regular expression over ``host/path`` with literal tokens that every match contains.

    ``priority`` decides between rules that match the same URL: the highest wins.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    priority: int = 0


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``; longer rules win."""
    quoted = r"([^/]*\.)?" + r"\Q" + host + r"\E" + r"\Q" + path + r"\E"
    # the last part of a path may go on in the URL, so it is no whole token unless a slash closes it
    parts = path.split("/")[:-1]
    tokens = [t for t in [*host.split("."), *parts] if t]
    return Rule(host + path, verdict, quoted, tuple(tokens), 1000 + len(host + path))


def host_word_rule(verdict: str, word: str) -> Rule:
    """Fits hosts with ``word`` as a whole label or part of a label between hyphens."""
    return Rule(f"host word {word}", verdict, rf"[^/]*(?<![a-z0-9]){word}(?![a-z0-9])", (word,))


#: Host words of link farms, pill shops and gambling sites.
SPAM_HOST_WORDS = ("spam", "pills", "viagra", "casino", "poker", "betting", "porn", "xxx", "warez", "loans")
SPAM_RULES = tuple(host_word_rule("block", w) for w in SPAM_HOST_WORDS)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII letters lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Labels of the host, parts of the path, and the pieces of host labels between hyphens."""
    return F.array_distinct(F.concat(F.split(host, r"[.]"), F.split(host, r"[^a-z0-9]+"), F.split(path, "/")))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """The rule and verdict for every row of ``pages`` (page_id, url).

    Each rule is indexed by that one of its literal tokens which the fewest
    URLs contain.  The tokens of a URL fetch candidate rules from the index,
    and only those run their regular expression.  A URL that no rule matches
    gets ``default``; so does a null or malformed one.  Repeated rows each get
    their row.  Returns page_id, url, host, path, rule, priority and verdict.
    """
    spark: SparkSession = pages.sparkSession
    urls = saved(
        pages.where("url is not null").select("url").distinct()
        .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))),
        "urls",
    ).withColumn("token", F.explode(tokens_of(F.col("host"), F.col("path"))))
    wanted = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, r.priority, t) for r in rules for t in r.tokens],
        "rule string, verdict string, pattern string, priority int, token string",
    )
    wanted = small_enough_to_broadcast(wanted, 1_000_000)
    # a rule's tokens are counted over all URLs; ties go to the longer token
    seen = urls.join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), -F.length("token"), "token"))
    index = wanted.join(seen, "token", "left").groupBy("rule", "verdict", "pattern", "priority").agg(rarest.alias("token"))
    fits = F.expr("concat(host, path) rlike concat('^(?s:', pattern, ')')")
    matched = (
        urls.join(small_enough_to_broadcast(index, 1_000_000), "token")
        .where(fits)
        .groupBy(F.col("url").alias("of_url"))
        .agg(F.max(F.struct("priority", "rule", "verdict")).alias("best"))
    )
    return pages.select("page_id", "url").join(matched, F.col("url") == F.col("of_url"), "left").select(
        "page_id", "url",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.col("best.priority").alias("priority"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
