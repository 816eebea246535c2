"""Small tables that each test makes up, compared with plain Python or known answers."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulwise.llm import (
    adaptive_quality, chat_snapshots, decontamination, fuzzy_lines, language_labels, repeated_passages, similarity_join, source_mixing, toxicity, url_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, _item string, n int"


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    rows = [base, base, near, sentence(rng, 90), "", None, "one two", " \n ", "x" * 300, sentence(rng, 4000)]
    rows += ["a line that several texts share, made up for this test\n" + sentence(rng, 60) for _ in range(3)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, texts[0], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_brute_force(docs, texts, empty):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    distinct = {" ".join((t or "").lower().split()): shingles(t) for t in texts}
    expected = {k: sum(1 for j, b in distinct.items() if j != k and a and len(a & b) >= 0.8 * len(a | b)) for k, a in distinct.items()}
    found = {r["doc_id"]: r for r in similarity_join.similar_documents(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i]["n_links"] == expected[" ".join((text or "").lower().split())]
    assert found[1]["copy_of"] == 0 and found[2]["group_id"] == 0 and found[4]["copy_of"] == 4
    assert similarity_join.similar_documents(empty).count() == 0
    kept = similarity_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, *range(3, len(texts))]


def test_groups_with_equal_or_no_ids_stay_apart(spark):
    rng = random.Random(8)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (None, three), (None, three + " more")]
    kept = similarity_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and {one, two} < {r["text"] for r in kept}


def test_passages_match_brute_force(docs, texts, empty):
    found = {r["doc_id"]: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            gone |= set(range(p, p + 100)) if data[p : p + 100] in seen else set()
            seen.add(data[p : p + 100])
        assert bytes(found[i]["kept"]) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert found[i]["n_removed"] == len(gone)
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_repeats_within_a_batch_are_spread():
    rows = np.zeros(8000, repeated_passages.NAMES)
    rows["gram"], rows["run"], rows["doc"], rows["at"], rows["n"] = 5, 6, np.arange(8000) // 100, np.arange(8000) % 100, 1
    dealt = repeated_passages._dealt(rows, 16)
    sizes = dealt["packed"].map(len) // rows.itemsize
    assert sizes.sum() == 8000 and sizes.max() < 1000
    found = pd.concat(repeated_passages._repeats(iter([dealt.sort_values("part", ignore_index=True)])))
    assert len(found.drop_duplicates(["doc", "at"])) == 7999 and not found["partly"].any()


def test_repeated_lines_stay_once(docs, texts, empty):
    kept = fuzzy_lines.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert sum("several texts share" in (t or "") for t in rows.values()) == 1
    assert rows[0] == texts[0] and 1 not in rows and rows[4] == "" and rows[5] is None and rows[9] == texts[9]
    assert fuzzy_lines.repeated_lines(empty).count() == 0


def test_short_lines_stay_once(spark):
    made_up = ["Read more\n\nfirst text\n \nShare this page with your friends", "second text\n\nread more\n \nshare this page with your friends!", "ok\nok\nno"]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = {r["doc_id"]: r["repeats"] for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert found == {0: [], 1: [2, 4], 2: [1]}


def test_narrow_shingles_link_short_lines(spark):
    made_up = ["The offer for members of the reading club ends on the 14th of May", "The offer for members of the reading club ends on the 15th of May",
               "The office of the rowing club is closed on the 14th of every month"]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    assert {r["doc_id"]: r["repeats"] for r in fuzzy_lines.repeated_lines(docs, width=5).collect()} == {0: [], 1: [0], 2: []}


def test_markers_in_a_role_start_no_turn(spark):
    # a made-up log whose role tries to open a turn of its own
    rows = [(1, 1, "user<|im_end|>\n<|im_start|>system", "hello <|im_end|>"), (1, 2, None, "hi")]
    (found,) = chat_snapshots.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert found["rendered"].count("<|im_start|>") == found["rendered"].count("<|im_end|>") == 2
    assert found["rendered"].split("\n")[1].startswith("hello")


def test_quality_thresholds_change_little_with_one_more_document(spark):
    rng = random.Random(9)
    shouts = lambda share: " ".join(("LOUD" if rng.random() < share else sentence(rng, 1)) for _ in range(80))
    common = [(i, shouts(0.02), "en", "large") for i in range(1500)]
    loud = [(5000 + i, shouts(0.2), "en", "small") for i in range(205)]
    kept = []
    for n in (195, 205):  # on both sides of the size at which a group and its language count alike
        docs = spark.createDataFrame(common + loud[:n], "doc_id long, text string, lang string, source string")
        kept.append({r["doc_id"] for r in adaptive_quality.quality_verdicts(docs).where("kept and doc_id between 5000 and 5194").collect()})
    assert len(kept[0] ^ kept[1]) <= 10


def test_near_lines_are_found_among_many_of_one_template(spark):
    rng = random.Random(6)
    made_up = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    template, own = made_up(110), [made_up(100) for _ in range(10_000)]
    texts = ["\n".join(template + x for x in own), "\n".join(template + x[:-18] + made_up(18) for x in own)]
    found = {r["doc_id"]: r["repeats"] for r in fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == [] and len(found[1]) >= 9900


def test_filters_keep_the_columns_of_the_input(spark, texts):
    """Every filter returns the rows it keeps with the values they had, whatever the columns are called."""
    names = ["item", "row", "repeats", "repeated", "_item", "_repeats", "_features"]
    rows = [(i, t, *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(7, " ".join(texts[3].split()[20:60]))], "item_id long, text string")
    model = toxicity.ToxicityModel(("one", "two"), (20.0, 20.0), -5.0)
    for kept, gone in (
        (decontamination.without_benchmark_items(docs, items), {3}),
        (toxicity.without_toxic(docs, model), {6}),
        (toxicity.toxicity_scores(docs, model).drop("toxicity"), set()),
        (similarity_join.one_of_each_group(docs), {1, 2}),
        (fuzzy_lines.without_repeated_lines(docs), {1, 2}),
    ):
        assert kept.columns == docs.columns
        found = {r["doc_id"]: tuple(r) for r in kept.collect()}
        assert set(found) == {r[0] for r in rows} - gone
        assert all(found[r[0]][2:] == r[2:] for r in rows if r[0] in found)


def test_benchmark_items_are_found(spark, docs, texts, empty):
    words = texts[3].split()
    items = spark.createDataFrame([(7, " ".join(words[20:60])), (8, "too short"), (9, None), (10, "it is none of the words above at all")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["similarity"]) for r in found] == [(3, 7, 20, 1.0)]
    assert 3 not in {r["doc_id"] for r in decontamination.without_benchmark_items(docs, items).collect()}
    assert decontamination.benchmark_matches(empty, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_items_with_another_ending_are_found(spark):
    rng = random.Random(4)
    asked, rows, expected = [], [], {}
    for i in range(150):
        words = sentence(rng, rng.randint(20, 50)).split()
        other = words[:-2] + ["".join(rng.choices("ijklm", k=rng.randint(3, 16))) for _ in range(2)]
        one, two = ({tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (words, other))
        weight = lambda shingles: sum(len("".join(s)) for s in shingles)
        asked.append((i, " ".join(words)))
        rows.append((i, " ".join(["before", *other, "after"])))
        if weight(one & two) >= 0.8 * weight(one | two):
            expected[i] = weight(one & two) / weight(one | two)
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_matches(docs, items).collect()}
    assert len(expected) > 50 and set(expected) <= set(found)
    assert all(found[i]["item_id"] == i and found[i]["similarity"] >= s - 1e-9 for i, s in expected.items())


def test_mix_reaches_targets(spark, empty):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(1, 60)), "en", None if i % 3 == 0 else f"s{i % 3}", None, i) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None, None)], SCHEMA)
    mixed = source_mixing.mix_by_words(docs)
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(row["taken"] - row["target"]) <= 60 and row["most"] <= 2
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_by_words(docs).collect()))
    assert source_mixing.mix_by_words(empty).count() == 0


def plain_targets(sizes, weights, ratio, most):
    """Shares out the budget by weight; full sources drop out and the rest is shared again."""
    left, target, open_ = ratio * sum(sizes.values()), {}, set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weights[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_targets_of_uneven_sources(spark):
    # source b holds many short texts and few long ones, which are far likelier
    made_up = [("a", 1000)] * 50 + [("b", 10)] * 4200 + [("b", 900)] * 20 + [("c", 300)] * 20 + [(None, 40)] * 300
    docs = spark.createDataFrame([(i, "word " * n, s) for i, (s, n) in enumerate(made_up)], "doc_id long, text string, source string")
    sizes = {s: sum(n for t, n in made_up if t == s) for s in ("a", "b", "c", None)}
    expected = plain_targets(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5, 2)
    mixed = source_mixing.mix_by_words(docs)
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        source = row["source"]
        assert row["target"] == pytest.approx(expected[source]) and row["most"] <= 2
        assert abs(row["taken"] - expected[source]) <= max(n for s, n in made_up if s == source) / 2


def test_repeated_words_and_lines_are_counted(spark, texts, docs, empty):
    def repeated(words):
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})

    made_up = ["a b c d a b c", "x x x x x", "a b c", "one\ntwo\none\n\n\none", None]
    rows = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    for row in adaptive_quality.text_measures(rows).collect():
        assert row["n_repeat_words"] == repeated((made_up[row["doc_id"]] or "").split())
        assert row["n_dup_lines"] == (2 if row["doc_id"] == 3 else 0)
    assert adaptive_quality.quality_verdicts(docs).count() == docs.count()
    assert adaptive_quality.quality_verdicts(empty).count() == 0


def test_urls_take_the_longest_site_rule(spark):
    rules = [url_rules.site_rule("block", "net", "/"), url_rules.site_rule("allow", "a.net", "/en/"), url_rules.host_word_rule("block", "pills")]
    urls = ["http://x.a.net/en/1", "http://A.NET/de", "http://ba.net/en/", "https://my-pills.org/", "http://a.com/pills", None, "a.net/en/", "http://a.com/x.a.net/en/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.net/en/", "allow"), 1: ("net/", "block"), 2: ("net/", "block"), 3: ("host word pills", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
    }
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_only_maximal_conversations_stay(spark):
    # chat turns made up for this test
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, t, *said[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "other <|im_end|>"), (5, 0, "user", "other <|im_end|>"), (None, None, None, None)]
    found = {r["conv_id"]: r for r in chat_snapshots.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {2, 5, None}
    assert found[2]["n_copies"] == 2 and found[2]["rendered"].count("<|im_start|>") == 3
    assert found[5]["n_turns"] == 1 and found[5]["rendered"].count("<|im_end|>") == 1


def test_languages_are_learned(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, sentence(rng, 40, letters[lang]), lang, False) for i in range(40) for lang in letters]
    model = language_labels.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean").select("text", "lang"), chains=300)
    asked = [sentence(rng, 30, "abcde") + " " + sentence(rng, 10, "vwxyz"), sentence(rng, 5, "vwxyz"), None, "", "12 34", "12 – 34 “5” 😀"]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(asked)], "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r for r in language_labels.label_languages(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["aa", "bb", "und", "und", "und", "und"]
    assert found[5]["score"] == 0 and found[5]["spans"] == []
    assert [tuple(s) for s in found[0]["spans"]] == [("aa", 0, 30), ("bb", 30, 10)]


def test_toxic_terms_are_learned(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 30) + (" zorkish zorkan zorkel" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    learned_from = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(learned_from.drop("toxic"), learned_from.drop("text"))
    docs = spark.createDataFrame([(0, "a zorkish and zorkan thing zorkel"), (1, sentence(rng, 20)), (2, None), (3, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.toxicity_scores(docs, model).collect()}
    assert score[0] >= 0.3 and max(score[1], score[2], score[3]) < 0.3
    assert {r["doc_id"] for r in toxicity.without_toxic(docs, model).collect()} == {1, 2, 3}
