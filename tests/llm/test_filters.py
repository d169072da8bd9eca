"""Filters: line labels, quality scores, benchmark leaks, url rules, and the pipeline that joins them."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from silverline.llm import contamination, line_labels, quality_model, url_rules
from tests.llm.conftest import words


def prose(seed: int, lines: int = 8) -> str:
    return "\n".join(words(100 * seed + i, 12).capitalize() + "." for i in range(lines))


def junk(seed: int, lines: int = 8) -> str:
    """Made-up boilerplate: navigation bars and shouting."""
    join = " | " if seed % 2 else "!! "
    return "\n".join(join.join(words(100 * seed + i, 12).upper().split()) + join for i in range(lines))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, junk(i) if i % 4 == 0 else prose(i), "x") for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)], "doc_id long, quality int")
    return docs, labels


# ---------------------------------------------------------------- lines

def test_line_counts_match_brute_force():
    texts = ["", " \n\t", "one two three one two three", "a b\n\na b\n c #$|\na b", "é ü\x0bx\u00a0y", prose(1), "a a a a", "x\r\nx\r\nx"]
    found = line_labels.Lines(pa.array(texts, pa.large_string()))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i in range(len(own) - 2) for k in range(3) if windows[tuple(own[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found.n_words[i], found.word_chars[i]) == (len(own), sum(map(len, own)))
        assert found.n_symbols[i] == len(re.findall(r"[#*$%&|<>]", text))
        assert found.n_dup_lines[i] == len(lines) - len(set(lines))
        assert found.n_repeat_words[i] == len(covered)


def test_viterbi_finds_the_best_of_all_labellings():
    random_numbers = np.random.default_rng(0)
    sizes = [1, 4, 7, 2]
    texts = np.repeat(np.arange(len(sizes)), sizes)
    measures = random_numbers.standard_normal((sum(sizes), 3))
    field = line_labels.LineField(np.array([1.0, -1.0, 0.5]), random_numbers.standard_normal((2, 2)))
    found = line_labels.viterbi(field, measures, texts)
    for text in range(len(sizes)):
        scores = field.scores(measures[texts == text])

        def total(labels, scores=scores):
            return sum(s[k] for s, k in zip(scores, labels)) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(found[texts == text]) == max(product((0, 1), repeat=len(scores)), key=total)


def test_content_stays_and_boilerplate_goes(spark, labelled):
    field = line_labels.fit_field(*labelled)
    rows = [(1, prose(901), 1), (2, junk(902), 2), (3, junk(903), 3), (4, None, 4), (5, "too short", 5), (6, "again and " * 60, 6),
            (7, prose(904, 12) + "\n" + junk(905, 2), 7), (1, prose(901), 8), (None, prose(906), 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    found = line_labels.judge_lines(docs, field).collect()
    assert sorted((r.doc_id or 0) for r in found if r.kept) == [0, 1, 1, 7]
    assert sorted({r.doc_id for r in found if r.base_failed}) == [4, 5, 6]
    assert sorted(r.kept for r in line_labels.only_content(docs, field).collect()) == [1, 7, 8, 9]


def test_without_labels_every_line_is_content(spark, labelled):
    docs, labels = labelled
    field = line_labels.fit_field(docs, labels.limit(0))
    assert line_labels.judge_lines(docs, field).filter("not kept").count() == 0
    assert line_labels.judge_lines(docs.limit(0), field).count() == 0


# ---------------------------------------------------------------- quality

def test_unseen_texts_are_scored_right(spark, labelled):
    model = quality_model.fit_model(*labelled)
    rows = [(i, junk(i) if i % 3 == 0 else prose(i)) for i in range(500, 560)]
    docs = spark.createDataFrame([*rows, (1, None), (2, ""), (None, "x")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality_model.score_texts(docs, model).collect()}
    assert len(found) == 63 and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= quality_model.GOOD_SCORE) == (i % 3 != 0) for i, _ in rows]
    assert np.mean(right) > 0.95


def test_labels_of_one_kind_give_one_score(spark, labelled):
    docs, labels = labelled
    model = quality_model.fit_model(docs, labels.filter("quality = 1"))
    assert quality_model.score_texts(docs, model).select("score").distinct().count() == 1


# ---------------------------------------------------------------- benchmark

def test_copies_and_rewordings_are_found(spark):
    items = [(i, words(300 + i, 30, 4000).capitalize() + ". Answer " + words(900 + i, 5, 4000) + ".") for i in range(12)]
    pick = random.Random(0)

    def reworded(text: str, share: float, tail: int) -> str:
        parts = text.split()
        for at in pick.sample(range(len(parts) - tail), int(share * len(parts))):
            parts[at] = f"other{pick.random()}"
        return " ".join(parts)

    def around(text: str, seed: int) -> str:
        return f"{words(seed, 200, 4000)} {text} {words(seed + 1, 150, 4000)}"

    texts = {0: around(items[0][1], 1), 1: around(items[1][1].upper(), 3), 2: around(reworded(items[2][1], 0.3, 6), 5),
             3: around(" ".join(items[3][1].split()[:12]), 7), 4: None, 5: "", 6: items[5][1]}
    texts |= {i: words(5000 + i, 300, 4000) for i in range(10, 60)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.leaked_items(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (6, 5)}
    assert found[0, 0].share == 1 and found[2, 2].share < 0.8 and found[2, 2].has_answer
    assert contamination.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert contamination.leaked_items(docs.limit(0), benchmark).count() == 0


def test_copies_in_a_third_of_the_documents_are_found(spark):
    # Made-up items; the first is copied so often that all its words are common.
    items = [(i, words(300 + i, 30, 4000) + ".") for i in range(12)]
    texts = [f"{words(i, 200, 4000)} {items[0][1] if i % 3 == 0 else ''} {words(7000 + i, 150, 4000)}" for i in range(300)]
    texts[1] += " " + items[1][1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 0) for i in range(0, 300, 3)} | {(1, 1)}


def test_copies_of_long_items_are_found(spark):
    items = [(i, words(300 + i, 30 if i else 400, 4000) + ".") for i in range(12)]
    texts = [f"{words(i, 200 + i, 4000)} {items[0][1] if i < 10 else ''} {words(7000 + i, 150, 4000)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(i, 0, 1.0) for i in range(10)}


def test_large_benchmarks_are_expanded_in_parts(spark):
    stock = iter(words(300, 90000, 9000).split())

    def some(count: int) -> str:
        return " ".join(islice(stock, count))

    items = [(i, some(30) + ".") for i in range(1500)]
    known = contamination.Items(items)
    assert max(v.nbytes for v in known.vectors(np.ones(len(known.terms), np.float32))) <= 4 * 256 * len(known.terms)
    texts = [f"{some(100)} {items[7 * i][1]} {some(90)}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 7 * i) for i in range(200)}


def test_common_length_matches_the_table_method():
    pick = random.Random(3)
    for _ in range(200):
        a, b = (np.array(pick.choices(range(4), k=pick.randint(1, 12))) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert contamination.common_length(a, b) == table[-1, -1]


# ---------------------------------------------------------------- urls

@pytest.mark.parametrize(("url", "rule", "verdict"), [
    ("http://a.b.NET/x", "net/", "block"), ("https://www.example.net/en/1?q", "example.net/en/", "allow"),
    ("x://net", None, "allow"), ("x://notexample.net/en/", "net/", "block"), ("http://example.com/de", None, "allow"),
    ("http://example.com/de/#a", "example.com/de/", "block"), ("no address", None, "allow"), (None, None, "allow"), ("", None, "allow"),
    ("a://org/fr/b://c.net/", "org/fr/", "allow"), ("http://.net/", "net/", "block"),
])
def test_longest_rule_decides(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "y")], "page_id long, url string, rule string")
    assert {(r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.RULES).collect()} == {(rule, verdict)}


def test_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda key: len(key))  # every key of a length collides
    index = url_rules.RuleIndex(np.frombuffer(url_rules.index_rules([("aa/", "block"), ("bb/", "allow"), ("cc/", "block")]), np.uint8))
    assert [index.text(i) if i >= 0 else None for i in index.find([b"bb/", b"cc/", b"dd/", b"aa/", b"x/"])] == [b"bb/", b"cc/", None, b"aa/", None]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert url_rules.judge_urls(pages, [], "block").first().verdict == "block"
    assert url_rules.judge_urls(pages.limit(0), url_rules.RULES).count() == 0


# ---------------------------------------------------------------- pipeline

def test_pipeline_keeps_clean_documents(spark, labelled, tmp_path):
    import corpus_pipeline

    docs, labels = labelled
    item = words(1, 40, 4000)
    own = [(1000 + i, prose(5000 + i), "en", "src", 1) for i in range(20)]
    extra = [(2000, own[0][1], "en", "src", 1), (2001, prose(7000) + "\n" + item + "\n" + prose(7001), "en", "src", 1),
             (2002, None, None, None, None), (2003, junk(3), "en", "src", 1)]
    table = spark.createDataFrame([*own, *extra], "doc_id long, text string, lang string, source string, n_chars long")
    old = docs.selectExpr("doc_id", "text", "'en' lang", "'old' source", "1L n_chars")
    table.union(old).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i for i in found if i >= 1000} == {i for i, *_ in own}
    assert {i for i in found if i < 1000} == {i for i in range(160) if i % 4}


def test_stages_tell_rows_with_odd_ids_apart(spark, tmp_path):
    import corpus_pipeline

    item = words(1, 40, 4000)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [prose(i) for i in range(5)]
    leak = texts[3] + "\n" + item
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, leak), (2, leak), (3, texts[4])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, given_id string")

    def kept(stage, table=docs):
        found = stage(spark, table, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(((r.doc_id or 0, r.text) for r in found.collect()))

    def want(*pairs):
        return sorted((i or 0, t) for i, t in pairs)

    assert kept(corpus_pipeline.drop_contaminated) == want(*(r for r in rows if r[1] != leak))
    one = kept(corpus_pipeline.keep_one_of_each_group)
    assert sorted(t for _, t in one) == sorted({t for _, t in rows})
    assert kept(corpus_pipeline.drop_repeated_lines, docs.filter("doc_id = 1").distinct()) == want((1, texts[0]), (1, texts[1]))
