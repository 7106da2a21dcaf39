"""Source mixing, URL verdicts, nearest vectors and the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from touchline.llm.mixing import budgets, count_tokens, mix, mix_report
from touchline.llm.neighbours import LEAF_ROWS, VantageTree, nearest
from touchline.llm.url_filter import filter_urls

TREE = {("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 1000, ("b", "y"): 0}


def test_shortages_go_to_siblings_first():
    assert budgets(TREE, {}, 1000, 1) == {("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 500, ("b", "y"): 0}
    assert budgets(TREE, {("a",): 3.0}, 2000, 1) == {("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 1000, ("b", "y"): 0}
    assert budgets(TREE, {("b",): 0.0}, 1500, 1) == {("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 0, ("b", "y"): 0}
    assert budgets({}, {}, 10, 1) == {(): 0}


@given(
    st.dictionaries(st.tuples(st.sampled_from("ab"), st.sampled_from("xyz")), st.integers(0, 1000), min_size=1),
    st.dictionaries(st.tuples(st.sampled_from("ab")), st.floats(0.1, 9)),
    st.integers(0, 4000),
)
def test_budgets_are_spent_and_never_exceeded(tokens, weights, total):
    found = budgets(tokens, weights, total, 2)
    assert sum(found.values()) == pytest.approx(min(total, 2 * sum(tokens.values())), abs=1e-3)
    assert all(found[leaf] <= 2 * n + 1e-6 for leaf, n in tokens.items())


def test_mix_takes_prefixes_of_seeded_epochs(spark, docs, no_docs):
    rows = [(k, "w " * (1 + k % 7), "big" if k % 3 else "small") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(frame, ["source"], {}, share=1.0, epochs=3, seed=1).collect()
    used = Counter()
    for r in found:
        used[r.path[0]] += r.tokens
    total = sum(1 + k % 7 for k in range(3000))
    assert used["small"] == pytest.approx(total / 2, abs=7) and used["big"] == pytest.approx(total / 2, abs=7)
    small = Counter(r.id for r in found if r.path[0] == "small")
    assert set(small.values()) == {1, 2} and len(small) == 1000
    again = mix(frame.repartition(5), ["source"], {}, share=1.0, epochs=3, seed=1).collect()
    assert sorted(found) == sorted(again)
    assert mix(docs, ["lang", "source"], {}, epochs=1).count() == docs.count()
    assert mix(no_docs, ["lang"], {}).count() == 0


def test_no_document_is_drawn_more_often_than_allowed(spark):
    rows = [(k, "" if k < 180 else "w " * (k % 5 + 1), "a" if k % 2 else "b") for k in range(200)] + [(200, None, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for epochs in (1, 2):
        found = Counter(r.id for r in mix(frame, ["source"], {}, share=epochs, epochs=epochs).collect())
        assert found == dict.fromkeys(range(200), epochs) | {200: 1}
    assert 200 not in {r.id for r in mix(frame, ["source"], {("c",): 0.0}, epochs=1).collect()}


def test_mix_report_takes_what_each_row_asks_for(spark):
    """Made-up sources: one with three epochs, two with unusable limits, one unknown, one without documents."""
    rng = random.Random(9)
    leaves = [("a", "en"), ("a", None), ("b", "en"), (None, "de"), ("x", "en"), ("a", "empty")]
    docs = [(k, None if k % 9 == 0 or leaf[1] == "empty" else "w " * rng.randint(0, 9), *leaf) for k, leaf in enumerate(leaves * 50)]
    sources = [("a", "crawl", 3), ("b", "curated", None), ("gone", "curated", 0)]
    asked = [("a", "en", 200), ("a", "en", 250), ("a", "en", -99), ("a", None, 10**9), ("b", "en", 10**6), (None, "de", 40), ("gone", "fr", 7), ("a", "empty", 5)]
    frame = spark.createDataFrame
    report, taken = mix_report(
        frame(docs, "doc_id long, text string, source string, lang string"), frame(sources, "source string, domain string, max_epochs int"),
        frame([(k, *row) for k, row in enumerate(asked)], "target_id long, source string, lang string, tokens long"),
    )
    tokens = {k: (text or "").count("w") for k, text, *_ in docs}
    limits = {"a": 3}
    available, wanted, used = Counter(), Counter(), Counter()
    for k, _, *leaf in docs:
        available[tuple(leaf)] += tokens[k]
    for source, lang, n in asked:
        wanted[source, lang] += max(n, 0)
    for r in taken.collect():
        assert r.tokens == tokens[r.doc_id] and tuple(r.path) == docs[r.doc_id][2:] and 1 <= r.times <= limits.get(r.path[0], 1)
        used[tuple(r.path)] += r.tokens * r.times
    found = {(r.source, r.lang): r for r in report.collect()}
    assert report.count() == len(found) == len({*leaves, ("gone", "fr")})
    for leaf, r in found.items():
        limit = available[leaf] * limits.get(leaf[0], 1)
        assert (r.wanted_tokens, r.available_tokens, r.taken_tokens) == (wanted[leaf], available[leaf], used[leaf])
        assert r.taken_tokens == limit if r.wanted_tokens >= limit else abs(r.taken_tokens - r.wanted_tokens) < 9 and r.taken_tokens <= limit
        assert r.domain == {"a": "crawl", "b": "curated", "gone": "curated"}.get(leaf[0])
    empty = mix_report(*(frame([], schema) for schema in (
        "doc_id long, text string, source string, lang string", "source string, domain string, max_epochs int", "source string, lang string, tokens long")))
    assert [part.count() for part in empty] == [0, 0]


def test_drawn_documents_are_the_first_of_a_seeded_order(spark):
    """Against sorting each leaf by the order's hash."""
    rng = random.Random(3)
    rows = [(k, "w " * rng.randint(0, 9), rng.choice("aab")) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = lambda epoch: {r.doc_id: r.h for r in frame.selectExpr("doc_id", f"xxhash64(4, {epoch}, doc_id) AS h").collect()}
    found = mix(frame, ["source"], {("a",): 1.0, ("b",): 2.0}, share=1.2, epochs=3, seed=4).collect()
    tokens = {k: text.count("w") for k, text, _ in rows}
    totals = {s: sum(tokens[k] for k, _, source in rows if source == s) for s in "ab"}
    amounts = budgets({(s,): n for s, n in totals.items()}, {("a",): 1.0, ("b",): 2.0}, 1.2 * sum(totals.values()), 3)
    expected = Counter()
    for source in "ab":
        whole, rest = divmod(round(amounts[source,]), totals[source])
        ids = [k for k, _, s in rows if s == source]
        expected.update((k, epoch) for k in ids for epoch in range(whole))
        hashes = order(whole)
        for k in sorted(ids, key=lambda k: (hashes[k] % 4096, hashes[k] >> 12, k)):
            if rest <= 0:
                break
            expected[k, whole] += 1
            rest -= tokens[k]
    assert Counter((r.id, r.epoch) for r in found) == expected


def test_tokens_of_many_scripts(spark):
    texts = ["two words", "漢字かな", "don't", "größe 12a, ü", "\u00a0\t", "", None, "a漢b 😀"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(count_tokens("text")).collect()] == [2, 4, 3, 4, 0, 0, 0, 4]


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/spam/": "block"}


def test_url_rules_and_model(spark):
    cases = [
        ("http://Example.com/en/1?x=/y", "example.com", "/en/1", "example.com/en/", "block"),
        ("https://a.www.example.com/en/#t", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://shop.com?q=://z", "shop.com", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    urls = [f"http://{word('aeilmn')}.com/{word('aeilmn')}" for _ in range(200)]
    urls += [f"http://{word('qxzkvw')}.net/spam/{word('qxzkvw')}" for _ in range(200)]
    unruled = [(f"http://{word('aeilmn')}.org/", "allow") for _ in range(20)] + [(f"http://{word('qxzkvw')}.org/", "block") for _ in range(20)]
    every = [c[0] for c in cases] + [u for u, _ in unruled] + urls
    pages = spark.createDataFrame(list(enumerate(every)), "page_id int, url string").withColumnRenamed("url", "URL")
    found = {r.id: r for r in filter_urls(pages, RULES).collect()}
    assert len(found) == len(every)
    for k, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict in ({verdict} if verdict else {"allow", "block"})
    right = sum(found[len(cases) + k].verdict == verdict for k, (_, verdict) in enumerate(unruled))
    assert right >= 38
    assert {r.verdict for r in filter_urls(pages, {}).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_nearest_is_exact_at_factor_one(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 8)).round(1)
    vectors[300:900] = vectors[300]  # a very common vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None, *[1.0] * 7]), (2004, [1.0, 2.0]), (2005, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): r for r in nearest(frame, frame.where("vec_id % 50 = 0"), k=5).collect()}
    kept = [k for k in range(1500) if vectors[k].any()]
    units = {k: vectors[k] / np.linalg.norm(vectors[k]) for k in kept}
    for query in (k for k in kept if k % 50 == 0):
        scores = [(-round(float(units[query] @ units[k]), 12), k) for k in kept if k != query]
        for rank, (score, k) in enumerate(sorted(scores)[:5], 1):
            got = found.pop((query, rank))
            assert -got.score == pytest.approx(score, abs=1e-11)
            assert got.id == k or abs(-got.score - score) < 1e-11 and score > -1 + 1e-12
    assert not found
    loose = {(r.query_id, r.id) for r in nearest(frame, frame.where("vec_id % 50 = 0"), k=5, factor=1.3).collect()}
    assert len(loose) == 5 * sum(k % 50 == 0 for k in kept)
    few = nearest(frame.where("vec_id < 3"), frame.where("vec_id = 0"), k=5).collect()
    assert [r.rank for r in few] == [1, 2]
    assert nearest(frame.limit(0), frame, k=5).count() == 0


def test_copies_are_found_wherever_the_tree_holds_them():
    rng = np.random.default_rng(9)
    for size in (8, 64, 300) * 60:
        units = rng.normal(size=(2 * LEAF_ROWS, size))
        units[rng.choice(np.arange(1, len(units)), 5, replace=False)] = units[0]  # the first row is the root's vantage vector
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        copies = np.flatnonzero((units == units[0]).all(axis=1))
        queries = np.concatenate([units[:1], rng.normal(size=(rng.integers(1, 20), size))])
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        query, row = VantageTree(units).search(queries, 5, 1.0, np.full(len(queries), -1))
        assert set(copies) <= set(row[query == 0])


def test_pipeline_stages_on_odd_rows(spark, docs, no_docs, tmp_path):
    spark.createDataFrame([(1, 0), (9, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, no_docs):
        now, kept = table, {}
        for name, stage in corpus_pipeline.STAGES:
            before, now = now, stage(spark, now, str(tmp_path))
            if name != "packing":
                assert now.columns == before.columns
                kept[name] = sorted(str(r.doc_id) for r in now.collect())
        assert set(now.columns) >= {"doc_id", "sequence_id", "offset", "length"}
        if table is docs:
            assert len(kept["toxicity"]) == docs.count()
            assert kept["exact_duplicates"] == ["2", "3", "6", "7", "8", "9", "None"]
            assert kept["near_duplicates"] == ["2", "6", "7", "8", "9", "None"]
        else:
            assert now.count() == 0
