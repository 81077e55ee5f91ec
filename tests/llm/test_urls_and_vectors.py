"""URL verdicts against hand-worked cases and vector searches against brute force."""

from __future__ import annotations

import time

import numpy as np

from freightlens.llm import exact_top_k, projected_search, url_templates

VECTORS = "vec_id long, embedding array<float>, score string"


def test_urls_follow_the_longest_rule(spark):
    cases = [
        ("https://WWW.Example.NET/en/1?x=/a#b", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        ("http://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://x.org?fr/", "x.org", "", None, "allow"),
        (None, "", "", None, "allow"), ("no address", "", "", None, "allow"), ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(n, c[0], "h") for n, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_templates.judge_urls(pages).collect()}
    assert got == {n: c[1:] for n, c in enumerate(cases)}
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_mostly_blocked_templates_reject_what_no_rule_covers(spark):
    rules = tuple((f"shop.test/item/{n}/", "block") for n in range(40))
    urls = [f"http://shop.test/item/{n}/view" for n in range(60)] + ["http://shop.test/about/us/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_templates.judge_urls(pages, rules).collect()}
    assert got[50] == (None, "block") and got[60] == (None, "allow")


def test_sections_built_like_a_blocked_one_are_rejected(spark):
    rules = (("shop.test/de/", "block"), ("news.test/de/", "allow"))
    sections = [f"http://{host}.test/{lang}/{n}/part-{n % 3}/view" for host in ("shop", "news") for lang in ("de", "en", "fr")
                for n in range(30)]
    other = [f"http://shop.test/help/{word}" for word in ("terms", "privacy", "contact") for _ in range(9)]
    deep = ["http://shop.test/" + "a/" * 20_000]
    pages = spark.createDataFrame(list(enumerate(sections + other + deep)), "page_id long, url string")
    got = url_templates.judge_urls(pages, rules).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in got) == list(range(90))


def test_words_that_vary_at_several_levels_are_wildcards(spark):
    words = [a + b for a in "bcdfghkl" for b in "aeiou"]
    rules = tuple((f"blog.test/tags/{word}/", "block") for word in words[:20])
    urls = [f"http://blog.test/tags/{word}/{other}/x" for word in words for other in words]
    pages = spark.createDataFrame(list(enumerate(urls + ["http://blog.test/about"])), "page_id long, url string")
    got = url_templates.judge_urls(pages, rules).where("verdict = 'allow'").collect()
    assert [r.page_id for r in got] == [len(urls)]


def vectors(spark, count: int, width: int = 16):
    rng = np.random.default_rng(5)
    rows = [(n, (rng.integers(-20, 20, width) / 16).tolist(), "x") for n in range(count)]
    odd = [(10_000, None, ""), (10_020, [None] * width, ""), (10_040, [float("nan")] * width, ""), (10_060, [1.0], "")]
    return rows, spark.createDataFrame(rows + odd, VECTORS)


def test_exact_search_matches_brute_force(spark):
    rows, table = vectors(spark, 400)
    steps = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    got = {}
    for r in exact_top_k.exact_top_k(table).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in range(0, 400, 20):
        scores = steps @ steps[query]
        best = sorted((-s, n) for n, s in enumerate(scores.tolist()) if n != query)[:20]
        assert sorted(got.pop(query)) == [(k + 1, n, -s) for k, (s, n) in enumerate(best)]
    assert not got
    few = spark.createDataFrame(rows[:3], VECTORS)
    assert exact_top_k.exact_top_k(few).count() == 2 and exact_top_k.exact_top_k(few.limit(0)).count() == 0


def test_projected_search_finds_nine_in_ten(spark):
    rows, table = vectors(spark, 3000)
    values, hits = np.array([r[1] for r in rows]), 0
    found = projected_search.nearest_vectors(table).collect()
    for r in found:
        scores = values @ values[r.query_id]
        assert abs(scores[r.vec_id] - r.score) < 1e-9
        hits += r.score >= np.sort(np.delete(scores, r.query_id))[-20] - 1e-9
    assert hits >= 0.9 * 150 * 20
    few = spark.createDataFrame(rows[:3] + [(40, [0.0] * 16, "")], VECTORS)
    assert projected_search.nearest_vectors(few).count() == 2 and projected_search.nearest_vectors(few.limit(0)).count() == 0


def test_projected_search_of_vectors_without_structure_costs_little_more_than_comparing_all():
    rng = np.random.default_rng(5)
    values = rng.standard_normal((8000, 64))
    # Equal vectors with larger ids come after the first ones.
    values[4000:4040] = values[4000]
    ids, longest = np.arange(8000), np.sqrt((values ** 2).sum(axis=1).max())
    index = projected_search.ProjectedIndex(ids, values, longest, rng.standard_normal((65, projected_search.PROJECTIONS)))
    plain, searched = [], []
    for _ in range(3):
        start = time.process_time()
        scores = values[:1000] @ values.T
        plain.append(time.process_time() - start)
        best = exact_top_k.BestRows(1000, 20, -np.inf)
        start = time.process_time()
        index.search(ids[:1000], values[:1000], best, projected_search.CONFIDENCE)
        searched.append(time.process_time() - start)
    assert min(searched) < 25 * min(plain)
    scores[ids[:1000], ids[:1000]] = -np.inf
    assert (best.scores >= np.sort(scores, axis=1)[:, -20:-19] - 1e-9).mean() >= 0.9
    asked = 3 * values[4000:4001]
    best = exact_top_k.BestRows(1, 20, -np.inf)
    index.search(np.array([-1]), asked, best, projected_search.CONFIDENCE)
    assert len(set(best.scores[0])) == 1 and (np.diff(best.ids[0]) > 0).all()
