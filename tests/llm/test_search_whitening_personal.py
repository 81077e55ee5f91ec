"""Ranked search, whitening and personal data against brute force. All texts and identifiers are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from freightlens.llm import personal_data, ranked_search, whitening

WORDS = "amber basil cedar delta ember flint grove hazel ivory jetty kelp linen maple north ocean pearl".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(6)) for _ in range(words))


@pytest.fixture(scope="session")
def table(spark):
    """A table of (id, text) with a column that operators also use as a name of their own."""
    def build(name, *rows):
        return spark.createDataFrame([(*row, "x") for row in rows], f"{name} long, text string, score string")

    return build


def brute_ranking(docs, items, k=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    count, words = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 75 + 75 * c.total() * count // words
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranked_search_matches_brute_force(table, monkeypatch):
    docs = [(n, prose(n, 5 + n * 7 % 90)) for n in range(400)] + [
        (500, prose(7, 54)), (501, prose(7, 54)), (502, None), (503, " ,;_"), (504, "ÉTÉ été Straße_AMBER1"),
        (505, prose(9, 5000)), (506, "amber1 " * 40_000)]
    items = [(n, prose(1000 + n, 12)) for n in range(12)] + [(50, None), (51, ""), (52, "unheard"), (53, "ÉTÉ amber1 amber1"),
                                                            (54, prose(7, 54))]
    want = brute_ranking(docs, items)
    monkeypatch.setattr(ranked_search, "CELLS", 64)
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", 5)
    found = ranked_search.search(table("doc_id", *docs).repartition(3), table("item_id", *items))
    assert [(c, t) for c, t in found.dtypes] == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert {tuple(r) for r in found.collect()} == want


def test_ranked_search_on_odd_tables(table):
    docs, items = table("doc_id", (1, "amber"), (1, "amber"), (None, "amber"), (2, "basil")), table("item_id", (1, "Amber"))
    assert [(r.rank, r.doc_id) for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, None)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, component int")


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 7)
    monkeypatch.setattr(whitening, "BLOCKS_PER_CELL", 2)
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) + 3).astype("float32")
    rows = [(n, v.tolist()) for n, v in enumerate(values)] + [(900 + n, values[0].tolist()) for n in range(200)] + [
        (None, values[1].tolist()), (2, values[2].tolist()), (600, None), (601, [None] * 20), (602, [float("nan")] * 20),
        (603, [float("inf")] + [0.0] * 19)]
    got = whitening.whiten(vectors(spark, rows).repartition(3)).toPandas()
    steps = np.floor(64 * values.astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, axes = variance[::-1][:16], axes[:, ::-1][:, :16]
    white = (steps - sums / n) @ axes / np.sqrt(variance)
    assert len(got) == 16 * 502 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert got["explained"].to_numpy() == pytest.approx(np.tile(variance / np.cov(fit.T, bias=True).trace(), 502))
    own = got[got["vec_id"] < 300].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    found = own["whitened"].to_numpy().reshape(300, 16)
    sign = np.sign((found * white).sum(axis=0))
    assert found * sign == pytest.approx(white, abs=1e-9)
    assert own["deviation"].to_numpy().reshape(300, 16)[:, 0].tolist() == ((n * steps - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    got = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3.0])])).collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in got} == {
        (i, c, 1, 0, None) for i in (1, 2) for c in (1, 2)}
    one_way = whitening.whiten(vectors(spark, [(1, [0.0, 1.0]), (2, [1.0, 1.0])])).collect()
    assert {(r.component, None if r.whitened is None else round(abs(r.whitened), 9)) for r in one_way} == {(1, 1.0), (2, None)}
    assert whitening.whiten(vectors(spark, [(1, None)])).count() == 0


def test_deviations_beyond_64_bits_are_null():
    assert whitening.squared_deviations(np.array([[3], [0]]), 2 ** 31, np.array([5])) == [None, 25]


def brute_spans(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ip = r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)"

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(d):
        return sum(int(c) if n % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for n, c in enumerate(reversed(d))) % 10 == 0

    tests = {"email": (email, lambda m: True), "ip": (ip, lambda m: all(int(p) <= 255 for p in m.groups())),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text) if fits(m)] for kind, (pattern, fits) in tests.items()}


def test_spans_known_by_form_match_their_patterns():
    rng = random.Random(3)
    pieces = ["a@b.co", "@", ".", "x.y", "-", " ", "1", "42", "256", "1.2.3.4", "0009", "+1 (988) 555-2485", "4111 1111 1111 1111",
              "4111111111111111", "+", "(", "é", "_", "555", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        assert personal_data.known_spans(text) == brute_spans(text), text


@pytest.mark.parametrize("text", ["a" * 1_000_000, "1" * 1_000_000, "@" * 1_000_000, "300." * 250_000, "+1" + " " * 1_000_000,
                                  "a@" * 500_000, "- " * 500_000])
def test_very_long_texts_are_scanned_in_linear_time(text):
    began = time.monotonic()
    assert not any(personal_data.known_spans(text).values())
    list(personal_data.candidate_spans(text, []))
    assert time.monotonic() - began < 10  # trying every start anew would take minutes


def test_words_before_known_identifiers_reveal_unseen_ones(table):
    rng = random.Random(5)

    def phone():
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    rows = [(n, f"{prose(n, 8)} you can ring me on {phone()} {prose(n + 100, 5)}") for n in range(20)]
    rows += [(50, "please ring me on 0171/5550123, thanks"), (51, "our order 0171/5550123 has shipped"),
             (52, "our order 99887766 has shipped"), (53, None), (54, ""), (54, ""), (None, "mail a@b.example")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(table("doc_id", *rows)).collect()}
    assert got[50].spans == "context:18:30" and got[50].n_context == 1
    assert got[51].spans == "context:10:22"
    assert got[52].spans == got[53].spans == got[54].spans == ""
    assert got[None].spans == "email:5:16" and got[None].n_email == 1
    assert got[3].base_sha256 == hashlib.sha256(got[3].spans.encode()).hexdigest() and got[3].n_phone == 1


def test_common_words_reveal_nothing(table):
    rows = [(n, f"{prose(n, 8)} of +1 (555) 555-{1000 + n} and of {WORDS[n % 9]} or of {WORDS[n % 5]}") for n in range(20)]
    rows.append((99, "a box of 123456 pins"))
    assert sum(r.n_context for r in personal_data.find_personal_data(table("doc_id", *rows)).collect()) == 0


def test_documents_without_any_pattern(table):
    rows = table("doc_id", (1, "mail a@b.example"), (2, None), (3, "x"))
    assert sorted(r.spans for r in personal_data.find_personal_data(rows).collect()) == ["", "", "email:5:16"]


def test_personal_data_in_an_empty_table(table):
    assert personal_data.find_personal_data(table("doc_id", (1, "x")).limit(0)).count() == 0
