"""Language labels, collocations and ranked search against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from adtally.llm import ranked_search as search
from adtally.llm.collocations import mine_collocations
from adtally.llm.language_id import best_path, fit_languages, identify_languages

# Columns that share names with those the operators make.
SCHEMA = "doc_id long, text string, lang string, phrase string, size int, n int, terms string, item_id long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """(doc_id, text, lang): few words in many orders, so that phrases recur, with odd signs, nulls and one long text."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "New", "york", "city", "é", "日本", "x1", "\x01odd", "a-b", "_", "stone", "hill", "river"]
    gaps = [" "] * 20 + ["  ", "\t", ", ", ".\n", "!", "; ", "\x0b", " \r\n"]

    def text(n):
        return "".join(w + rng.choice(gaps) for _ in range(n)
                       for w in (["New York City", "red red red red"] if rng.random() < 0.2 else [rng.choice(vocabulary)]))

    rows = [(i, text(rng.randint(1, 150)), ["en", "fr", None][i % 3]) for i in range(90)]
    rows += [(90, None, "en"), (91, "", "fr"), (92, " ,\n", None), (93, text(20_000), "en"), (94, "New York", "und")]
    return [*rows, rows[3], (None, rows[5][1], "en"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(d, t, lang, "x", 1, 2, "y", 3) for d, t, lang in texts], SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("least, top", [(30, 2000), (2, 7), (3, None)])
def test_collocations_equal_counting_every_phrase(docs, texts, least, top):
    total, counts = Counter(), defaultdict(Counter)
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    want = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * f[p[i:i + n]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    got = [tuple(r) for r in mine_collocations(docs, least=least, top=top).collect()]
    assert len(want) > 10 and sorted(got) == sorted(want)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))


def test_ranked_search_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 40)     # several passes
    items = [(1, "New York the the river"), (2, "absent"), (3, None), (4, "日本 é X1 odd"), (5, "hill"), (6, " ".join(texts[7][1].split())),
             (None, "the"), (5, "a")]
    indexed = [(d, Counter(terms(t))) for d, t, _ in texts if d is not None and terms(t)]
    n, length = len(indexed), sum(sum(c.values()) for _, c in indexed)
    df = Counter(w for _, c in indexed for w in c)
    want = []
    for item, text in items[:-1]:
        scores = []
        for doc, c in indexed if item is not None else []:
            m = 25 + 75 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in terms(text) if c[w])
            scores += [(-score, doc)] if score > 0 else []
        want += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    assert sorted(tuple(r) for r in search.ranked_search(docs, table).collect()) == want


def test_reading_lists_stops_with_exact_scores():
    rng = np.random.default_rng(2)
    for _ in range(200):
        size, lists = int(rng.integers(1, 400)), []
        full = np.zeros(size, np.int64)
        for _ in range(rng.integers(1, 6)):
            docs = rng.permutation(size)[:rng.integers(1, size + 1)]
            impacts = np.sort(rng.integers(0, rng.choice([3, 1000]), len(docs)))[::-1]
            full[docs] += impacts
            lists.append((docs, impacts))
        best = np.sort(rng.integers(1, 1500, rng.integers(0, 6)))
        found, scores = search.read_lists(lists, size, 5, best)
        known = np.sort(np.concatenate([best, full]))[::-1]
        bar = max(1, known[4] if len(known) > 5 else 1)
        assert sorted(found) == np.flatnonzero(full >= bar).tolist() and (full[found] == scores).all()


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes = rng.integers(0, 7, 4)
        bounds, penalty = np.append(0, np.cumsum(sizes)), float(rng.choice([0.5, 2, 6]))
        scores = rng.normal(0, 3, (bounds[-1], 3))

        def value(a, path, scores=scores, penalty=penalty):
            return sum(scores[a + i, k] for i, k in enumerate(path)) - penalty * sum(x != y for x, y in zip(path, path[1:], strict=False))

        labels = best_path(scores, bounds, penalty)
        for a, b in zip(bounds, bounds[1:], strict=False):
            if a < b:
                assert value(a, labels[a:b]) == pytest.approx(max(value(a, p) for p in product(range(3), repeat=int(b - a))))


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdeimnort", "bb": "bdefgklsuwz", "el": "αβγδεηικλμ", "ru": "абвгдежзик"}
    known = {lang: ["".join(rng.choices(a, k=rng.randint(2, 7))) for _ in range(150)] for lang, a in letters.items()}

    def text(lang, n):
        return " ".join(rng.choices(known[lang], k=n)).capitalize()

    rows = [(i, text(lang, rng.randint(5, 80)), lang) for i, lang in enumerate(sorted(letters) * 60)]
    one, two, three = text("aa", 40), text("ru", 30), text("bb", 50)
    odd = [(900, f"{one}. {two}! {three}", None), (901, None, "aa"), (902, "12 + ?", None), (903, "", None), (904, "漢字", None), (None, one, None)]
    table = spark.createDataFrame([(*r, 1.5, "x") for r in [*rows, *odd]], "doc_id long, text string, lang string, score double, spans string")
    got = {r.doc_id: r for r in identify_languages(table, fit_languages(table.where("doc_id < 180"))).collect()}
    assert len(got) == len(rows) + len(odd)
    assert np.mean([got[i].lang == lang for i, _, lang in rows[180:]]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang for i in (901, 902, 903)] == ["und"] * 3 and got[901].spans == [] and got[None].lang == "aa"
    assert got[904].lang in letters
    cuts = [len(one), len(one) + 2 + len(two), len(one) + 4 + len(two) + len(three)]
    assert got[900].lang == "bb" and [s.lang for s in got[900].spans] == ["aa", "ru", "bb"]
    assert [s.end for s in got[900].spans] == cuts


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", "en", "", 1, 1, "", 1)], SCHEMA)
    assert mine_collocations(none).collect() == search.ranked_search(none, some).collect() == search.ranked_search(some, none).collect() == []
    assert identify_languages(none, fit_languages(none)).collect() == []
    assert identify_languages(some, fit_languages(none)).first().lang == "und"
