"""Texts that any large corpus holds: ruled lines, long runs of one character, single short texts.

All strings are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import secret_scan
from adtally.llm.chunk_dedup import repeated_passages
from adtally.llm.minhash_dedup import near_duplicates
from adtally.llm.words import GROUP_BYTES, shingles, word_groups


def random_text(rng):
    """Runs of one character, rules, paths, numbers and random keys in any order."""
    parts = [lambda: rng.choice("A-_=/+b7") * rng.randint(1, 60), lambda: "".join(rng.choices("aB3/xY9-q_Z5", k=rng.randint(1, 50))),
             lambda: str(rng.randrange(10**rng.randint(1, 12))), lambda: rng.choice(["", " ", "word", "/"])]
    return "".join(rng.choice(parts)() for _ in range(rng.randint(1, 8)))


def windows_by_counting(text, threshold):
    size, found = secret_scan.WINDOW, set()
    for i in range(len(text) - size + 1):
        counts = Counter(text[i:i + size]).values()
        if -sum(n / size * log2(n / size) for n in counts) >= threshold - 1e-9:
            found |= set(range(i, i + size))
    return found


def test_random_stretches_equal_counting_every_window():
    rng = random.Random(12)
    for _ in range(1500):
        text, threshold = random_text(rng), rng.choice([3.0, 3.5, 3.7])
        got = {i for a, b in secret_scan.random_stretches(text, threshold) for i in range(a, b)}
        assert got == windows_by_counting(text, threshold)


@pytest.mark.parametrize("text", ["-" * 5000 + "1" * 9, "A" * 21 + "b1c2", "_=/" * 3000 + "123456789x", "a-1" * 4000 + "0" * 10,
                                  "=" * 40 + "2024-01-02"])
def test_odd_runs_take_linear_time(text):
    start = time.monotonic()
    spans = secret_scan.find_spans(text)
    assert time.monotonic() - start < 2
    assert all(0 <= a < b <= len(text) for a, b, _ in spans)


@pytest.mark.parametrize("size", [2, 5, 8])
def test_shingles_of_few_words(size):
    for texts in (["a"], ["a b"], ["", "a b c"], [None, "a", "b c"], ["a b c d e f"]):
        for words in word_groups(pa.array(texts, pa.string())):
            values, bounds = shingles(words, size)
            want = [max(len(re.findall(r"\S+", t or "")) - size + 1, min(1, len(t or ""))) for t in texts]
            assert np.diff(bounds).tolist() == want and len(values) == sum(want)


def test_short_text_after_a_very_long_one(spark):
    long_text = "word " * (GROUP_BYTES // 5 + 10)
    table = spark.createDataFrame([(1, long_text), (2, "a b"), (3, "a b")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in near_duplicates(table).collect()} == {1: 1, 2: 2, 3: 2}
    assert [(r.doc_id, r.start_word, r.kept_start_word) for r in repeated_passages(table).collect()] == [(1, 50, 0)]
