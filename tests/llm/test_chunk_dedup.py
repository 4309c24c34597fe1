"""Repeated passages against comparing every run of words.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.chunk_dedup import SEPARATORS, gear_chunks, repeated_passages
from adtally.llm.words import run_hashes, word_groups


def by_comparing(rows, size):
    split = {(d, t): re.findall(r"[^ \t\n\r]+", t) for d, t in rows if d is not None and t is not None}
    kept = {}
    for (doc, _), words in sorted(split.items()):
        for i in range(len(words) - size + 1):
            kept.setdefault(tuple(words[i:i + size]), (doc, i))
    out = []
    for (doc, _), words in split.items():
        starts = [i for i in range(len(words) - size + 1) for d, k in [kept[tuple(words[i:i + size])]] if d != doc or abs(i - k) >= size]
        for n, i in enumerate(starts):
            if n and i <= starts[n - 1] + size:
                out[-1][2] = i + size - out[-1][1]
            else:
                out.append([doc, i, size, *kept[tuple(words[i:i + size])]])
    return sorted(map(tuple, out))


def texts(rng, size):
    """Texts that quote each other in part, with changed words, loops of few words and odd spaces."""
    made = []
    for _ in range(140):
        words = []
        for _ in range(rng.randint(1, 6)):
            kind = rng.random()
            if kind < 0.5 and made:
                source = rng.choice(made)
                at = rng.randrange(len(source))
                words += source[at:at + rng.choice([size - 1, size, size + 1, 3 * size, 500])]
            elif kind < 0.6:
                words += rng.choices(["a", "b"], k=rng.choice([1, 2])) * rng.randint(1, 2 * size)
            else:
                words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(1, 2 * size))]
        made.append(words)
    made += [made[3], made[3][:-1], [w.upper() for w in made[4]]]
    return ["".join(w + rng.choice([" ", " ", " \n", "\t"]) for w in words) for words in made]


@pytest.mark.parametrize("size", [4, 15, 50])
def test_passages_equal_comparing_every_run(spark, size):
    rows = list(enumerate(texts(random.Random(size), size), 5))
    rows += [(1000, None), (1001, ""), (None, rows[3][1]), rows[7]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, run string").repartition(4)
    got = sorted(map(tuple, repeated_passages(table, size).collect()))
    want = by_comparing(rows, size)
    assert got == want and len(want) > 50


def test_an_insertion_moves_no_distant_chunk():
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    digests = []
    for text in (" ".join(words), " ".join([*words[:1000], "inserted", *words[1000:]])):
        group = next(iter(word_groups(pa.array([text]), SEPARATORS, exact=True)))
        digests.append(run_hashes(group, *gear_chunks(group, 7)))
    assert len(digests[0]) > 100 and len(np.setxor1d(*digests)) <= 8


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
