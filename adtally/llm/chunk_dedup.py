"""Passages that repeat earlier text, by content-defined chunks.

A gear rolling hash runs over the words of every text, and a chunk ends where
the hash is the smallest in its neighbourhood.  Where that is depends on a few
words around it alone, so an insertion moves no other cut, and shared text has
the same chunks wherever it stands.  Chunks are deduplicated by digest: text
whose chunks occur only once repeats nothing and goes no further.  In what is
left, every run of `min_words` words is compared by hash with all others, which
makes the result exact to the word.

Repeated chunks reach the tasks as a bit table of fixed size.  A wrong bit costs
time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.collocations import frequent_marks, marked
from adtally.llm.words import Words, run_hashes, word_groups

SEPARATORS = b" \t\n\r"
GEAR_WORDS = 4            # words that the gear hash remembers, 16 bits each


def gear_chunks(words: Words, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every chunk that lies between two cuts of one text.

    A cut stands before a word whose gear hash is the smallest of the `reach`
    words before and after it, the first of equal ones.
    """
    row = np.repeat(np.arange(words.rows), np.diff(words.bounds))
    gear = words.hashes.copy()
    for back in range(1, GEAR_WORDS):
        same = row[back:] == row[:-back]
        gear[back:] += np.where(same, words.hashes[:-back], np.uint64(0)) << np.uint64(16 * back)
    least = np.ones(len(row), bool)
    for step in range(1, reach + 1):
        same = row[step:] == row[:-step]
        least[step:] &= ~same | (gear[step:] < gear[:-step])
        least[:-step] &= ~same | (gear[:-step] <= gear[step:])
    cuts = np.flatnonzero(least)
    inside = row[cuts[1:]] == row[cuts[:-1]]
    return cuts[:-1][inside], cuts[1:][inside]


def _digests(reach: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text"), SEPARATORS, exact=True):
                keys, n = np.unique(run_hashes(words, *gear_chunks(words, reach)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])
    return digest


def _runs(table: np.ndarray, reach: int, size: int):
    """Every run of `size` words that no chunk shows to be the only one of its kind."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text"), SEPARATORS, exact=True):
                row = np.repeat(np.arange(words.rows), np.diff(words.bounds))
                first, end = gear_chunks(words, reach)
                single = ~marked(table, run_hashes(words, first, end))
                # A run repeats its chunks if both of their cuts depend on words of the run alone.
                low = end[single] + reach + 1 - size              # first and last run that holds such a chunk
                high = first[single] - reach - GEAR_WORDS + 1
                some = (low <= high) & (high >= 0)
                change = np.zeros(len(row) + 1, np.int64)
                np.add.at(change, np.maximum(low[some], 0), 1)
                np.add.at(change, high[some] + 1, -1)
                starts = np.arange(max(len(row) - size + 1, 0))
                starts = starts[(np.cumsum(change)[starts] == 0) & (row[starts] == row[starts + size - 1])]
                at = pa.array(words.first + row[starts])
                place = batch.column("text_key").take(at).to_numpy() + starts - words.bounds[row[starts]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run_hashes(words, starts, starts + size).view(np.int64)), batch.column("doc_id").take(at), pa.array(place)],
                    ["run", "doc_id", "place"])
    return runs


def _repeats(size: int):
    """Repeated occurrences with the kept one of their run; rows come sorted by run, doc_id and place."""
    columns = ["run", "doc_id", "place"]

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None           # the first occurrence of the run that the last batch ended with
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in columns])
            if kept is not None:
                rows = np.concatenate([kept, rows], axis=1)
            if rows.shape[1]:
                first = np.arange(rows.shape[1])
                first[1:][rows[0, 1:] == rows[0, :-1]] = 0
                first = rows[:, np.maximum.accumulate(first)]
                kept = first[:, -1:]
                again = (rows[1] != first[1]) | (rows[2] - first[2] >= size)
                yield pa.RecordBatch.from_arrays([pa.array(x[again]) for x in (rows[1], rows[2], first[1], first[2])],
                                                 ["doc_id", "place", "kept_doc_id", "kept_place"])
    return repeats


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of `docs` (columns doc_id, text; others are ignored) that repeat earlier text.

    Words are separated by spaces, tabs and line ends and compare exactly.  Of
    every run of `min_words` words, the occurrence in the smallest doc_id is
    kept, and there the first; the others are repeated, unless they overlap the
    kept one.  A passage is a longest stretch of words in repeated occurrences.
    Returns doc_id, start_word (from 0), words, and kept_doc_id and
    kept_start_word, where the kept occurrence of its first words begins.
    Cutting all passages leaves every text in the corpus once.

    Null and shorter texts have no passages, nor have rows without an id.  A row
    given twice is one document; texts that share an id are kept apart.
    """
    if min_words < GEAR_WORDS:
        raise ValueError(f"min_words must be at least {GEAR_WORDS}")
    reach = max(1, (min_words - GEAR_WORDS) // 6)
    # The upper half of a word's place tells texts of the same id apart.
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.shiftleft(F.xxhash64("text").bitwiseAND((1 << 31) - 1), 32).alias("text_key"), "text")
    repeated = (texts.select("text").mapInArrow(_digests(reach), "key long, n long")
                .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"))
    runs = texts.mapInArrow(_runs(frequent_marks(repeated), reach, min_words), "run long, doc_id long, place long")
    # The occurrences of a run pass through one task in order, which holds only the first of them.
    found = (runs.repartition("run").sortWithinPartitions("run", "doc_id", "place")
             .mapInArrow(_repeats(min_words), "doc_id long, place long, kept_doc_id long, kept_place long"))
    order = Window.partitionBy("doc_id").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(order) > min_words, F.lit(True))
    word = (1 << 32) - 1
    return (found.withColumn("passage", F.sum(apart.cast("int")).over(order)).groupBy("doc_id", "passage")
            .agg(F.min(F.struct("place", "kept_doc_id", "kept_place")).alias("first"), F.max("place").alias("last"))
            .select("doc_id", F.col("first.place").bitwiseAND(word).alias("start_word"),
                    (F.col("last") - F.col("first.place") + min_words).alias("words"),
                    F.col("first.kept_doc_id").alias("kept_doc_id"), F.col("first.kept_place").bitwiseAND(word).alias("kept_start_word")))
