"""Phrases whose words belong together, mined with weighted acyclic automata.

The counts of all phrases of up to LONGEST words form an automaton: a state is
the phrase read so far, an arc adds a word, and an arc's weight is how often
the text goes that way.  The start state's weight is the number of words.

1. Every group of texts is a shard.  Its word sequences are sorted, and the
   automaton is built from them in order: a sequence opens new states from the
   first word in which it differs from the one before, and the weight of a
   state is the length of the range of sequences that begin with its phrase.
2. The union of the shards adds up the weights of equal states.
3. The weights of a phrase's parts are looked up by following each part from
   the start state, and the phrase is scored by its weakest cut.

A first pass counts single words and pairs by hash and marks the frequent ones
in a bit table of fixed size.  A sequence ends where a pair is not marked: no
longer phrase can be frequent.  Wrong marks cost time, never a result, as the
second pass counts the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import Scratch
from adtally.llm.words import Words, mix, word_groups

LONGEST = 4
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + PIECE_ENDS
MARKS = 1 << 27           # bits of the table of frequent words and pairs, 16 MB
SALTS = 64                # parts in which a language's phrases are ranked first

_IS_END = np.zeros(256, bool)
_IS_END[list(PIECE_ENDS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _rest_of_piece(words: Words) -> np.ndarray:
    """How many words each word has to the end of its piece, itself included, LONGEST at most."""
    ends = np.cumsum(_IS_END[words.data])[words.starts] if len(words.starts) else words.starts
    row = np.repeat(np.arange(words.rows), np.diff(words.bounds))
    last = np.flatnonzero(np.append((np.diff(ends) > 0) | (np.diff(row) > 0), True)[:len(row)])
    place = np.arange(len(row))
    return np.minimum(last[np.searchsorted(last, place)] - place + 1, LONGEST) if len(row) else place


def _keys(words: Words, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word and for the pair that begins with it, by language."""
    one = mix(words.hashes + np.repeat(seeds, np.diff(words.bounds)))
    return one, mix(one[:-1] * np.uint64(3) + words.hashes[1:])


def _seeds(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    return batch.column("seed").to_numpy()[words.first:words.first + words.rows].view(np.uint64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_groups(batch.column("text"), SEPARATORS):
            one, two = _keys(words, _seeds(batch, words))
            keys, n = np.unique(np.concatenate([one, two[_rest_of_piece(words)[:-1] > 1]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def frequent_marks(keys: DataFrame) -> np.ndarray:
    """A bit table in which the bit of every key is set; its size doesn't depend on the number of keys."""
    bit = F.pmod(F.col("key"), F.lit(MARKS)) + 1
    chunks = (keys.groupBy(F.bitmap_bucket_number(bit).alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow())
    table = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for chunk, bits in zip(chunks.column("chunk").to_pylist(), chunks.column("bits").to_pylist(), strict=True):
        table[chunk - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(MARKS - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def build_automaton(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States of the automaton of some word sequences: an example row, the number of words and the weight of each.

    `sequences` has a column for the language and one for each word; 0 stands
    after the last word.
    """
    order = np.lexsort(sequences.T[::-1])
    rows = sequences[order]
    examples, sizes, weights = [], [], []
    opened = np.zeros(len(rows), bool)
    for size in range(rows.shape[1]):
        opened[0] = True
        opened[1:] |= rows[1:, size] != rows[:-1, size]
        begins = np.flatnonzero(opened)
        real = rows[begins, size] != 0 if size else np.ones(len(begins), bool)
        examples.append(order[begins[real]])
        sizes.append(np.full(real.sum(), size))
        weights.append(np.diff(np.append(begins, len(rows)))[real])
    return np.concatenate(examples), np.concatenate(sizes), np.concatenate(weights)


def _spelled(words: Words) -> pa.Array:
    """All words in lower case as one binary array."""
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) + np.repeat(words.starts - (ends - sizes), sizes)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(_LOWER[words.data[place]])])


def _count_phrases(table: np.ndarray):
    """The automaton of every group of texts: lang, phrase, size (words) and n (weight) of its states."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text"), SEPARATORS):
                total = len(words.hashes)
                if not total:
                    continue
                seeds = _seeds(batch, words)
                one, two = _keys(words, seeds)
                rest = _rest_of_piece(words)
                pair = np.append(marked(table, two), False)
                sequences = np.zeros((total, LONGEST + 1), np.uint64)
                sequences[:, 0] = np.repeat(seeds, np.diff(words.bounds))
                going = marked(table, one)
                for i in range(min(LONGEST, total)):
                    if i:
                        going = going[:total - i] & (rest[:total - i] > i) & pair[i - 1:total - 1]
                    sequences[:total - i, i + 1] = np.where(going, words.hashes[i:] | np.uint64(1), np.uint64(0))
                place, sizes, weights = build_automaton(sequences)
                spelled = _spelled(words)
                # The start state has no words.
                parts = [pc.if_else(pa.array(sizes > 0), spelled.take(pa.array(place)), pa.scalar(b""))]
                parts += [spelled.take(pa.array(np.minimum(place + i, total - 1), mask=sizes <= i)) for i in range(1, LONGEST)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" "), null_handling="skip")
                row = np.searchsorted(words.bounds, place, side="right") - 1 + words.first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(row)), phrases.cast(pa.string()), pa.array(sizes.astype(np.int32)),
                     pa.array(weights)], ["lang", "phrase", "size", "n"])
    return count


def mine_collocations(docs: DataFrame, least: int = 30, percent: int = 80, top: int | None = 2000) -> DataFrame:
    """Phrases of 2 to LONGEST words by how firmly their parts belong together, for each language.

    `docs` has text and lang; other columns are ignored, and a null lang counts
    as `und`.  Words are lower-cased in A-Z, and no phrase crosses a sign of
    punctuation or a line end.  A phrase that occurs `a` times (at least
    `least`), cut into parts that occur l and r times, scores
    floor(2000000 a / (l + r)); its lowest cut counts, of equal ones the first.
    Phrases inside a longer candidate that accounts for `percent` of their
    occurrences are left out.  Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score, the first `top` of each language (all,
    if None) by score, a, then phrase.  Null and empty texts hold no phrases.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text is not null").select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    frequent = scratch.write(texts.select("seed", "text").mapInArrow(_count_pairs, "key long, n long")
                             .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"), "frequent")
    phrases = scratch.write(
        texts.mapInArrow(_count_phrases(frequent_marks(frequent)), "lang string, phrase string, size int, n long")
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")

    # For every phrase inside a longer candidate, how often the most frequent such candidate occurs.
    inner = [F.when((F.col("size") > n) & (F.col("size") >= start + n), F.array_join(F.slice("words", start + 1, n), " "))
             for n in range(2, LONGEST) for start in range(LONGEST - n + 1)]
    longer = (candidates.where("size > 2").withColumn("words", F.split("phrase", " "))
              .select("lang", "a", F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < percent * F.col("a").cast("decimal(20,0)"))))

    cuts = (kept.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - size)")))
    weights = phrases.where("size between 1 and 3")
    left = weights.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = weights.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)").alias("score")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if top is not None:     # so that no task ranks all phrases of a language
        part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
        scored = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    total = phrases.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
