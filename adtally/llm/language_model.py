"""Language-model scores by context-tree weighting over the bytes of words.

A text is its words, lower-cased in A-Z, and one end.  A word is coded byte by
byte, ending with a space; the end is coded as a line feed in place of a word.
Every byte is eight binary decisions, and each decision's estimates after the
last 0, 1, ... DEPTH bytes are mixed with the weights of the context tree,
where every node halves its trust between its own Krichevsky-Trofimov estimate
and its longer contexts.

The first two bytes of a word, its opening, are coded after the end of the word
before, which tells much about language and style.  The other bytes are coded
after the word's own beginning alone, so that they cost the same wherever the
word stands.  The corpus is therefore first counted into a table of its distinct
words and openings, and each of these is coded once.

The tree grows with the corpus and is never in one place.  Contexts that end in
the same two bytes form a subtree and meet in one task; only the nodes above,
65,280 at most, are joined in the driver and sent back to the subtrees.  The
scores of the most frequent words and openings are sent to all tasks; the others
meet their documents in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.storage import Scratch
from adtally.llm.streams import sorted_groups
from adtally.llm.words import Words, mix, word_groups

DEPTH = 5
OPENING = 2               # bytes of a word that are coded after the word before
TAIL = 4                  # bytes of the word before that an opening is counted with
SPACE, LINE_FEED = 0x20, 0x0A
SUBTREE = 2               # bytes of context that the subtrees have in common
TOGETHER = 200_000        # (context, next byte) pairs whose subtrees are built at once
FREQUENT_WORDS = 1 << 18  # whose scores are sent to all tasks, about 6 MB
FREQUENT_OPENINGS = 1 << 19   # likewise, about 12 MB
END = -1                  # the end's key in the vocabulary; words have other hashes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _hashes(words: Words) -> np.ndarray:
    keys = words.hashes.view(np.int64)
    return np.where(keys == END, np.int64(0), keys)


def _openings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The opening of every word and end with the bytes before it, in one number, and the row it belongs to."""
    def byte(at: np.ndarray) -> np.ndarray:
        return _LOWER[words.data[np.clip(at, 0, len(words.data) - 1)]].astype(np.int64)

    sizes, counts = words.ends - words.starts, np.diff(words.bounds)
    tails = np.full(len(sizes) + 1, LINE_FEED, np.int64)      # of the word before each word, and of the last one
    tails[1:] = sum(np.where(sizes > back, byte(words.ends - 1 - back), 0) << (8 * back) for back in range(TAIL))
    last = np.where(counts > 0, tails[words.bounds[1:]], LINE_FEED)
    before = tails[:-1].copy()
    before[words.bounds[:-1][counts > 0]] = LINE_FEED         # a text begins like a line
    second = np.where(sizes > 1, byte(words.starts + 1), SPACE)
    rows = np.arange(words.rows)
    return (np.concatenate([(before << 16) | (byte(words.starts) << 8) | second, (last << 16) | (LINE_FEED << 8)]),
            np.concatenate([np.repeat(rows, counts), rows]))


def _opening_keys(openings: np.ndarray) -> np.ndarray:
    """Keys of openings among those of words."""
    return mix(openings.view(np.uint64) + np.uint64(0x5DEECE66D)).view(np.int64)


def _opening_bytes(openings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coded bytes of the openings, the opening each belongs to, and the DEPTH bytes before it; an end has one byte."""
    first, second = (openings >> 8) & 255, openings & 255
    context = ((openings >> 16) << 8) | SPACE
    two = np.flatnonzero(first != LINE_FEED)
    return (np.concatenate([first, second[two]]), np.concatenate([np.arange(len(openings)), two]),
            np.concatenate([context, (context[two] << 8) | first[two]]) & ((1 << (8 * DEPTH)) - 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and openings of each group of texts with their counts in training texts."""
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
        for words in word_groups(batch.column("text")):
            learn = training[words.first:words.first + words.rows]
            names, first, inverse = np.unique(_hashes(words), return_index=True, return_inverse=True)
            counts = np.bincount(inverse, weights=np.repeat(learn, np.diff(words.bounds)), minlength=len(names))
            sizes = (words.ends - words.starts)[first]
            ends = np.cumsum(sizes)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[first] - (ends - sizes), sizes)
            spelled = pa.Array.from_buffers(pa.binary(), len(names), [
                None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(_LOWER[words.data[place]])])
            openings, row = _openings(words)
            openings, inverse = np.unique(openings, return_inverse=True)
            opened = np.bincount(inverse, weights=learn[row], minlength=len(openings))
            kinds = np.repeat([False, True], [len(names) + 1, len(openings)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds), pa.array(np.concatenate([names, [END], _opening_keys(openings)])),
                 pa.concat_arrays([spelled, pa.array([b""] + [x.tobytes() for x in openings], pa.binary())]),
                 pa.array(np.concatenate([counts, [learn.sum()], opened]).astype(np.int64))],
                ["opening", "key", "word", "c"])


def _coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coded bytes of the words after their openings, the word each belongs to, and the DEPTH bytes before it (latest lowest)."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    starts = offsets[:-1] - offsets[0] + np.arange(len(sizes))
    coded = np.empty(len(data) + len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    last = starts + sizes
    inside = np.ones(len(coded), bool)
    inside[last] = False
    coded[inside], coded[last] = data, SPACE
    context, place = np.zeros(len(coded), np.int64), np.arange(len(coded)) - starts[owner]
    for back in range(1, DEPTH + 1):
        byte = np.zeros(len(coded), np.int64)
        byte[back:] = coded[:-back]
        byte = np.where(place >= back, byte, np.where(place == back - 1, SPACE, 0))   # a word follows a space
        context |= byte << (8 * (back - 1))
    later = place >= OPENING
    return coded[later], owner[later], context[later]


def _node_key(depth: int, context: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Depth, the last `depth` bytes and a final byte in one number."""
    return (np.int64(depth) << 48) | ((context & ((1 << (8 * depth)) - 1)) << 8) | low


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every byte coded for the words and openings of a batch with the DEPTH bytes before it, in one number, and its row."""
    is_opening = batch.column("opening").to_numpy(zero_copy_only=False)
    words, openings = np.flatnonzero(~is_opening), np.flatnonzero(is_opening)
    coded, owner, context = _coded(batch.column("word").take(pa.array(words)))
    spelled = batch.column("word").take(pa.array(openings)).to_pylist()
    first, place, before = _opening_bytes(np.frombuffer(b"".join(spelled), np.int64))
    return (np.concatenate([(context << 8) | coded, (before << 8) | first]), np.concatenate([words[owner], openings[place]]))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, row = _pairs(batch)
        names, inverse = np.unique(pairs, return_inverse=True)
        counts = np.bincount(inverse, weights=batch.column("c").to_numpy()[row], minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts.astype(np.int64))], ["pair", "n"])


def _spell_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, row = _pairs(batch)
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(pairs)], ["key", "pair"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving small arguments up by 8."""
    shift = np.zeros_like(x)
    small = x < 8
    for i in range(8):
        shift[small] += np.log(x[small] + i)
    x = np.where(small, x + 8, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """Nodes of one depth with what they have seen, their evidence and their trust in their own estimate.

    `place` is the node of each row they were summed from; `longer` is the log
    evidence of their longer contexts, None at the greatest depth.
    """

    def __init__(self, names: np.ndarray, place: np.ndarray, seen: np.ndarray, ones: np.ndarray, longer: np.ndarray | None):
        self.names, self.place, self.seen, self.ones, self.longer = names, place, seen, ones, longer
        own = _block_probability(seen - ones, ones)
        self.evidence = own if longer is None else np.logaddexp(own, longer) - np.log(2)
        self.share = np.ones(len(names)) if longer is None else 1 / (1 + np.exp(np.clip(longer - own, -50, 50)))

    def shorter(self, depth: int) -> Level:
        """The nodes one byte of context above."""
        names, place = np.unique(_node_key(depth, self.names >> 8, self.names & 255), return_inverse=True)
        return Level(names, place, *(np.bincount(place, weights=x, minlength=len(names)) for x in (self.seen, self.ones, self.evidence)))

    def mixed(self, scale: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A probability p of a 1 from longer contexts counts as scale * p + shift once this depth and all shorter ones are mixed in."""
        return scale * (1 - self.share), shift + scale * self.share * (self.ones + 0.5) / (self.seen + 1)


def subtree(pairs: np.ndarray, counts: np.ndarray, bit: int) -> list[Level]:
    """Levels from the longest contexts up to SUBTREE bytes, for one bit of the next byte."""
    byte = pairs & 255
    names, place = np.unique(_node_key(DEPTH, pairs >> 8, (1 << bit) | (byte >> (8 - bit))), return_inverse=True)
    levels = [Level(names, place, *(np.bincount(place, weights=x, minlength=len(names)) for x in (counts, counts * ((byte >> (7 - bit)) & 1))), None)]
    for depth in range(DEPTH - 1, SUBTREE - 1, -1):
        levels.append(levels[-1].shorter(depth))
    return levels


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole subtrees, about TOGETHER pairs at once."""
    held, size = [], 0
    for group in sorted_groups(batches, ["tree"]):
        held.append(group)
        size += group.num_rows
        if size >= TOGETHER:
            table = pa.concat_tables(held)
            yield table.column("pair").to_numpy(), table.column("n").to_numpy()
            held, size = [], 0
    if held:
        table = pa.concat_tables(held)
        yield table.column("pair").to_numpy(), table.column("n").to_numpy()


def _subtree_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the subtrees contribute to the nodes right above them."""
    for pairs, counts in _held(batches):
        for bit in range(8):
            top = subtree(pairs, counts, bit)[-1].shorter(SUBTREE - 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (top.names, top.seen, top.ones, top.longer)],
                                             ["node", "seen", "ones", "longer"])


class Above(NamedTuple):
    """Nodes right above the subtrees by name, with `scale` and `shift` as in Level.mixed."""

    names: np.ndarray
    scale: np.ndarray
    shift: np.ndarray


def join_tops(names: np.ndarray, seen: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Above:
    """The shortest contexts, from the summed contributions of all subtrees (names sorted)."""
    levels = [Level(names, np.arange(len(names)), seen, ones, longer)]
    for depth in range(SUBTREE - 2, -1, -1):
        levels.append(levels[-1].shorter(depth))
    scale, shift = np.ones(len(levels[-1].names)), np.zeros(len(levels[-1].names))
    for level in reversed(levels):
        scale, shift = (x[level.place] for x in level.mixed(scale, shift))
    return Above(names, scale, shift)


def pair_scores(pairs: np.ndarray, counts: np.ndarray, above: Above) -> np.ndarray:
    """log10 probability of each byte after its context, mixed over all depths."""
    total, byte = np.zeros(len(pairs)), pairs & 255
    for bit in range(8):
        levels = subtree(pairs, counts, bit)
        top = levels[-1].names
        at = np.searchsorted(above.names, _node_key(SUBTREE - 1, top >> 8, top & 255))
        scale, shift = above.scale[at], above.shift[at]
        for level in reversed(levels):
            scale, shift = (x[level.place] for x in level.mixed(scale, shift))
        total += np.log10(np.where((byte >> (7 - bit)) & 1, shift, 1 - shift))
    return total


def _score_pairs(above: Above):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, counts in _held(batches):
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(pair_scores(pairs, counts, above))], ["pair", "score"])
    return score


class Known(NamedTuple):
    """The most frequent words or openings by sorted key, with their counts in training texts and their scores."""

    keys: np.ndarray
    counts: np.ndarray
    scores: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands, -1 if it isn't known."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        return np.where(self.keys[at] == distinct, at, -1)[inverse]


def _most_frequent(scored: DataFrame, size: int) -> Known:
    top = scored.orderBy(F.desc("c"), "key").limit(size).select("key", "c", "score").toArrow().sort_by("key")
    if not top.num_rows:
        return Known(np.array([END]), np.zeros(1), np.zeros(1))
    return Known(*(top.column(k).to_numpy() for k in ("key", "c", "score")))


def _score_texts(frequent: Known, openings: Known, floor: float):
    """Sums over the frequent words and openings of each text, and the keys of the others."""
    base = np.log10(frequent.counts + 1.0) - floor

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text")):
                sizes, keys = np.diff(words.bounds), _hashes(words)
                row = np.repeat(np.arange(words.rows), sizes)
                opened, opened_row = _openings(words)
                opened = _opening_keys(opened)
                place, opened_place = frequent.places(keys), openings.places(opened)
                known, opened_known = place >= 0, opened_place >= 0

                def total(values: np.ndarray, at: np.ndarray, rows: int = words.rows) -> np.ndarray:
                    return np.bincount(at, weights=values, minlength=rows)

                score = (total(frequent.scores[place[known]], row[known])
                         + total(openings.scores[opened_place[opened_known]], opened_row[opened_known]))
                rest = np.concatenate([keys[~known], opened[~opened_known]])
                rest_row = np.concatenate([row[~known], opened_row[~opened_known]])
                order = np.argsort(rest_row, kind="stable")
                bounds = np.append(0, np.cumsum(np.bincount(rest_row, minlength=words.rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, words.rows), pa.array(sizes + 1),
                     pa.array((total(words.ends - words.starts, row) + sizes + 1).astype(np.int64)),
                     pa.array(total(frequent.counts[place[known]] > 0, row[known]).astype(np.int64)),
                     pa.array(total(base[place[known]], row[known])), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(rest[order]))],
                    ["doc_id", "n_tokens", "n_bytes", "n_known", "base_score", "score", "rest"])
    return score


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of whole texts (columns doc_id, text) under a model of the rows where `training` holds.

    Returns per row doc_id, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by single tokens
    with one added to every count), score (log10 probability by the context
    tree) and bits_per_byte (the tree's code length for each coded byte).  A
    null text counts as empty.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(training, F.lit(False)).alias("training"))
    counted = scratch.write(
        texts.select("text", "training").mapInArrow(_count_words, "opening boolean, key long, word binary, c long")
        .groupBy("opening", "key", "word").agg(F.sum("c").alias("c")), "vocabulary")
    train_tokens, distinct = counted.where("not opening").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()

    # The subtrees, with all bytes that are ever to be scored; those not seen in training weigh nothing.
    pairs = (counted.select("opening", "word", "c").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .withColumn("tree", F.shiftright("pair", 8).bitwiseAND((1 << (8 * SUBTREE)) - 1)))
    pairs = scratch.write(pairs, "pairs")
    grouped = pairs.repartition("tree").sortWithinPartitions("tree")
    tops = (grouped.mapInArrow(_subtree_tops, "node long, seen double, ones double, longer double")
            .groupBy("node").agg(F.sum("seen").alias("seen"), F.sum("ones").alias("ones"), F.sum("longer").alias("longer")).toArrow().sort_by("node"))
    above = join_tops(*(tops.column(k).to_numpy() for k in ("node", "seen", "ones", "longer")))
    of_pairs = grouped.mapInArrow(_score_pairs(above), "pair long, score double")
    spelled = (counted.select("opening", "key", "word").mapInArrow(_spell_pairs, "key long, pair long").join(of_pairs, "pair")
               .select("key", F.lit(False).alias("opening"), F.lit(0).cast("long").alias("c"), "score"))
    scored = scratch.write(
        spelled.union(counted.select("key", "opening", "c", F.lit(0.0))).groupBy("key")
        .agg(F.max("opening").alias("opening"), F.max("c").alias("c"), F.sum("score").alias("score")), "scored")

    floor = float(np.log10(train_tokens + distinct + 1))
    end = scored.where(F.col("key") == END).first() or {"c": 0}
    rows = scratch.write(
        texts.select("doc_id", "text").mapInArrow(
            _score_texts(_most_frequent(scored.where("not opening"), FREQUENT_WORDS),
                         _most_frequent(scored.where("opening"), FREQUENT_OPENINGS), floor),
            "doc_id long, n_tokens long, n_bytes long, n_known long, base_score double, score double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "texts")
    word = ~F.col("opening")
    rest = (rows.select("row", F.explode("rest").alias("key")).join(scored.withColumnRenamed("score", "own"), "key").groupBy("row")
            .agg(F.count_if(word & (F.col("c") > 0)).alias("more_known"),
                 F.sum(F.when(word, F.log10(F.col("c") + 1.0) - floor)).alias("more_base"), F.sum("own").alias("more_score")))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return rows.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(end["c"] > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0)) + float(np.log10(end["c"] + 1) - floor)).alias("base_score"),
        score.alias("score"), (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))
