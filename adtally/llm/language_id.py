"""Languages of texts and of the parts of mixed texts.

A word is a run of letters of one script.  Its script leaves only the languages
that are written in it, and its character sequences, counted in texts of known
language, give it a score for each of these.  The labels of a text's words are
the path with the highest total score, where every change of language costs a
penalty (Viterbi), so a single odd word does not change the language but a
foreign sentence does.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.words import mix

# First and last code point of each script's blocks; letters elsewhere are script 0.
SCRIPTS = (
    ((0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),                       # Latin
    ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),                                         # Greek
    ((0x0400, 0x052F),),                                                          # Cyrillic
    ((0x0530, 0x058F),),                                                          # Armenian
    ((0x0590, 0x05FF),),                                                          # Hebrew
    ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)),     # Arabic
    ((0x0900, 0x097F),),                                                          # Devanagari
    ((0x0980, 0x09FF),),                                                          # Bengali
    ((0x0A00, 0x0A7F),),                                                          # Gurmukhi
    ((0x0A80, 0x0AFF),),                                                          # Gujarati
    ((0x0B80, 0x0BFF),),                                                          # Tamil
    ((0x0C00, 0x0C7F),),                                                          # Telugu
    ((0x0C80, 0x0CFF),),                                                          # Kannada
    ((0x0D00, 0x0D7F),),                                                          # Malayalam
    ((0x0E00, 0x0E7F),),                                                          # Thai
    ((0x10A0, 0x10FF),),                                                          # Georgian
    ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),                       # Hangul
    ((0x1200, 0x139F),),                                                          # Ethiopic
    ((0x1780, 0x17FF),),                                                          # Khmer
    ((0x3040, 0x30FF),),                                                          # Kana
    ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FFFF)),   # Han
)

UNKNOWN = "und"           # the label of a text without letters
BUCKETS = 1 << 17         # character sequences are counted by hash; 1 MB per language
ORDERS = 4                # sequences of one to four letters
WRITTEN = 0.05            # share of a language's letters from which a script counts as its own
EXCLUDED = -100.0         # score of a word in a language that isn't written in its script
PENALTY = 12.0            # cost of a change of language, in nats
GROUP = 500_000           # characters handled at once
LETTER, MARK = 1, 2


class Model(NamedTuple):
    names: list[str]          # languages, sorted
    scores: np.ndarray        # (languages, BUCKETS) log probability of each sequence
    written: np.ndarray       # (languages, scripts) whether a language is written in a script


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: letter, mark or neither; its script; its lower-case form."""
    kinds = np.array([{"L": LETTER, "M": MARK}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)
    scripts = np.zeros(0x110000, np.uint8)
    for i, blocks in enumerate(SCRIPTS, 1):
        for first, last in blocks:
            scripts[first:last + 1] = i
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in np.flatnonzero(kinds == LETTER).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return kinds, scripts, lower


class Spelled(NamedTuple):
    """Words of a group of texts: `letters` counts letters, `first` and `last` bound the characters."""

    first: np.ndarray
    last: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    sequences: np.ndarray     # (ORDERS, characters inside words) buckets
    starts: np.ndarray        # where each word's characters start in `sequences`


def spell(codes: np.ndarray) -> Spelled:
    """The words of an array of code points and the buckets of their character sequences."""
    kinds, scripts, lower = _characters()
    inside = np.flatnonzero(kinds[codes])
    code, kind = codes[inside], kinds[codes[inside]]
    script = scripts[code]
    # A mark belongs to the letter before it, whatever its block.
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | ((script[1:] != script[:-1]) & (kind[1:] == LETTER) & (kind[:-1] == LETTER))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(inside))[:len(starts)]
    letters = np.add.reduceat((kind == LETTER).astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
    symbol = lower[code].astype(np.uint64)
    symbol[ends - 1] |= np.uint64(1 << 21)          # the last character of a word counts as another one
    place = np.arange(len(inside)) - np.repeat(starts, ends - starts)
    sequences, joined = np.empty((ORDERS, len(inside)), np.int32), np.zeros(len(inside), np.uint64)
    for order in range(ORDERS):
        before = np.zeros(len(inside), np.uint64)   # 0 stands before the start of a word
        before[order:] = symbol[:len(inside) - order]
        joined = mix(joined + np.where(place >= order, before, np.uint64(0)) + np.uint64(order + 1))
        sequences[order] = joined & np.uint64(BUCKETS - 1)
    return Spelled(inside[starts] if len(starts) else starts, inside[ends - 1] + 1 if len(starts) else starts,
                   script[starts], letters, sequences, starts)


def text_codes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about GROUP characters: first row, code points with a line feed after each text, text bounds."""
    held, size, first = [], 0, 0
    for i, value in enumerate(column):
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= GROUP or i + 1 == len(column):
            codes = np.frombuffer("\n".join([*held, ""]).encode("utf-32-le"), "<u4")
            yield first, codes, np.append(0, np.cumsum([len(t) + 1 for t in held]))
            held, size, first = [], 0, i + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences and letters by script of each language; one dense table per language and task."""
    tables: dict[str, np.ndarray] = {}
    for batch in batches:
        for name in batch.column("lang").unique().to_pylist():
            table = tables.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
            for _, codes, _ in text_codes(batch.filter(pc.equal(batch.column("lang"), name)).column("text")):
                words = spell(codes)
                for order in words.sequences:
                    np.add.at(table, order, 1)
                np.add.at(table, BUCKETS + words.script.astype(np.int64), words.letters)
    for name, table in tables.items():
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(table[at])],
                                         ["lang", "bucket", "n"])


def fit_languages(docs: DataFrame) -> Model:
    """Learn from all rows of `docs` (columns text, lang) whose lang is not null and whose text has letters.

    Texts are counted where they lie.  What reaches the driver is one count per
    language and bucket, at most BUCKETS for each language.
    """
    counted = (docs.where("lang is not null and text is not null").select("text", "lang")
               .mapInArrow(_count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs, buckets, n = (counted.column(k).to_numpy() for k in ("lang", "bucket", "n"))
    names = sorted(set(langs))
    table = np.zeros((len(names), BUCKETS + len(SCRIPTS) + 1))
    table[np.searchsorted(names, langs) if len(names) else [], buckets] = n
    sequences, letters = table[:, :BUCKETS], table[:, BUCKETS:]
    total = sequences.sum(axis=1, keepdims=True)
    scores = np.log((sequences + 0.1) / (total + 0.1 * BUCKETS)).astype(np.float32)
    return Model(names, scores, letters >= WRITTEN * np.maximum(letters.sum(axis=1, keepdims=True), 1))


def word_scores(model: Model, words: Spelled) -> np.ndarray:
    """(words, languages): mean over the orders of the summed log probabilities of a word's sequences."""
    scores = np.zeros((len(words.starts), len(model.names)))
    if not len(words.starts):
        return scores
    for i, table in enumerate(model.scores):
        total = sum(table[order] for order in words.sequences)
        scores[:, i] = np.add.reduceat(total, words.starts, dtype=np.float64) / ORDERS
    candidates = model.written[:, words.script].T
    known = candidates.any(axis=1, keepdims=True)
    return np.where(candidates | ~known, scores, scores + EXCLUDED)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """One label per word: per text (words bounds[i]:bounds[i+1]) the path with the highest score less all penalties."""
    sizes, count = np.diff(bounds), scores.shape[1]
    row = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.concatenate([np.zeros((1, count)), np.cumsum(scores, axis=0)])
    labels = (sums[bounds[1:]] - sums[bounds[:-1]]).argmax(axis=1)[row]
    if count < 2 or not len(scores):
        return labels
    # A text keeps its best single language unless some run of words gains more than half a penalty
    # by another one: m runs gain at most m / 2 penalties and cost at least m - 1.
    gains = np.cumsum(scores - scores[np.arange(len(scores)), labels][:, None], axis=0)
    before = np.concatenate([np.zeros((1, count)), gains[:-1]])
    apart = row[:, None] * (np.ptp(gains) + np.ptp(before) + 1)        # keeps texts from sharing their minima
    run = gains - (np.minimum.accumulate(before - apart, axis=0) + apart)
    mixed = np.unique(row[(run > penalty / 2).any(axis=1)])
    if not len(mixed):
        return labels

    mixed = mixed[np.argsort(-sizes[mixed], kind="stable")]            # longest first: those still going on lead
    start, size = bounds[:-1][mixed], sizes[mixed]
    going = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), side="right")
    value, moves, each = scores[start], [], np.arange(len(size))
    for t in range(1, size[0]):
        m = going[t]
        top = value[:m].argmax(axis=1)
        changed = value[each[:m], top][:, None] - penalty
        moves.append(np.where(value[:m] < changed, top[:, None], np.arange(count)).astype(np.int16))
        value[:m] = np.maximum(value[:m], changed) + scores[start[:m] + t]
    at = value.argmax(axis=1)
    for t in range(size[0] - 1, -1, -1):
        m = going[t]
        labels[start[:m] + t] = at[:m]
        if t:
            at[:m] = moves[t - 1][each[:m], at[:m]]
    return labels


def _labelled(model: Model):
    count = len(model.names)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.names, UNKNOWN], pa.string())
        for batch in batches:
            for first, codes, bounds in text_codes(batch.column("text")):
                rows, words = len(bounds) - 1, spell(codes)
                word_bounds = np.searchsorted(words.first, bounds)
                row = np.repeat(np.arange(rows), np.diff(word_bounds))
                best, score = np.full(rows, count), np.zeros(rows)
                cuts, labels = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if count and len(row):
                    scores = word_scores(model, words)
                    labels = best_path(scores, word_bounds)
                    letters = np.bincount(row * count + labels, weights=words.letters, minlength=rows * count).reshape(rows, count)
                    own = labels == letters.argmax(axis=1)[row]
                    # How sure the text's own words are of its language, times their share of all letters.
                    sums = np.stack([np.bincount(row[own], weights=s[own], minlength=rows) for s in scores.T], axis=1)
                    sure = 1 / np.exp(np.minimum(sums - sums.max(axis=1, keepdims=True), 0)).sum(axis=1)
                    some = letters.sum(axis=1) > 0
                    best[some] = letters.argmax(axis=1)[some]
                    score[some] = (sure * letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1))[some]
                    new = np.ones(len(row), bool)
                    new[1:] = (np.diff(row) > 0) | (np.diff(labels) != 0)
                    cuts = np.flatnonzero(new)
                last = words.last[np.append(cuts[1:], len(row)) - 1] if len(cuts) else cuts
                offset = bounds[row[cuts]] if len(cuts) else cuts
                spans = pa.StructArray.from_arrays(
                    [pa.array((words.first[cuts] - offset).astype(np.int32)), pa.array((last - offset).astype(np.int32)),
                     names.take(pa.array(labels[cuts]))], ["start", "end", "lang"])
                span_bounds = np.searchsorted(row[cuts], np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), names.take(pa.array(best)), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(span_bounds), spans)], ["doc_id", "lang", "score", "spans"])
    return label


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text (columns doc_id, text; others are ignored).

    Returns per row doc_id, lang (the learnt language of most letters), score
    (0 to 1) and spans, the parts of the text in one language: start and end
    (exclusive) in code points, and lang.  A text that is null or has no
    letter gets `und`, score 0 and no spans, as does every text if nothing was
    learnt.  Repeated rows and null ids are returned as they are.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _labelled(model), "doc_id long, lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
