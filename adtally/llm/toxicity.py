"""Toxicity scores from a small convolutional text classifier, trained on Spark with numpy in the tasks.

Words, lower-cased and without punctuation, are hashed into rows of an
embedding table.  Filters of several widths slide over the embedded text, each
keeps its largest value, and a linear layer turns these into a score.
Training starts from how much more often a bucket occurs in toxic texts.  Every
labelled text takes part: the texts are dealt to tasks, each goes on from the
same model in every epoch, and what they changed is averaged.  The score is calibrated by language, told from the text's own function words, so
that 0.5 is the decision threshold in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.words import NOT_ALPHANUMERIC, word_groups

BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8                # per width
SHARD_TEXTS = 1_000        # labelled texts that one task trains on,
SHARDS = 64                # or more, beyond this many tasks
EPOCHS = 6
BATCH = 64
SLICE = 50_000             # words scored at once
FIXED = 2.0**32            # changes are summed as whole numbers of 1/FIXED, so their order doesn't matter
STEPS = 1_000              # logits are told apart to 1/STEPS when thresholds are set

# Frequent function words of the languages told apart; a text without any is "other".
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with",
    "de": "der die und das ist nicht den von mit ein",
    "fr": "le les des et est dans une pour qui du",
    "es": "el los y las una por con del para es",
}


class Model(NamedTuple):
    embedding: np.ndarray          # (BUCKETS, DIMENSIONS)
    filters: tuple[np.ndarray, ...]  # per width (width * DIMENSIONS, FILTERS)
    output: np.ndarray             # one weight per filter and the bias
    thresholds: np.ndarray         # logit at which a text of each language counts as toxic


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int32)


def _language_table() -> dict[int, int]:
    table: dict[int, int] = {}
    for i, words in enumerate(FUNCTION_WORDS.values()):
        for group in word_groups(pa.array([words])):
            table |= dict.fromkeys(group.hashes.tolist(), i)
    return table


def languages(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The language with most function words per text: an index of FUNCTION_WORDS, or their number for none."""
    table = _language_table()
    names = np.array(sorted(table), np.uint64)
    kinds = np.array([table[int(h)] for h in names])
    at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
    found = np.flatnonzero(names[at] == hashes)
    row = np.searchsorted(bounds, found, side="right") - 1
    counts = np.zeros((len(bounds) - 1, len(FUNCTION_WORDS)), np.int64)
    np.add.at(counts, (row, kinds[at[found]]), 1)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(FUNCTION_WORDS))


def _windows(embedded: np.ndarray, width: int) -> np.ndarray:
    """Every run of `width` embedded words as one row; runs past the end are filled with zeros."""
    padded = np.concatenate([embedded, np.zeros((width - 1, embedded.shape[1]), np.float32)])
    return np.concatenate([padded[i:i + len(embedded)] for i in range(width)], axis=1)


def pooled(model: Model, buckets: np.ndarray) -> np.ndarray:
    """The largest value of every filter over one text, at least 0."""
    best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    for start in range(0, len(buckets), SLICE):
        part = model.embedding[buckets[start:start + SLICE + max(WIDTHS) - 1]]
        values = [(_windows(part, w) @ f)[:SLICE].max(axis=0) for w, f in zip(WIDTHS, model.filters, strict=True)]
        np.maximum(best, np.concatenate(values), out=best)
    return best


def _peaks(model: Model, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per width and filter, the largest value over one text and the word where it is."""
    best = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
    at = np.zeros((len(WIDTHS), FILTERS), np.int64)
    for start in range(0, len(buckets), SLICE):
        part = model.embedding[buckets[start:start + SLICE + max(WIDTHS) - 1]]
        for n, (width, f) in enumerate(zip(WIDTHS, model.filters, strict=True)):
            values = (_windows(part, width) @ f)[:SLICE]
            top = values.argmax(axis=0)
            value = values[top, np.arange(FILTERS)]
            at[n] = np.where(value > best[n], start + top, at[n])
            best[n] = np.maximum(best[n], value)
    return np.maximum(best, 0), at


def untrained(counts: np.ndarray) -> Model:
    """The model to start from; `counts` has clean and toxic texts per bucket, and all of them in a last column."""
    random = np.random.default_rng(1)
    texts = counts[:, BUCKETS].sum()
    base = np.clip(counts[1, BUCKETS] / texts if texts else 0.1, 0.01, 0.99)
    clean, toxic = counts[:, :BUCKETS]
    embedding = (0.05 * random.standard_normal((BUCKETS, DIMENSIONS))).astype(np.float32)
    odds = np.log((toxic + 2 * base) / (clean + 2 * (1 - base))) - np.log(base / (1 - base))
    embedding[:, 0] = np.where(clean + toxic > 1, odds, 0)
    filters = []
    for width in WIDTHS:
        f = (0.1 * random.standard_normal((width * DIMENSIONS, FILTERS))).astype(np.float32)
        f[::DIMENSIONS] += 1 / width
        filters.append(f)
    output = np.append(np.full(len(WIDTHS) * FILTERS, 1 / (len(WIDTHS) * FILTERS)), np.log(base / (1 - base)) - 1).astype(np.float32)
    return Model(embedding, tuple(filters), output, np.zeros(len(FUNCTION_WORDS) + 1))


def _rows_of(model: Model) -> np.ndarray:
    """All trained values in rows of DIMENSIONS: the embedding, then filters and output."""
    dense = np.concatenate([w.ravel() for w in (*model.filters, model.output)])
    dense = np.append(dense, np.zeros(-len(dense) % DIMENSIONS, np.float32))
    return np.concatenate([model.embedding, dense.reshape(-1, DIMENSIONS)])


def _from_rows(rows: np.ndarray, like: Model) -> Model:
    dense, parts = rows[BUCKETS:].ravel(), []
    for w in (*like.filters, like.output):
        parts.append(dense[:w.size].reshape(w.shape).copy())
        dense = dense[w.size:]
    return Model(rows[:BUCKETS].copy(), tuple(parts[:-1]), parts[-1], like.thresholds)


class _Descent:
    """Adam on filters and output, plain steps on the embedding, one batch of texts at a time."""

    def __init__(self, model: Model):
        self.model, self.step = model, 0
        self.weights = [*model.filters, model.output]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]

    def learn(self, texts: list[tuple[int, np.ndarray]]) -> None:
        model = self.model
        gradients = [np.zeros_like(w) for w in self.weights]
        changes = []
        for toxic, words in texts:
            features, peaks = _peaks(model, words)
            flat = np.append(features.ravel(), np.float32(1))
            error = 1 / (1 + np.exp(-float(flat @ model.output))) - toxic
            gradients[-1] += error * flat
            for n, (width, f) in enumerate(zip(WIDTHS, model.filters, strict=True)):
                back = error * model.output[n * FILTERS:(n + 1) * FILTERS] * (features[n] > 0)
                for k in range(width):   # only the words under each filter's peak learn
                    at = peaks[n] + k
                    inside = at < len(words)
                    rows, part = words[at[inside]], slice(k * DIMENSIONS, (k + 1) * DIMENSIONS)
                    gradients[n][part][:, inside] += model.embedding[rows].T * back[inside]
                    changes.append((rows, (f[part][:, inside] * back[inside]).T))
        self.step += 1
        for w, g, (m, v) in zip(self.weights, gradients, self.moments, strict=True):
            g /= len(texts)
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.003 * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)
        for rows, change in changes:
            np.subtract.at(model.embedding, rows, np.float32(0.3 / len(texts)) * change)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """toxic, language and the buckets of the words of each text."""
    for batch in batches:
        for toxic, language, words in zip(*(batch.column(c) for c in ("toxic", "language", "words")), strict=True):
            yield toxic.as_py(), language.as_py(), np.frombuffer(words.as_buffer(), np.uint16)


def text_counts(fit: DataFrame) -> np.ndarray:
    """Clean and toxic texts that hold each bucket, and all texts in a last column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for toxic, _, words in _texts(batches):
            counts[toxic, np.unique(words)] += 1
            counts[toxic, BUCKETS] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, counts[:, held])], ["bucket", "clean", "toxic"])

    sums = (fit.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, BUCKETS + 1))
    counts[:, sums.column("bucket").to_numpy()] = sums.column("clean").to_numpy(), sums.column("toxic").to_numpy()
    return counts


def _epoch(fit: DataFrame, model: Model) -> Model:
    """The model after every task has gone through its texts once, what they changed being averaged."""
    values = [f"v{i}" for i in range(DIMENSIONS)]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = _rows_of(model)
        descent, waiting = _Descent(_from_rows(start, model)), []
        for toxic, _, words in _texts(batches):
            if len(words):
                waiting.append((toxic, words))
            if len(waiting) == BATCH:
                descent.learn(waiting)
                waiting = []
        if waiting:
            descent.learn(waiting)
        change = _rows_of(descent.model).astype(np.float64) - start
        rows = np.flatnonzero(change.any(axis=1))
        fixed = np.rint(change[rows] * FIXED).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(c) for c in fixed.T.copy())], ["row", *values])

    sums = (fit.mapInArrow(descend, ", ".join(f"{c} long" for c in ("row", *values))).groupBy("row")
            .agg(F.count("*").alias("tasks"), *(F.sum(v).alias(v) for v in values)).toArrow())
    after = _rows_of(model)
    change = np.stack([sums.column(v).to_numpy() for v in values], axis=1) / FIXED / sums.column("tasks").to_numpy()[:, None]
    after[sums.column("row").to_numpy()] += change.astype(np.float32)
    return _from_rows(after, model)


def _thresholds(held: DataFrame, model: Model) -> np.ndarray:
    """The logit per language from which a text counts as toxic, from texts that the model has not learnt."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(language, round(STEPS * min(max(_logit(model, words), -30), 30)), toxic) for toxic, language, words in _texts([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in zip(*rows)] if rows else [pa.array([], pa.int32())] * 3,
                                             ["language", "step", "toxic"])

    found = (held.mapInArrow(place, "language int, step int, toxic int").groupBy("language", "step")
             .agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toArrow())
    language, step, toxic, clean = (found.column(c).to_numpy() for c in ("language", "step", "toxic", "clean"))

    def cut(own: np.ndarray, prior: float) -> float:
        steps, at = np.unique(step[own], return_inverse=True)
        return _threshold(steps / STEPS, np.bincount(at, clean[own], len(steps)), np.bincount(at, toxic[own], len(steps)), prior)

    overall = cut(language >= 0, 0.0)
    return np.array([cut(language == k, overall) for k in range(len(FUNCTION_WORDS) + 1)])


def _logit(model: Model, buckets: np.ndarray) -> float:
    return float(np.append(pooled(model, buckets), np.float32(1)) @ model.output)


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """The cut with the fewest errors, drawn to `prior` where few toxic texts tell; logits ascend, with texts at each."""
    if not toxic.sum():
        return prior
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    cut = float(np.median((edges[best] + edges[best + 1]) / 2))
    share = toxic.sum() / (toxic.sum() + 10)
    return share * cut + (1 - share) * prior


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_groups(batch.column("text"), NOT_ALPHANUMERIC):
            buckets = _buckets(words.hashes).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(words.first, words.rows),
                 pa.array(languages(words.hashes, words.bounds).astype(np.int32)),
                 pa.array([buckets[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)], pa.binary())],
                ["doc_id", "language", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on all labelled documents: `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1).

    Four fifths of them, by a hash of their id, train the model, and the others
    set its thresholds.  An id labelled twice is toxic if one label says so;
    repeated rows count once.  Without labelled texts, every text gets a low score.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
             .where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    shards = min(SHARDS, 1 + known.count() // SHARD_TEXTS)
    # Words travel as two bytes each, and once: texts and labels are dealt alike before they meet.
    # Texts are dealt and ordered by id, so that reruns agree.
    labelled = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
                .mapInArrow(_hashed, "doc_id long, language int, words binary").repartition(shards, "doc_id")
                .join(known.repartition(shards, "doc_id"), "doc_id").dropDuplicates(["doc_id", "words"])
                .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "words")
                .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).persist(StorageLevel.DISK_ONLY))
    try:
        fit = labelled.where("not held").select("toxic", "language", "words")
        model = untrained(text_counts(fit))
        for _ in range(EPOCHS):
            model = _epoch(fit, model)
        return model._replace(thresholds=_thresholds(labelled.where("held").select("toxic", "language", "words"), model))
    finally:
        labelled.unpersist()


def toxicity_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of whole texts; 0.5 and more counts as toxic.  Null counts as empty."""
    out = [np.zeros(0)]
    for words in word_groups(texts, NOT_ALPHANUMERIC):
        buckets = _buckets(words.hashes)
        logits = np.array([_logit(model, buckets[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)])
        margin = logits - model.thresholds[languages(words.hashes, words.bounds)]
        out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return np.concatenate(out)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.5) for every row of `docs`; only `text` is scored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = toxicity_scores(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that are not predicted toxic, with all their columns."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(toxicity_scores(model, batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
