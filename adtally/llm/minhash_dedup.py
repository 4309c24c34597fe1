"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold, and every group of linked documents gets one id.

1. One pass over the texts computes, per document, a digest of its word
   sequence, its shingle count, MinHash band keys and an 8-bit signature.
   Documents with the same word sequence are one class from here on, so any
   number of copies costs as much as one.
2. Classes that share a band key are candidates.  A comparison reads their
   signatures in batches.  After each batch the posterior of the similarity
   (uniform prior) decides: a pair is dropped once the chance that it reaches
   the threshold falls below `miss`.  Survivors are confirmed on their full
   shingle sets.
3. Each class is first compared with the smallest one of its bucket.  Buckets
   that these links leave in several parts are then compared throughout, in
   blocks.  Signatures go first; only members that some other part may still
   link with bring their texts, in blocks bounded by rows and bytes.  One link
   between two parts is enough, so a task returns links that join parts, never
   all pairs.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.components import connected_components
from adtally.llm.storage import Scratch
from adtally.llm.streams import byte_rows, sorted_groups
from adtally.llm.words import mix, sequence_hashes, shingles, word_groups

BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
BATCH = 32                # signature values compared between two decisions
BLOCK = 2048              # bucket members compared within one task at once,
BLOCK_BYTES = 32 << 20    # and bytes of their texts

SKETCH = ("doc_id long, text_key long, class long, n_shingles long, bands array<long>, signature binary")


@lru_cache(maxsize=1)
def _hash_parameters() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return (random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, HASHES, dtype=np.uint32))


def minhash(values: np.ndarray) -> np.ndarray:
    """The smallest of each of HASHES hash functions over a non-empty set of 64-bit values."""
    multiply, add = _hash_parameters()
    low = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i:i + 1024, None] * multiply + add).min(axis=0), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row of a (documents, HASHES) matrix."""
    bands = least.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x100000001B3) + bands[:, :, i])
    return keys.view(np.int64)


def _sketcher(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text")):
                own = batch.slice(words.first, words.rows)
                classes = sequence_hashes(words)
                values, bounds = shingles(words, shingle_words)
                sizes = np.zeros(words.rows, np.int64)
                full = np.flatnonzero(classes)
                least = np.empty((len(full), HASHES), np.uint32)
                for i, row in enumerate(full):
                    distinct = np.unique(values[bounds[row]:bounds[row + 1]])
                    sizes[row] = len(distinct)
                    least[i] = minhash(distinct)
                place = np.full(words.rows, -1)
                place[full] = np.arange(len(full))
                take = pa.array(place, mask=place < 0)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS),
                                                 pa.array(_band_keys(least).ravel()))
                signature = pa.array([x.tobytes() for x in (least & np.uint32(255)).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("text_key"), pa.array(classes.view(np.int64), mask=classes == 0),
                     pa.array(sizes), bands.take(take), signature.take(take)],
                    ["doc_id", "text_key", "class", "n_shingles", "bands", "signature"])
    return sketch


@lru_cache(maxsize=8)
def least_matches(percent: int, miss: float) -> tuple[tuple[int, int], ...]:
    """After n compared values, fewer than `low` matches drop a pair: (n, low) after every batch.

    Two signature bytes agree with probability q = J + (1 - J) / 256.  With a
    uniform prior, the posterior chance that q reaches the threshold after m
    of n matches is that of at most m successes in n + 1 trials at the
    threshold.
    """
    q = percent / 100 + (1 - percent / 100) / 256
    return tuple((n, int(np.searchsorted(np.cumsum(
        [comb(n + 1, k) * q**k * (1 - q)**(n + 1 - k) for k in range(n + 2)]), miss)))
        for n in range(BATCH, HASHES + 1, BATCH))


def compare(left: np.ndarray, right: np.ndarray, percent: int, miss: float) -> tuple[np.ndarray, np.ndarray]:
    """Which row pairs of two signature matrices survive, and how many of their values match."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for n, low in least_matches(percent, miss):
        part = slice(n - BATCH, n)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= low]
        if not len(alive):
            break
    return alive, matches[alive]


def _prune(percent: int, miss: float):
    """Pairs whose signatures leave a link possible."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alive = pa.array(compare(byte_rows(batch.column("left"), HASHES),
                                         byte_rows(batch.column("right"), HASHES), percent, miss)[0])
                yield pa.RecordBatch.from_arrays([batch.column("a").take(alive), batch.column("b").take(alive)], ["a", "b"])
    return prune


def _sets(column: pa.Array | pa.ChunkedArray, shingle_words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of every text."""
    for words in word_groups(column):
        values, bounds = shingles(words, shingle_words)
        for row in range(words.rows):
            yield np.unique(values[bounds[row]:bounds[row + 1]])


def linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct shingles reach the threshold."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _confirm(shingle_words: int, percent: int):
    """Pairs whose full shingle sets reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(_sets(batch.column("left"), shingle_words), _sets(batch.column("right"), shingle_words), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array([linked(x, y, percent) for x, y in sets], pa.bool_()))
    return confirm


def _across(group: pa.Table, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a block with the rows of the other block that lie in other parts, every pair once.

    `parts` may change between two rows.  Most members usually lie in one
    part, so that one is compared from the outside.
    """
    block, classes = group.column("block").to_numpy(), group.column("class").to_numpy()
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
    if not len(rows):
        return
    names, sizes = np.unique(parts[rows], return_counts=True)
    largest = parts == names[np.argmax(sizes)]
    for x in rows:
        if low == high and largest[x]:
            continue
        other = columns[parts[columns] != parts[x]]
        if low == high:
            other = other[largest[other] | (classes[other] > classes[x])]
        if len(other):
            yield x, other


def _open_members(percent: int, miss: float):
    """Members of two blocks of a bucket whose signatures leave a link with another part possible."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "low", "high"]):
            parts = group.column("part").to_numpy()
            if (parts == parts[0]).all():
                continue
            signatures = byte_rows(group.column("signature"), HASHES)
            is_open = np.zeros(len(parts), bool)
            for x, other in _across(group, parts):
                if is_open[x]:
                    other = other[~is_open[other]]
                alive = compare(np.broadcast_to(signatures[x], (len(other), HASHES)), signatures[other], percent, miss)[0]
                is_open[other[alive]] = True
                is_open[x] |= len(alive) > 0
            yield from group.select(["key", "class", "part"]).filter(pa.array(is_open)).combine_chunks().to_batches()
    return search


def _join_parts(shingle_words: int, percent: int, miss: float):
    """Confirmed links between the parts of a bucket, among the pairs of two of its blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "low", "high"]):
            classes, parts = group.column("class").to_numpy(), group.column("part").to_numpy().copy()
            if (parts == parts[0]).all():
                continue
            signatures = byte_rows(group.column("signature"), HASHES)
            sets = list(_sets(group.column("text"), shingle_words))
            found = []
            for x, other in _across(group, parts):
                alive, matches = compare(np.broadcast_to(signatures[x], (len(other), HASHES)), signatures[other],
                                         percent, miss)
                for y in other[alive[np.argsort(-matches, kind="stable")]]:
                    if parts[x] != parts[y] and linked(sets[x], sets[y], percent):
                        found.append((classes[x], classes[y]))
                        parts[parts == parts[y]] = parts[x]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return search


def _block_pairs(members: DataFrame) -> DataFrame:
    """Members of each bucket dealt into its number of `blocks`, so that every two blocks meet in one task."""
    return (members.withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """The near-duplicate group of every row of `docs` (columns doc_id, text; others are ignored).

    Two documents are linked when 100 * |A and B| >= percent * |A or B| for
    their sets of distinct `shingle_words`-word shingles, lower-cased in A-Z.
    A text of fewer words is one shingle; a null, empty or blank text has none
    and links with nothing.  Returns per input row doc_id, text_key (a hash of
    the text), n_shingles, component_id (the smallest doc_id of the group),
    kept (doc_id = component_id) and group_key, equal for the rows of a group
    and null for rows without words.  Null ids sort after all others: a group
    has a null component_id only if all its ids are null.  Repeated rows are
    returned as often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = scratch.write(texts.mapInArrow(_sketcher(shingle_words), SKETCH), "sketches")
    classes = scratch.write(sketches.where("class is not null")
                            .select("class", "bands", "signature").dropDuplicates(["class"]), "classes")
    keys = classes.select("class", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("hub")).where("n > 1")
    members = scratch.write(keys.join(shared, "key"), "members")

    # One text for each class that has candidates.
    wanted = (sketches.join(members.select("class").distinct(), "class")
              .groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("row")).select("class", "row.*"))
    bodies = (texts.alias("t").join(wanted.alias("w"), (F.col("t.text_key") == F.col("w.text_key"))
                                    & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")))
              .select("w.class", "t.text").dropDuplicates(["class"]))
    bodies = scratch.write(bodies.join(classes.select("class", "signature"), "class"), "candidates")

    def side(name: str, column: str) -> DataFrame:
        return bodies.select(F.col("class").alias(name), F.col(column).alias("left" if name == "a" else "right"))

    hubs = scratch.write(
        members.where("class <> hub").select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct()
        .join(side("a", "signature"), "a").join(side("b", "signature"), "b").select("a", "b", "left", "right")
        .mapInArrow(_prune(percent, miss), "a long, b long"), "hub-pairs")
    confirmed = scratch.write(
        hubs.join(side("a", "text"), "a").join(side("b", "text"), "b").select("a", "b", "left", "right")
        .mapInArrow(_confirm(shingle_words, percent), "a long, b long"), "hub-links")

    # Buckets that these links leave in several parts; those of two members are compared already.
    parts = connected_components(confirmed, scratch).withColumnRenamed("node", "class")
    placed = (members.where("n > 2").join(parts, "class", "left")
              .select("key", "class", "n", F.coalesce("component", "class").alias("part")))
    divided = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("key")
    signed = (placed.join(divided, "key").join(bodies.select("class", "signature"), "class")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"))
    still_open = scratch.write(
        _block_pairs(signed).mapInArrow(_open_members(percent, miss), "key long, class long, part long"), "open").distinct()
    lengths = still_open.join(bodies.select("class", F.octet_length("text").alias("bytes")), "class")
    blocks = lengths.groupBy("key").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    joining = scratch.write(
        _block_pairs(still_open.join(blocks, "key").join(bodies, "class"))
        .mapInArrow(_join_parts(shingle_words, percent, miss), "a long, b long"), "part-links")
    parts = connected_components(parts.select(F.col("class").alias("a"), F.col("component").alias("b")).union(joining), scratch)

    grouped = (sketches.drop("bands", "signature")
               .join(parts.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("group_key", F.coalesce("component", "class")))
    first = (grouped.where("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("first_id")))
    component = F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return (grouped.join(first, "group_key", "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key"))


def one_per_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each near-duplicate group, and all rows without words; all columns are kept.

    The row with the smallest doc_id stays; ids that are null come last, and
    of rows with the same id the one with the smallest text hash stays.
    """
    groups = near_duplicates(docs, shingle_words, percent)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(order).alias("row"))
    stay = (first.select(F.col("row.doc_id").alias("stay_id"), F.col("row.text_key").alias("stay_key"), F.lit(True).alias("single"))
            .union(groups.where("group_key is null").select("doc_id", "text_key", F.lit(False)).distinct()))
    # The columns stay inside a struct, so that their names can't clash with those used here.
    row = docs.select(F.struct("*").alias("row"))
    joined = row.join(stay, (F.xxhash64("row.text") == F.col("stay_key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("stay_id")))
    # Repeated rows of the document that stays share its id and text.
    place = F.row_number().over(Window.partitionBy("stay_key", "stay_id").orderBy("stay_key"))
    return joined.select("row", (~F.col("single") | (place == 1)).alias("stays")).where("stays").select("row.*")
