"""Ranked lexical search by sequential reads of impact-sorted posting lists (NRA).

A term's impact in a document is its rarity times its saturated, length-adjusted
frequency; a document's score is the sum of its impacts over the query's terms.

1. One pass over the texts keeps, per document, its length and the frequencies
   of the terms that some query holds.
2. Every task takes its documents in shards.  A shard sorts the postings of
   each term by impact.  A query reads its lists from the top, all at once, and
   never looks a document up.  What it has read of a document is the lower
   bound of the document's score; the next impact of every list in which the
   document hasn't turned up yet could still be added, which gives the upper
   bound.  Reading ends when every document whose upper bound reaches the k-th
   best lower bound is fully known, so that members, ties and scores are exact.
3. A task carries its best documents from shard to shard, which lets later
   shards stop earlier.  The best of all tasks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import Scratch
from adtally.llm.words import NOT_ALPHANUMERIC, word_groups

QUERY_TERMS = 1_000_000   # terms of the queries answered in one pass over the documents
SHARD = 500_000           # postings sorted and searched at once
FIRST_READ = 64           # postings read from each list at first; every further read is twice as long


class Queries(NamedTuple):
    """Queries by id; query i holds terms[bounds[i]:bounds[i+1]], each `times` times."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray     # places in `names`
    times: np.ndarray
    names: np.ndarray     # distinct term hashes, sorted


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_groups(batch.column("text"), NOT_ALPHANUMERIC):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(words.first, words.rows),
                 pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.hashes.view(np.int64)))],
                ["id", "terms"])


def _queries(rows: pa.Table) -> Queries:
    rows = rows.sort_by("id")
    lists = [np.unique(np.array(t, np.int64), return_counts=True) for t in rows.column("terms").to_pylist()]
    terms = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in lists)])
    names, places = np.unique(terms, return_inverse=True)
    return Queries(rows.column("id").to_numpy(), np.cumsum([0, *(len(t) for t, _ in lists)]), places,
                   np.concatenate([np.zeros(0, np.int64), *(n for _, n in lists)]), names)


def _index(names: np.ndarray):
    """Length of every document and frequencies of the terms in `names`, by place."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column("text"), NOT_ALPHANUMERIC):
                hashes, sizes = words.hashes.view(np.int64), np.diff(words.bounds)
                at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                known = names[at] == hashes
                row = np.repeat(np.arange(words.rows), sizes)[known]
                pairs, n = np.unique(row * len(names) + at[known], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(words.rows + 1) * len(names)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, words.rows), pa.array(sizes),
                     pa.ListArray.from_arrays(bounds, pa.array((pairs % len(names)).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))], ["doc_id", "n", "terms", "tf"])
    return index


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the k best, with their exact scores.

    `lists` holds documents and impacts (highest first) of each query term;
    `best` are scores already known of other documents.  All documents that tie
    with the k-th best are returned.
    """
    lower, seen = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    read, step = 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), np.int64)        # the highest impact still unread in each list
        for i, (docs, impacts) in enumerate(lists):
            part = docs[read:read + step]
            lower[part] += impacts[read:read + step]
            seen[i, part] = True
            if read + step < len(docs):
                ahead[i] = impacts[read + step]
        known = np.concatenate([best, lower])
        bar = max(1, np.partition(known, len(known) - k)[len(known) - k] if len(known) > k else 1)
        open_ = np.flatnonzero(lower + ahead.sum() >= bar)
        missing = ahead @ ~seen[:, open_]
        reach = lower[open_] + missing >= bar
        if not missing[reach].any():
            return open_[reach], lower[open_[reach]]
        read, step = read + step, 2 * step


def _search(queries: Queries, weights: np.ndarray, k: int):
    """The k best documents of each query among those of one task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

        def add(shard: pa.Table) -> None:
            ids, sizes = shard.column("doc_id").to_numpy(), shard.column("terms").combine_chunks().value_lengths().to_numpy()
            terms = shard.column("terms").combine_chunks().flatten().to_numpy()
            tf = shard.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
            docs = np.repeat(np.arange(len(ids)), sizes)
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * shard.column("m").to_numpy()[docs]))
            order = np.lexsort((-impacts, terms))
            docs, impacts = docs[order], impacts[order]
            bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for i, (a, b) in enumerate(zip(queries.bounds[:-1], queries.bounds[1:], strict=True)):
                lists = [(docs[bounds[t]:bounds[t + 1]], times * impacts[bounds[t]:bounds[t + 1]])
                         for t, times in zip(queries.terms[a:b], queries.times[a:b], strict=True) if bounds[t] < bounds[t + 1]]
                if lists:
                    found, scores = read_lists(lists, len(ids), k, top[i][1])
                    scores, names = np.append(top[i][1], scores), np.append(top[i][0], ids[found])
                    first = np.lexsort((names, -scores))[:k]
                    top[i] = names[first], scores[first]

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                size += len(held[-1].column("terms").flatten())
                if size >= SHARD:
                    add(pa.Table.from_batches(held))
                    held, size = [], 0
        if size:
            add(pa.Table.from_batches(held))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries.ids, [len(names) for names, _ in top])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(names for names, _ in top)])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in top)]))], ["item_id", "doc_id", "score"])
    return search


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (columns doc_id, text) with the highest scores for every item (columns item_id, text).

    Terms are runs of ASCII letters, digits and characters beyond ASCII,
    lower-cased in A-Z.  With N documents that hold a term, L terms in all of
    them, df documents with the term and tf occurrences in a document of n
    terms, an impact is floor(1000 ln((2N + 2) / (2df + 1))) times
    1000000000 tf div (1000 tf + 8 m), where m is 25 + 75 n N div L.  A term
    that the item repeats counts each time.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0, ties
    by smaller doc_id.  Rows without an id take no part; null and empty texts
    hold no terms; an item id given twice is searched with the larger of its
    texts; repeated document rows are documents of their own.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ranked-search")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = scratch.write(
        items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("id")).agg(F.max("text").alias("text"))
        .mapInArrow(_terms, "id long, terms array<long>").where(F.size("terms") > 0), "items")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS)
    schema = "item_id long, doc_id long, score long"
    found = [spark.createDataFrame([], schema)]
    for block in range(blocks):          # one pass over the documents for every QUERY_TERMS terms of the queries
        queries = _queries(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        if not len(queries.names):
            continue
        index = scratch.write(texts.mapInArrow(_index(queries.names), "doc_id long, n long, terms array<int>, tf array<int>")
                              .where("n > 0"), "index")
        count, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not count:
            continue
        holding = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        df = np.zeros(len(queries.names))
        df[holding.column("term").to_numpy()] = holding.column("count").to_numpy()
        weights = np.floor(1000 * np.log((2 * count + 2) / (2 * df + 1))).astype(np.int64)
        m = F.expr(f"25 + cast(75 * cast(n as decimal(18,0)) * {count} as decimal(38,0)) div {length}")
        found.append(index.where(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "tf")
                     .mapInArrow(_search(queries, weights, k), schema))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
