"""Approximate nearest neighbours through balanced posting lists.

1. Centroids are fitted to a bounded sample by k-means with a penalty on full
   clusters.  A larger table needs more lists than one such fit can give: each
   cluster's part of a larger sample is then clustered again in a task of its
   own.  All centroids are joined into a neighbour graph that fits in memory.
2. Every vector goes to the posting list of its nearest centroid and, near a
   boundary, also to those of other centroids almost as near.
3. A query walks the centroid graph and selects the lists whose centroids are
   within a ratio of the nearest one's distance.  The ratio is the smallest
   that reaches the wanted recall on sample queries, whose true neighbours are
   found in one pass over the table.  If these lists hold too few rows, the next
   nearest ones are added.
4. Lists meet their queries in one shuffle.  Each returns its best per query,
   and these are merged.  Long lists and their queries are dealt into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import Scratch
from adtally.llm.vectors import matrix, usable, usual_length

SAMPLE = 20_000          # vectors that one task fits centroids to
FITTED = 1_000           # centroids fitted to them at most
LIST_ROWS = 400          # vectors a list should hold, up to MOST_LISTS
MOST_LISTS = 1 << 16     # centroids that every task holds: 34 MB for 64 dimensions, and as much for their graph
SAMPLED = 20             # vectors sampled for each list
CALIBRATED = 200         # sample queries the ratio is fitted to
NEIGHBOURS = 24          # edges per centroid in the graph
BOUNDARY = 1.02          # a vector is also listed with centroids within this ratio of its nearest
COPIES = 3               # lists that may hold a vector
BLOCK = 20_000           # rows of a list that one task compares
ASKED = 5_000            # with at most about this many queries
RECALL = 0.97            # recall wanted on the sample queries
RATIOS = np.arange(1.0, 3.01, 0.02)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of `a` to all rows of `b`, to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """k-means centroids; a cluster's size raises its distance, so that sizes stay even."""
    random = np.random.default_rng(3)
    centroids = sample[random.choice(len(sample), k, replace=False)]
    sizes, scale = np.full(k, len(sample) / k), None
    for _ in range(steps):
        d = distances(sample, centroids)
        scale = np.median(d.min(axis=1)) if scale is None else scale
        nearest = (d + 0.1 * scale * (sizes * k / len(sample) - 1)).argmin(axis=1)
        sizes = 0.5 * sizes + 0.5 * np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        count = np.bincount(nearest, minlength=k)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def _nearest_cell(centroids: np.ndarray, length: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = distances(matrix(batch.column("vector"), length), centroids).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])
    return place


def finer_centroids(rows: DataFrame, centroids: np.ndarray, lists: int, total: int, scratch: Scratch) -> np.ndarray:
    """About `lists` centroids, fitted within the clusters of the given ones to SAMPLED vectors each.

    The part of a crowded cluster is dealt into blocks of about SAMPLE vectors,
    so that no task holds more, and each block gets its share of centroids.
    """
    def fit(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.unique(np.stack(part["vector"]).astype(np.float64), axis=0)
        return pd.DataFrame({"vector": list(balanced_centroids(vectors, -(-len(vectors) // SAMPLED)))})

    parts = 1 << 40
    key = F.xxhash64("vector")
    sample = scratch.write(
        rows.select("vector", key.alias("key")).where(F.pmod("key", F.lit(parts)) < int(parts * min(1, lists * SAMPLED / total)))
        .dropDuplicates(["key"])
        .mapInArrow(_nearest_cell(centroids, centroids.shape[1]), f"vector {dict(rows.dtypes)['vector']}, key long, cell long"), "sample")
    blocks = sample.groupBy("cell").agg(F.ceil(F.count("*") / SAMPLE).alias("blocks"))
    fitted = (sample.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
              .groupBy("cell", "block").applyInPandas(fit, "vector array<double>").toArrow())
    return np.unique(matrix(fitted.column("vector"), centroids.shape[1]), axis=0) if fitted.num_rows else centroids


class CentroidGraph:
    """Centroids, each joined to its nearest ones in both directions and along a ring through all.

    Walks start at the centroids nearest to `starts`, which should lie in all
    parts of the data, or at the first centroid.
    """

    def __init__(self, centroids: np.ndarray, starts: np.ndarray | None = None):
        self.centroids, k = centroids, len(centroids)
        near = np.concatenate([self._neighbours(start) for start in range(0, k, 512)])
        self.doors = np.unique([0] if starts is None else [distances(s[None], centroids).argmin() for s in starts])
        edges = [set(row.tolist()) | {(i + 1) % k, (i - 1) % k} for i, row in enumerate(near)]
        for i, row in enumerate(near):
            for j in row.tolist():
                edges[j].add(i)
        self.edges = [np.array(sorted(e - {i}), np.int64) for i, e in enumerate(edges)]

    def _neighbours(self, start: int) -> np.ndarray:
        """The nearest other centroids of 512 of them."""
        d = distances(self.centroids[start:start + 512], self.centroids)
        d[np.arange(len(d)), np.arange(start, start + len(d))] = np.inf
        most = min(NEIGHBOURS, len(self.centroids) - 1)
        return np.argpartition(d, most - 1, axis=1)[:, :most].copy() if most else np.zeros((len(d), 0), np.int64)

    def within(self, vector: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Centroids found within `ratio` of the nearest one's distance, nearest first, and their distances.

        The walk goes on from every centroid that lies within the ratio of the
        nearest one known so far, with some slack.
        """
        seen = np.zeros(len(self.centroids), bool)
        found, far, best = [], [], np.inf
        frontier = self.doors
        seen[frontier] = True
        while len(frontier):
            gap = self.centroids[frontier] - vector
            d = np.sqrt((gap * gap).sum(axis=1))
            found.append(frontier)
            far.append(d)
            improved = d.min() < best
            best = min(best, d.min())
            go = frontier[d <= max(ratio, 1.1) * best]
            if not len(go) and improved:
                go = frontier[[d.argmin()]]
            if not len(go):
                break
            near = np.unique(np.concatenate([self.edges[i] for i in go]))
            frontier = near[~seen[near]]
            seen[frontier] = True
        found, far = np.concatenate(found), np.concatenate(far)
        keep = far <= ratio * best
        found, far = found[keep], far[keep]
        order = np.lexsort((found, far))
        return found[order], far[order]


def _nearest_of_task(queries: np.ndarray, k: int):
    """The k nearest vectors of a task for each query, copies of the query left out."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far, near = np.full((len(queries), k), np.inf), np.zeros((len(queries), k, queries.shape[1]))
        equal = 1e-12 * (queries * queries).sum(axis=1)[:, None]
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"), queries.shape[1])
                d = distances(queries, vectors)
                d[d <= equal] = np.inf
                at = np.argpartition(d, min(k, len(vectors)) - 1, axis=1)[:, :k]
                far = np.concatenate([far, np.take_along_axis(d, at, 1)], axis=1)
                near = np.concatenate([near, vectors[at]], axis=1)
                best = np.argsort(far, axis=1, kind="stable")[:, :k]
                far, near = np.take_along_axis(far, best, 1), np.take_along_axis(near, best[:, :, None], 1)
        query, place = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(far[query, place]), pa.array(list(near[query, place]), pa.list_(pa.float64()))],
            ["query", "distance", "vector"])
    return search


def calibrated_ratio(graph: CentroidGraph, queries: np.ndarray, rows: DataFrame, k: int) -> float:
    """The smallest ratio at which `queries` find RECALL of their k nearest rows, copies of the query left out."""
    order = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vector"))
    near = (rows.select("vector").mapInArrow(_nearest_of_task(queries, k), "query long, distance double, vector array<double>")
            .withColumn("place", order).where(F.col("place") <= k).select("query", "vector").toArrow())
    nearest = [np.sqrt(((graph.centroids - q) ** 2).sum(axis=1).min()) for q in queries]
    needed = []
    for i, v in zip(near.column("query").to_pylist(), matrix(near.column("vector"), queries.shape[1]), strict=True):
        lists = graph.centroids[graph.within(v, BOUNDARY)[0][:COPIES]]
        needed.append(np.sqrt(((lists - queries[i]) ** 2).sum(axis=1).min()) / max(nearest[i], 1e-300))
    wanted = np.quantile(needed, RECALL) if needed else 1.0
    above = RATIOS[RATIOS >= wanted]
    return float(above[0]) if len(above) else float("inf")


def enough_lists(graph: CentroidGraph, vector: np.ndarray, lists: np.ndarray, rows: np.ndarray, least: int) -> np.ndarray:
    """`lists`, or the nearest ones that hold `least` rows together if they hold fewer."""
    if rows[lists].sum() >= least:
        return lists
    nearest = np.argsort(((graph.centroids - vector) ** 2).sum(axis=1), kind="stable")
    return np.union1d(lists, nearest[:np.searchsorted(np.cumsum(rows[nearest]), least) + 1])


def _assign(graph: CentroidGraph, ratio: float, copies: int | None, length: int, rows_held: np.ndarray | None = None, least: int = 0):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), length)
            lists = [graph.within(v, ratio)[0][:copies] for v in vectors]
            if rows_held is not None:
                lists = [enough_lists(graph, v, own, rows_held, least) for v, own in zip(vectors, lists, strict=True)]
            rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(rows), batch.column("vector").take(rows),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *lists]), pa.int64())], ["vec_id", "vector", "list"])
    return assign


def _search(k: int, length: int):
    """The k nearest list rows of each query of a block, by exact distance and then id."""
    columns = ["query_id", "vec_id", "score"]

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame(columns=columns)
        vectors, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
        asked, names = np.stack(queries["vector"]).astype(np.float64), queries["vec_id"].to_numpy()
        out = []
        for start in range(0, len(asked), 256):
            near = distances(asked[start:start + 256], vectors)
            for i, d in enumerate(near, start):
                own = ids != names[i]
                d, at = d[own], np.flatnonzero(own)
                if len(d) > k:   # all rows that may tie with the k-th, then exact distances decide
                    limit = np.partition(d, k - 1)[k - 1]
                    at = at[d <= limit + 1e-9 * (1 + limit + (asked[i] ** 2).sum())]
                exact = np.sqrt(((vectors[at] - asked[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], exact))[:k]
                out.append(pd.DataFrame({"query_id": names[i], "vec_id": ids[at[best]], "score": exact[best]}))
        return pd.concat(out)
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows found for every query row, by Euclidean distance.

    `is_query` selects the queries by id; all rows but the query's own id are
    candidates.  Returns query_id, rank (from 1), vec_id and score (the exact
    distance), ties by smaller vec_id.  Vectors that are null, zero, of an
    unusual length or hold null or non-finite components take no part, nor do
    rows without an id; a repeated id counts once, with its nearest vector.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    length = usual_length(vectors, vector_col)
    table = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = table.where(F.col("vec_id").isNotNull() & F.coalesce(usable(F.col("vector"), length), F.lit(False)))
    total = rows.count()
    if total < 2:
        return spark.createDataFrame([], schema)
    # Equal vectors would hide how the others lie, so the sample holds distinct ones, in hash order.
    sample = matrix(rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
                    .column("vector"), length)
    wanted = min(MOST_LISTS, max(1, total // LIST_ROWS))
    centroids, coarse = balanced_centroids(sample, int(min(FITTED, wanted, max(1, len(sample) // 4)))), None
    if wanted > FITTED:
        centroids, coarse = finer_centroids(rows, centroids, wanted, total, scratch), centroids
    lists, graph = len(centroids), CentroidGraph(centroids, coarse)
    ratio = calibrated_ratio(graph, sample[:CALIBRATED], rows, k)

    listed = f"vec_id long, vector {dict(vectors.dtypes)[vector_col]}, list long"
    placed = scratch.write(rows.mapInArrow(_assign(graph, BOUNDARY, COPIES, length), listed), "lists")
    sizes = placed.groupBy("list").agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids"))
    held = np.zeros(lists, np.int64)
    for size in sizes.collect():         # one row for each list
        held[size["list"]] = size["ids"]
    # A row lies in up to COPIES lists, and the query's own row doesn't count.
    asked = scratch.write(rows.where(is_query).mapInArrow(_assign(graph, ratio, None, length, held, COPIES * (k + 1)), listed), "queries")
    blocks = sizes.join(asked.groupBy("list").agg(F.count("*").alias("asked")), "list").select(
        "list", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"), F.ceil(F.col("asked") / ASKED).cast("int").alias("parts"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block by id, once for every block of the other side."""
        return (table.join(blocks, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), own).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("vec_id", "vector", "list", F.struct("blocks", "parts").alias("block")))

    placed, asked = dealt(placed, "blocks", "parts"), dealt(asked, "parts", "blocks")
    best = (asked.groupBy("list", "block").cogroup(placed.groupBy("list", "block"))
            .applyInPandas(_search(k, length), "query_id long, vec_id long, score double"))
    best = best.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
