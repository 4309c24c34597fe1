"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two vectors are linked when their cosine reaches a threshold.

1. Every distinct vector is projected on many random directions.  A pair
   collides on a direction when the second value lies in a window around the
   first; near pairs collide on most directions, others on few.
2. The signs of a few other projections give a cell per vector and table.
   Only vectors that share a cell of some table are compared, and each pair
   only in the first such table.  A cut through the origin separates a pair
   with a chance that depends on its angle alone, so the number of tables that
   gives the wanted recall at the threshold holds for any data.  The number of
   cuts grows with the logarithm of the row count; vectors that crowd in one
   direction make fuller cells, never lost pairs.
3. Within a cell, pairs whose collision count passes a bound, set so that a
   pair at the threshold passes with the wanted recall, are verified with
   their exact cosine.

Cells return counts per vector and a few links that keep their groups
connected, never all their pairs; a large cell is dealt out in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.components import connected_components
from adtally.llm.storage import Scratch
from adtally.llm.streams import sorted_groups
from adtally.llm.vectors import matrix, usable, usual_length

DIRECTIONS = 24          # projections whose window collisions are counted
WINDOW = 1.6             # half window, in standard deviations of a pair at the threshold
CELL = 256               # vectors a cell holds if they are spread evenly
BLOCK = 2048             # vectors of a cell compared in one task at once
STRIP = 256              # of these, vectors whose collisions are counted together
PAIRS = 50_000           # cosines computed together
MISS = 1e-3              # chance that a pair exactly at the threshold is missed


class Plan:
    """Directions, windows and cells for one table size and threshold."""

    def __init__(self, rows: int, length: int, threshold: float):
        same = 1 - acos(threshold) / pi
        self.length, self.threshold = length, threshold
        self.bits = max(1, ceil(log2(max(2, rows) / CELL))) if rows > CELL else 0
        self.tables = ceil(log(MISS / 2) / log(1 - same**self.bits)) if self.bits else 1
        random = np.random.default_rng(11)
        self.cuts = random.standard_normal((length, self.tables * self.bits))
        self.directions = random.standard_normal((length, DIRECTIONS))
        self.half_window = WINDOW * sqrt(2 * (1 - threshold))
        hit = erf(WINDOW / sqrt(2))
        tail = np.cumsum([comb(DIRECTIONS, k) * hit**k * (1 - hit)**(DIRECTIONS - k) for k in range(DIRECTIONS + 1)])
        self.least_collisions = int(np.searchsorted(tail, MISS / 2))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        if not self.bits:
            return np.zeros((len(unit), 1), np.int64)
        above = (unit @ self.cuts > 0).reshape(len(unit), self.tables, self.bits)
        return above @ (1 << np.arange(self.bits, dtype=np.int64))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)   # squares can't overflow or vanish
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _place(plan: Plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = plan.cells(_unit(matrix(batch.column("vector"), plan.length)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])
    return place


def _compare(plan: Plan):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["place", "cell", "low", "high"]):
            place, low, high = (group.column(k)[0].as_py() for k in ("place", "low", "high"))
            block = group.column("block").to_numpy()
            ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
            unit = _unit(matrix(group.column("vector"), plan.length))
            cells = group.column("cells").combine_chunks().flatten().to_numpy().reshape(len(unit), -1)[:, :place]
            values = (unit @ plan.directions).astype(np.float32)
            rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
            links, part, joined = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
            for start in range(0, len(rows), STRIP):
                strip = rows[start:start + STRIP]
                hits = np.zeros((len(strip), len(columns)), np.uint8)
                for k in range(DIRECTIONS):
                    hits += np.abs(values[strip, k, None] - values[columns, k]) <= plan.half_window
                x, y = np.nonzero(hits >= plan.least_collisions)
                x, y = strip[x], columns[y]
                keep = x < y if low == high else np.ones(len(x), bool)
                for k in range(place):   # a pair belongs to the first table that puts it in one cell
                    keep &= cells[x, k] != cells[y, k]
                x, y = x[keep], y[keep]
                for at in range(0, len(x), PAIRS):
                    i, j = x[at:at + PAIRS], y[at:at + PAIRS]
                    near = np.einsum("ij,ij->i", unit[i], unit[j]) >= plan.threshold
                    i, j = i[near], j[near]
                    links += np.bincount(i, weights=copies[j], minlength=len(ids)).astype(np.int64)
                    links += np.bincount(j, weights=copies[i], minlength=len(ids)).astype(np.int64)
                    while len(i):        # one link for every two parts of the cell that it joins
                        apart = part[i] != part[j]
                        i, j = i[apart], j[apart]
                        if len(i):
                            joined.append((i[0], j[0]))
                            part[part == part[i[0]]] = part[j[0]]
            linked = np.flatnonzero(links)
            a, b = np.array(joined, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[linked], ids[a]])),
                 pa.array(np.concatenate([links[linked], np.zeros(len(a), np.int64)])),
                 pa.array(np.concatenate([ids[linked], ids[b]]))], ["a", "links", "b"])
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Links and groups of vectors whose cosine is at least `threshold`.

    Returns per input row vec_id, n_links (other rows linked directly),
    component_id (the smallest id reachable by links) and kept (vec_id =
    component_id).  A vector that is null, zero, of an unusual length or holds
    a null or non-finite component links with nothing.  Equal vectors are
    compared once, however many rows hold them; rows with a null id take part
    and count as links, but name no group that has another id.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    length = usual_length(vectors, vector_col)
    table = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    valid = F.coalesce(usable(F.col("vector"), length), F.lit(False)) if length else F.lit(False)
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors have equal bytes.
    keyed = table.select("vec_id", F.when(valid, F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))).alias("vector"))
    keyed = keyed.withColumn("id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = scratch.write(
        keyed.where("id is not null").groupBy("id", "vector").agg(F.count("*").alias("copies")), "distinct")
    plan = Plan(distinct.count(), length, threshold)

    placed = scratch.write(distinct.mapInArrow(
        _place(plan), "id long, vector array<double>, copies long, cells array<long>"), "placed")
    members = placed.select("id", F.posexplode("cells").alias("place", "cell"))
    sizes = members.groupBy("place", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = placed.select("*", F.posexplode("cells").alias("place", "cell")).join(sizes, ["place", "cell"])
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("place", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "id", "copies", "vector", "cells"))
    found = scratch.write(
        rows.repartition("place", "cell", "low", "high").sortWithinPartitions("place", "cell", "low", "high")
        .mapInArrow(_compare(plan), "a long, links long, b long"), "links")

    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("links = 0").select("a", "b"), scratch).withColumnRenamed("node", "id")
    copies = distinct.select("id", "copies")
    classes = (copies.join(counts, "id", "left").join(parts, "id", "left")
               .select("id", F.coalesce("component", "id").alias("part"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = keyed.select("vec_id", "id").join(classes, "id", "left")
    first = joined.where("part is not null").groupBy("part").agg(F.min("vec_id").alias("first_id"))
    component = F.when(F.col("part").isNull(), F.col("vec_id")).otherwise(F.col("first_id"))
    return (joined.join(first, "part", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
