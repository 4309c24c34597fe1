"""Mixing sources to target token amounts by entropy balancing.

Every document gets a rate, the expected number of its copies.  Among all
rates that meet each source's target, those closest to one copy per document
in relative entropy are exponential tilts of the document's size, bounded by
`most_copies`.  Their exponents solve a convex dual problem with one unknown
per source, which Newton's method finds by distributed sums over the corpus.
Rates are then rounded into whole copies so that the sums still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import Scratch
from adtally.llm.words import word_groups

WEIGHTS = (5, 2, 1)
ITERATIONS = 40
TOLERANCE = 1e-6       # relative distance from the target at which a source is solved
PLACE_ROWS = 10_000    # documents of one size and source that are ranked together


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source, text_key and size (words) of every document; a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(words.bounds) for words in word_groups(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("text_key"),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["doc_id", "source", "text_key", "size"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(count, "doc_id long, source string, text_key long, size long"))


def share_targets(sources: pd.DataFrame, total_share: float, most_copies: float) -> pd.Series:
    """Targets of the sources, in the given order, whose weights repeat WEIGHTS.

    They share `total_share` of all words by weight.  A source gets at most
    `most_copies` times its words; what exceeds that is shared again by weight
    among the others until no target is above its bound.
    """
    size = sources["source_size"].to_numpy(np.float64)
    weight = np.resize(np.array(WEIGHTS, np.float64), len(size))
    target, bound = np.zeros(len(size)), most_copies * size
    free, left = np.ones(len(size), bool), total_share * size.sum()
    while free.any():
        target[free] = left * weight[free] / weight[free].sum()
        over = free & (target > bound)
        if not over.any():
            break
        target[over] = bound[over]
        free &= ~over
        left = total_share * size.sum() - target[~free].sum()
    return pd.Series(np.minimum(target, bound), index=sources.index)


def _rate(exponent: Column, size: Column, mean: Column, most_copies: float) -> Column:
    return F.least(F.exp(F.least(exponent * size / mean, F.lit(50.0))), F.lit(float(most_copies)))


def solve_exponents(sizes: DataFrame, targets: DataFrame, scratch: Scratch, most_copies: float) -> DataFrame:
    """source_key and exponent such that each source's expected words meet its target.

    `sizes` has source_key, size and n.  Each step sums the expected words and
    their derivative over all sizes of a source; a Newton step that leaves the
    known bracket of the solution is replaced by its middle.
    """
    state = targets.select(
        "source_key", "target", "mean", F.lit(0.0).alias("exponent"), F.lit(-60.0).alias("low"),
        F.lit(60.0).alias("high"), F.lit(False).alias("solved"))
    for _ in range(ITERATIONS):
        rate = _rate(F.col("exponent"), F.col("size"), F.col("mean"), most_copies)
        words = F.col("n") * F.col("size")
        sums = (sizes.join(state, "source_key")
                .groupBy("source_key", "target", "mean", "exponent", "low", "high", "solved")
                .agg(F.sum(rate * words).alias("expected"),
                     F.sum(F.when(rate < most_copies, rate * words * F.col("size") / F.col("mean")).otherwise(0.0))
                     .alias("slope")))
        gap = F.col("target") - F.col("expected")
        low = F.when(gap > 0, F.col("exponent")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("exponent")).otherwise(F.col("high"))
        newton = F.col("exponent") + gap / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > low) & (newton < high)
        solved = F.abs(gap) <= TOLERANCE * F.greatest("target", F.lit(1.0))
        step = F.when(solved, F.col("exponent")).when(inside, newton).otherwise((low + high) / 2)
        state = scratch.write(sums.select("source_key", "target", "mean", step.alias("exponent"), low.alias("low"),
                                          high.alias("high"), solved.alias("solved")), "exponents")
        if state.where("not solved and high - low > 1e-9").isEmpty():
            break
    # Sums of doubles depend on the order of tasks; their last digits must not decide about a copy.
    return state.select("source_key", F.round("exponent", 9).alias("exponent"))


def _whole_copies(most_copies: int):
    """Copies per size of one source: largest sizes first, each correcting the words left over so far."""
    def allot(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        owed, copies = 0.0, []
        for size, n, rate in zip(rows["size"], rows["n"], rows["rate"], strict=True):
            owed += size * n * rate
            copies.append(int(min(max(np.floor(owed / size + 0.5), 0), most_copies * n)))
            owed -= copies[-1] * size
        return rows.assign(copies=copies)[["source_key", "size", "n", "copies"]]
    return allot


def mix_sources(docs: DataFrame, total_share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """How often every document is taken (columns doc_id, source, text; others are ignored).

    Returns per row doc_id, text_key (a hash of the text), size (words),
    source_size, target (of its source, see `share_targets`; sources are taken
    by code point, null last), copies and taken (copies * size).  Documents
    without words are taken once.  The same rows give the same result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    # A source's key keeps null apart from any name.
    rows = scratch.write(word_counts(docs).withColumn(
        "source_key", F.when(F.col("source").isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), "source"))), "sizes")
    sizes = scratch.write(rows.groupBy("source_key", "size").agg(F.count("*").alias("n")), "histogram")
    sources = sizes.groupBy("source_key").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.greatest(F.sum("n"), F.lit(1)).alias("documents"))
    # One row per source: names and totals only.
    table = sources.toPandas()
    table["order"] = table["source_key"].map(lambda key: (key == "~", [ord(c) for c in key]))
    table = table.sort_values("order").drop(columns="order").reset_index(drop=True)
    table["target"] = share_targets(table, total_share, most_copies)
    table["mean"] = np.maximum(table["source_size"] / table["documents"].clip(lower=1), 1.0)
    targets = docs.sparkSession.createDataFrame(
        list(table[["source_key", "source_size", "target", "mean"]].itertuples(index=False, name=None)),
        "source_key string, source_size long, target double, mean double")

    worded = sizes.where("size > 0")
    full = F.col("target") >= most_copies * F.col("source_size") * (1 - 1e-12)   # no finite exponent reaches the bound
    exponents = solve_exponents(worded, targets.where((F.col("target") > 0) & ~full), scratch, most_copies)
    rates = (worded.join(targets, "source_key").join(exponents, "source_key", "left")
             .withColumn("rate", F.when(F.col("target") <= 0, 0.0).when(full, float(most_copies))
                         .otherwise(_rate(F.col("exponent"), F.col("size"), F.col("mean"), most_copies)))
             .select("source_key", "size", "n", "rate"))
    # A group holds one row per distinct text length of a source, not its documents.
    copies = scratch.write(rates.groupBy("source_key").applyInPandas(
        _whole_copies(most_copies), "source_key string, size long, n long, copies long"), "copies")

    # The documents of a size that get one copy more are the first by a hash, ranked within places of bounded size.
    hashed = F.xxhash64("doc_id", "text_key")
    placed = scratch.write(
        rows.join(copies, ["source_key", "size"], "left")
        .withColumn("place", F.pmod(hashed, F.ceil(F.col("n") / PLACE_ROWS)).cast("long"))
        .withColumn("order", F.xxhash64("text_key", "doc_id")), "placed")
    key = ["source_key", "size"]
    before = (placed.where("n is not null").groupBy(*key, "place").agg(F.count("*").alias("held"))
              .withColumn("before", F.sum("held").over(Window.partitionBy(*key).orderBy("place")) - F.col("held"))
              .drop("held"))
    rank = F.row_number().over(Window.partitionBy(*key, "place").orderBy("order", "doc_id", "text_key"))
    own = (F.floor(F.col("copies") / F.col("n"))
           + F.when(F.col("before") + F.col("rank") <= F.col("copies") % F.col("n"), 1).otherwise(0))
    return (placed.withColumn("rank", rank).join(before, [*key, "place"], "left").join(targets, "source_key")
            .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(own).cast("long"))
            .select("doc_id", "text_key", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, total_share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """`docs` with every row as often as the mix takes it, with all its columns."""
    copies = (mix_sources(docs, total_share, most_copies).groupBy("doc_id", "text_key")
              .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
              .select(F.col("doc_id").alias("mix_id"), F.col("text_key").alias("mix_key"), "copies", "rows"))
    # The columns stay inside a struct, so that their names can't clash with those used here.
    row = docs.select(F.struct("*").alias("row"))
    joined = row.join(copies, (F.xxhash64("row.text") == F.col("mix_key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("mix_id")))
    # Repeated rows share their copies.
    place = F.row_number().over(Window.partitionBy("mix_key", "mix_id").orderBy("mix_key"))
    own = F.floor(F.col("copies") / F.col("rows")) + F.when(place <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    return (joined.select("row", own.cast("int").alias("times"))
            .where("times > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*"))
