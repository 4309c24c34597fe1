"""Token counts of documents through a cache keyed by content digest.

The cache is a Parquet table shared by all runs with a tokenizer: one row per
distinct text, by the digest of its normalised content and of the tokenizer
file.  A run joins its documents to the cache, encodes each distinct text that
is missing once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adtally.llm.encoding import piece_counts
from adtally.llm.storage import Scratch

CACHE = "tokenizer string, digest binary, n_tokens long"


def read_cache(docs: DataFrame, cache_dir: str) -> DataFrame:
    """The cache table; empty if nothing was written yet."""
    try:
        return docs.sparkSession.read.schema(CACHE).parquet(cache_dir)
    except AnalysisException:
        return docs.sparkSession.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, max_tokens: int = 4096) -> DataFrame:
    """Tokens of every whole text (columns doc_id, text; others are ignored).

    Returns doc_id, n_bytes (UTF-8), n_tokens (without begin, end or added
    special tokens) and over_limit (n_tokens > max_tokens).  A null text counts
    as empty, which is the only normalisation: the tokenizer keeps every other
    difference between texts.  Runs that fill the cache at the same time may
    store a text twice, with equal counts, which readers merge.
    """
    scratch = Scratch(docs.sparkSession, "token-counts")
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    known = read_cache(docs, cache_dir).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counts(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * batch.num_rows, pa.string()), batch.column("digest"),
                 pa.array(counter.count(batch.column("text").to_pylist()), pa.int64())],
                ["tokenizer", "digest", "n_tokens"])

    # dropDuplicates keeps one text per digest and task before the shuffle, so copies don't meet in one place.
    misses = keyed.select("digest", "text").join(known, "digest", "left_anti").dropDuplicates(["digest"])
    fresh = scratch.write(misses.mapInArrow(count, CACHE), "counts")
    counts = known.union(fresh.select("digest", "n_tokens")).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    result = scratch.write(
        keyed.select("doc_id", "n_bytes", "digest").join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")), "result")
    fresh.write.mode("append").parquet(cache_dir)
    return result
