"""The training-data operators as jobs over a folder of tables, with production parameters.

Each job takes a SparkSession and the folder that holds the tables as
`<name>.parquet`, reads its whole table and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.chunk_dedup import repeated_passages
from adtally.llm.collocations import mine_collocations
from adtally.llm.encoding import tokenizer_file
from adtally.llm.language_id import fit_languages, identify_languages
from adtally.llm.language_model import score_documents
from adtally.llm.minhash_dedup import near_duplicates
from adtally.llm.mixing import mix_sources
from adtally.llm.nearest import nearest_neighbours
from adtally.llm.packing import pack_documents
from adtally.llm.ranked_search import ranked_search
from adtally.llm.secret_scan import scan_secrets
from adtally.llm.storage import Scratch, read_table
from adtally.llm.token_counts import count_tokens
from adtally.llm.toxicity import fit_toxicity, score_toxicity
from adtally.llm.vector_dedup import near_duplicate_vectors


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ids."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model that learns from six sevenths of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random-looking strings in every document."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, through a digest cache that starts empty."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                        f"{Scratch(spark, 'token-cache').root}/counts")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that repeat earlier text, and where the kept occurrence stands."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document so that sources meet their targets."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("text_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose parts belong together most."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, by their terms."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
