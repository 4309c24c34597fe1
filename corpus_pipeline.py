"""From raw documents to packed training sequences, in five stages.

Toxic documents are removed, one document of each near-duplicate group stays,
secrets are masked, sources are mixed to their target weights, and what is
left is packed into sequences.  Each stage takes (spark, docs, tables_dir) and
returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.encoding import tokenizer_file
from adtally.llm.minhash_dedup import one_per_group
from adtally.llm.mixing import mixed_documents
from adtally.llm.packing import pack_documents
from adtally.llm.secret_scan import mask_secrets
from adtally.llm.storage import Scratch, read_table
from adtally.llm.toxicity import fit_toxicity, without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the `labels` table does not find toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return one_per_group(docs)


def mask_document_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets masked and their length brought up to date."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its target share of words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_document_secrets),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, each on the written result of the one before."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, tables_dir), name)
    return docs
