"""Prepare a corpus for training: filter, deduplicate, cut repeated passages and pack.

``run`` applies the stages in order. Each one's result is written as Parquet
to the shared checkpoint folder and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm import exact_dedup, packing, simhash_dedup, substring_dedup, toxicity
from skyboard.llm.common import may_be_in, read, staged, without


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents that score below ``threshold``; the model learns from the stored labels."""
    labels = read(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    rejected = staged(toxicity.score(docs, model).filter(F.col("score") >= threshold).select("doc_id"), "toxic")
    return without(docs, "doc_id", rejected)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return without(docs, "doc_id", staged(exact_dedup.exact_groups(docs).filter("not kept").select("doc_id"), "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 3-word SimHash fingerprints are linked at up to 3 bits."""
    groups = simhash_dedup.near_groups(docs, shingle=3, distance=3)
    return without(docs, "doc_id", staged(groups.filter("doc_id <> component_id").select("doc_id"), "near-copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 13 words and more that an earlier one has.

    Untouched documents keep their text as it is; those that have no words
    left are dropped.
    """
    cleaned = substring_dedup.remove_repeats(docs).filter("n_removed > 0")
    changed = staged(cleaned.select("doc_id", "kept_text"), "cut-documents")
    touched = may_be_in(spark, "doc_id", changed)
    text = F.coalesce("kept_text", "text")
    joined = docs.filter(touched).join(changed, "doc_id", "left").withColumns({"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.char_length("kept_text"))})
    return docs.filter(~touched).union(joined.filter("kept_text is null or kept_text <> ''").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
