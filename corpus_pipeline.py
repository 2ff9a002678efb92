"""Turns the documents table into packed training sequences, stage by stage.

Toxic documents and near duplicates go, repeated passages and personal data are taken out of the texts, and
what is left is packed. Each stage is written and read again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import near_duplicates, packing, personal_data, repeated_spans, toxicity
from ledgerline.llm.storage import kept
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose chance of being toxic is below 0.7."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that overlaps by 80 percent or more; rows without doc_id stay."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already, and count the characters anew."""
    return _counted(repeated_spans.without_repeated_passages(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    return _counted(personal_data.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the texts out in sequences of 4096 tokens, related documents side by side."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, keep_words=False)


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name)
    return docs
