"""The text operators applied to whole tables of a data folder, each returning one row per document or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    alignment, interpolated_lm, language_id, licenses, manifest, near_duplicates, packing, partition_search,
    personal_data, pieces, repeated_spans, toxicity, tree_search, vectors,
)
from ledgerline.llm.text import id_remainder
from ledgerline.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a toxic label for every document; a third of the labels is held out to measure it."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document represents it."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without repeated passages: what stays of its text, and the code points removed."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = repeated_spans.without_repeated_passages(documents.select("doc_id", "text", F.length("text").alias("before")))
    return cleaned.select("doc_id", "text", (F.col("before") - F.length("text")).alias("n_removed"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact forms, and all spans found."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def written(kind: str, exact_only: bool):
        spans = F.filter(kind, lambda span: span["exact"] == 1) if exact_only else F.col(kind)
        return F.transform(spans, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    exact = {kind: written(kind, True) for kind in personal_data.KINDS}
    every = [written(kind, False) for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *[F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in exact.items()],
        F.sha2(F.array_join(F.concat(*exact.values()), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*every), ",").alias("spans"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the known languages is held out to measure it."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))


def exact_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, components as whole 256ths."""
    whole = _embeddings(spark, data_dir).where(vectors.usable(F.col("vector"))).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).try_cast("long")))
    return tree_search.largest_products(whole, whole.where("vec_id % 50 = 0"), count=5)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest of all embeddings for every twentieth one, found over learned partitions."""
    table = _embeddings(spark, data_dir)
    return partition_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), count=20)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), model)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them; the rest is held out to measure it."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    found = interpolated_lm.score_texts(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def record_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle root over all documents by source, and whether each document's proof leads there.

    Half of the documents are checked as if their line breaks had been lost, which their proofs must show.
    """
    documents = read_table(spark, data_dir, "documents")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(id_remainder(F.col("doc_id"), 2) == 0, manifest.record_digest(*columns, F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = documents.select("doc_id", "source", manifest.record_digest(*columns, F.col("text")).alias("leaf"), altered.alias("altered"))
    proved = manifest.manifest(leaves, group="source", order="doc_id", leaf="leaf", keep=["doc_id", "altered"])
    found = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
                          manifest.folded(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of four exact phrases and the confidence of the best notice."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"), LICENSE_PHRASES)
    exact, labels = F.col("phrases.label"), F.concat("phrases.label", "detections.label")
    confidence = F.greatest(F.array_max("detections.confidence"), F.when(F.size("phrases") > 0, 0.7), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), F.array_join(F.array_sort(F.array_distinct(exact)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"), confidence.alias("score"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a SentencePiece model line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", *alignment.NUMBERS, digest.alias("groups_sha256"))
