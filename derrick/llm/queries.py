"""The text operators applied to the tables of a corpus folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.llm import alignment, jaccard, lattice, packing, quality, repeats, secrets, tokens, topk, vectors, warc
from derrick.sources.lake import new_run_dir


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Every page archived as a WARC record and read back by its offset."""
    return warc.archive_pages(spark.read.parquet(f"{corpus}/pages.parquet"), new_run_dir(spark, "warc"))


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """The quality score of every document, from the labelled ones outside the held-out fold."""
    return quality.quality_scores(
        spark.read.parquet(f"{corpus}/documents.parquet"), spark.read.parquet(f"{corpus}/labels.parquet")
    )


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document with its group of near copies: five-word n-grams, similarity of 80 % or more."""
    return jaccard.near_duplicates(spark.read.parquet(f"{corpus}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, corpus: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that repeat in the corpus."""
    documents = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text")
    return repeats.without_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    embeddings = spark.read.parquet(f"{corpus}/embeddings.parquet")
    return topk.top_k(embeddings, embeddings.where("vec_id % 50 = 0"), 5)


def document_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Words and greedy word pieces of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.token_counts(spark.read.parquet(f"{corpus}/documents.parquet"), pieces)


def near_duplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Every vector with its links to others of cosine 0.9 or more, and its group."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{corpus}/embeddings.parquet"), 0.9)


def packed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's place in training sequences of 8192 bytes, none of which holds two near copies."""
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    documents = documents.withColumns({"n_bytes": F.octet_length("text"), "copy": F.xxhash64("text")})
    grouped = jaccard.grouped_documents(documents, ["source", "n_bytes", "copy"])
    return packing.pack(grouped, 8192, F.col("n_bytes"), F.coalesce("component", "copy"))


def encoded_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """The piece ids of every document, and the digest of the text that they decode to."""
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    pieces = lattice.read_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return lattice.decode(lattice.encode(documents, pieces), pieces).select(
        "doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256")
    )


def aligned_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its word pieces, with the files in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(
        spark.read.parquet(f"{corpus}/documents.parquet"),
        alignment.read_byte_vocabulary(os.path.join(folder, "byte_bpe_50k.json")),
        alignment.read_piece_model(os.path.join(folder, "piece_bpe_32k.model")),
    )


def document_secrets(spark: SparkSession, corpus: str) -> DataFrame:
    """The credentials in every document, by patterns and by the formats learned from what the patterns find."""
    return secrets.find_secrets(spark.read.parquet(f"{corpus}/documents.parquet"))
