"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, sf_dir) that works on all documents its predecessor kept. Its result is written
as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.llm import jaccard, packing, quality, repeats
from derrick.llm.common import materialised

#: Documents that score below this are dropped.
QUALITY_THRESHOLD = 0.3
#: Bytes of a training sequence.
SEQUENCE_BYTES = 8192
#: Passages of so many words are cut where they repeat.
REPEATED_WORDS = 51


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled ones among ``docs``."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.with_quality(docs.select(F.struct("*").alias("row"), "text"), model, "score")
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest doc_id; any id goes before none.

    Rows with the same id, or none, and the same text are one document.
    """
    rows = jaccard.grouped_documents(docs, ())
    rows = rows.groupBy(F.coalesce("component", "row_key").alias("component"), "doc_id", "row_key").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "n"))
    kept = rows.groupBy("component").agg(first.alias("one")).select(F.col("one.row_key").alias("key"), "one.n").distinct()
    kept = materialised(kept, "kept-rows")
    keyed = docs.select(F.struct("*").alias("row"), jaccard.row_key().alias("key"))
    out, repeated = keyed.join(kept.where("n = 1"), "key", "left_semi"), kept.where("n > 1")
    if not repeated.isEmpty():
        out = out.unionAll(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return out.select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that repeat anywhere out of the texts; every document stays."""
    cut = repeats.without_repeats(docs.select(F.struct("*").alias("row"), "text"), words=REPEATED_WORDS)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training sequences; none holds two documents of one source."""
    return packing.pack(docs, SEQUENCE_BYTES)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialised(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
