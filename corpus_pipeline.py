"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage consumes the previous stage's output. All stages except the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit

from tillworks.llm.jaccard import drop_near_duplicates
from tillworks.llm.jobs import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_toxicity_model,
)
from tillworks.llm.mixing import cyclic_weights, mix_sources, materialize_documents
from tillworks.llm.pieces import load_vocabulary, with_pieces
from tillworks.llm.pii import fit_span_classifier, redact
from tillworks.llm.toxicity import drop_toxic
from tillworks.sources.filesystem import OwnedFolder
from tillworks.sources.scratch import new_scratch_path, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. No-op if there are no labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Preserves all rows and null text."""
    redacted_df = redact(docs, fit_span_classifier(docs))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Drops documents with no words."""
    return materialize_documents(
        mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `piece_ids` and their count, `n_pieces`. Segmentation sampling is seeded by document ID."""
    encoded_df = with_pieces(docs, load_vocabulary())
    return encoded_df.withColumn(
        "n_pieces", coalesce(array_size("piece_ids"), lit(0)).cast("long")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage writes its output as Parquet to the shared checkpoint directory for the next stage to read.
    After each write, the stage's scratch tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        checkpoint = OwnedFolder(spark, path)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{path}/docs")
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.parquet(f"{path}/docs")
        previous_checkpoint = checkpoint
    return docs
