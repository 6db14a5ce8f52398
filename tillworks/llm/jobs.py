"""Jobs that run each operator with production settings on the tables in a corpus directory.

The directory contains the Parquet tables `documents` (doc_id, text, source, ...), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding, label) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillworks.llm.frames import checkpoint_and_cleanup
from tillworks.llm.hyperplanes import cluster_embeddings
from tillworks.llm.jaccard import cluster_by_jaccard
from tillworks.llm.mixing import cyclic_weights, mix_sources, count_sampled_tokens
from tillworks.llm.neighbours import build_index, find_nearest_neighbours
from tillworks.llm.pieces import load_vocabulary, with_decoded, with_pieces
from tillworks.llm.pii import fit_span_classifier, with_pii_spans
from tillworks.llm.pii_rules import PII_TYPES
from tillworks.llm.quality import (
    fit_quality_model,
    with_quality_score,
    with_text_statistics,
)
from tillworks.llm.quotations import build_chat_transcripts, link_replies
from tillworks.llm.repeats import remove_duplicate_substrings
from tillworks.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    with_toxicity_score,
)

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout split, whose labels are never trained on. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", col(label_col).alias("label"))
        .filter(~is_held_out())
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes to the original text."""
    vocabulary = load_vocabulary()
    return with_decoded(
        with_pieces(_read_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "piece_ids",
        coalesce(array_size("piece_ids"), lit(0)).cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_by_jaccard(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    ).drop("text_hash", "leads")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat transcript for each conversation, in reply order and with quoted text removed."""
    return build_chat_transcripts(
        link_replies(read_corpus_table(spark, data_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes; return per-document counts and a hash of the remaining text."""
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a hash of those flagged `certain`."""
    texts = _read_texts(spark, data_dir)
    certain_spans = F.filter("personal_data", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_pii_spans(texts, fit_span_classifier(texts)).select(
        "doc_id",
        *[
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in PII_TYPES
            if pii_type.certain
        ],
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens sampled from each document for a mix the same size as the corpus."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return count_sampled_tokens(mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model and score each document."""
    return _to_predictions(
        with_toxicity_score(
            _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
        ),
        "toxicity",
        TOXICITY_THRESHOLD,
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.93, and flag one to keep per cluster."""
    clusters = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and predict the probability that each document is high-quality prose."""
    features = checkpoint_and_cleanup(
        with_text_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    labels = (
        read_training_labels(spark, data_dir, "quality")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return _to_predictions(
        with_quality_score(
            features, fit_quality_model(features.join(labels, "doc_id"))
        ),
        "quality",
        QUALITY_THRESHOLD,
    )


JOBS = {
    job.__name__: job
    for job in (
        sampled_pieces,
        similar_documents,
        nearest_embeddings,
        conversation_transcripts,
        repeated_passages,
        personal_data_spans,
        source_mix,
        toxicity_scores,
        duplicate_embeddings,
        quality_scores,
    )
}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _to_predictions(
    scored_docs: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    )
