"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input data directory.
Every stage except the last preserves its input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import production
from wickline.llm.frames import save
from wickline.llm.jaccard import drop_near_duplicates
from wickline.llm.mixing import cycling_weights, mix_sources, repeat_copies
from wickline.llm.pii import redact_personal_data
from wickline.llm.tables import read_documents
from wickline.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, production.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, similarity=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` if present."""
    redacted = redact_personal_data(docs, production.span_model(spark))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep their ``doc_id``."""
    nested = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    mixed = mix_sources(nested, cycling_weights(production.SOURCE_WEIGHTS))
    return repeat_copies(mixed.select("document", "copies")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and copies into sequences, returning chunks with IDs and positions."""
    return production.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
