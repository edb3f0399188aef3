"""Models and settings shared by the corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.packing import pack_documents
from wickline.llm.pii import SpanModel, fit_span_model
from wickline.llm.pii_examples import generate_examples
from wickline.llm.tables import read_documents, read_labels
from wickline.llm.tokenizing import get_tokenizer_path
from wickline.llm.toxicity import ToxicityModel, fit_toxicity_model

SOURCE_WEIGHTS = (1, 2, 3)


def span_model(spark: SparkSession) -> SpanModel:
    """Fit the PII span model on synthetic examples, for use on an unannotated corpus."""
    return fit_span_model(generate_examples(spark))


def is_held_out() -> Column:
    """Return a predicate for documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, holding out a third for testing."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out())
    return fit_toxicity_model(read_documents(spark, data_dir), train_labels)


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens.

    Returns one row per document segment, with a checksum of its token ids.
    """
    segments = pack_documents(
        documents, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, window=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return segments.select(
        "doc_id", "start", "length", checksum, *position_cols, "row_key", "ids"
    )
