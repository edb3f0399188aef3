"""Jobs that run each corpus operator on its full input table with production settings.

These jobs report lengths and checksums in place of text or token ids, so that two runs can be
compared cheaply. Call the operators directly to get the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.jaccard import jaccard_join
from wickline.llm.licenses import with_licenses
from wickline.llm.mixing import cycling_weights, mix_sources
from wickline.llm.neighbours import nearest_neighbours
from wickline.llm.pii import with_personal_data
from wickline.llm.pii_candidates import RULE_BASED_KINDS
from wickline.llm.pivot_search import top_inner_products
from wickline.llm.production import (
    SOURCE_WEIGHTS,
    is_held_out,
    pack,
    span_model,
    toxicity_model,
)
from wickline.llm.repeats import remove_duplicate_substrings
from wickline.llm.tables import read_documents, read_embeddings
from wickline.llm.token_files import read_token_files, write_token_files
from wickline.llm.tokenizing import get_tokenizer_path
from wickline.llm.toxicity import TOXICITY_THRESHOLD, with_toxicity
from wickline.storage.workspace import resolve_output_dir


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: rule-based counts, a hash of ``certain`` spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    annotated = with_personal_data(read_documents(spark, data_dir), span_model(spark))
    return annotated.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in RULE_BASED_KINDS],
        F.sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def coded_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token files, read them back and summarize each document."""
    path = resolve_output_dir(spark, output_dir).path
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_path, end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each segment."""
    return pack(read_documents(spark, data_dir)).drop("row_key", "ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = with_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for exact substring deduplication with a 100-byte window."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    documents = read_documents(spark, data_dir)
    return jaccard_join(documents, n_words=3, similarity=0.9, count_links=False)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and the names of all detected licenses."""
    best_match = F.get("licenses", 0)
    return with_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        *[best_match[name].alias(name) for name in ("license", "category", "dice")],
        F.array_join("licenses.license", ",").alias("all_licenses"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors in steps of 1/64 and find the top 20 inner products for every 20th one."""
    scaled = F.transform("embedding", lambda x: 64 * x.cast("double"))
    # Spark's floor would turn NaN and infinity into ordinary integers.
    quantized = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2**62, F.floor(x)).otherwise(x)
    )
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantized.alias("embedding")
    )
    top_k = top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
    return top_k.withColumn("score", F.col("score").try_cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled per document, with source weights cycling through 1, 2, 3."""
    mixed = mix_sources(
        read_documents(spark, data_dir), cycling_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", sampled_words)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector using multi-probe LSH."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)
