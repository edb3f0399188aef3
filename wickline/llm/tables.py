"""Readers for the corpus tables, each stored as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.tables import spread, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file is repartitioned across the cores, since one task would read all of it.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return spread(documents) if len(documents.inputFiles()) == 1 else documents


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``, a numeric array."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
