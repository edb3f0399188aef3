"""Builders for small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "Ünïcödé 日本語 😀 text",
    "x" * 3000,
    "ab " * 500,
]

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node row key size draw stratum start length task count ids body bytes span spans score rank "
    "words licenses root home rate copies cut target cell block repeat col i m t"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words, a few of which occur frequently."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe an el is or um éa ch".split()
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words in the text."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from rows of ``doc_id``, ``text`` and optional ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
