"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.session import with_defaults
from wickline.storage.workspace import materialize, ship_library

# Row limit for broadcasting a narrow table (a few numeric columns). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000

# By default, Parquet checks its buffer size only after 100 rows.
LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# A materialized table is never recomputed, so its upstream shuffle files can be deleted right away.
WRITE_CONF = LARGE_ROW_OPTIONS | {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

DOCUMENT_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[object]


def document_key() -> Column:
    """Return a key that identifies a document and sorts by ``doc_id`` (nulls last), then text hash."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.isNull(), doc_id, F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def save(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``df`` to the shared scratch directory and reading it back."""
    with with_defaults(df.sparkSession, WRITE_CONF):
        return materialize(df)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the broadcast limit."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def bounded_sample(
    df: DataFrame, hash_col: Column, size: int, n_rows: int
) -> DataFrame:
    """Return the ``size`` rows with the smallest ``hash_col``, a 64-bit hash, in ascending order.

    The ``n_rows`` input rows are first filtered map-side to a small multiple of ``size``.
    """
    fraction = (2 * size + 100) / max(n_rows, 1)
    candidates = (
        df if fraction >= 1 else df.where(hash_col < int(fraction * 2**64) - 2**63)
    )
    return candidates.orderBy(hash_col).limit(size)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame without the Python worker that ``createDataFrame`` needs."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def sql_let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, then ``body`` with all of them in scope.

    Catalyst would otherwise re-evaluate an expression inside a lambda for every array element.
    Bindings shadow columns of the same name, so they cannot conflict with them.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
