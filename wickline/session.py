"""Spark session settings, and helpers that control when and how often Spark evaluates a plan."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Required for correct results: dates and hours use UTC, and duplicate JSON keys use the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# For sessions created by the library: disable the Spark UI and call-site capture during plan
# construction, and share the codegen cache across a job's queries.
APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8

_default_users: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_defaults_lock = Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(app_name: str = "wickline") -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    builder = SparkSession.builder.appName(app_name).config(map=APPLICATION_SETTINGS)
    return configure(builder.getOrCreate())


@contextmanager
def with_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply defaults for settings the user has not set, for the duration of a ``with`` block.

    Blocks may overlap, even across threads; a setting is unset when the last block using it exits.
    """
    with _defaults_lock:
        ref_counts = _default_users.setdefault(spark, Counter())
        applied = [
            name
            for name in settings
            if ref_counts[name] or spark.conf.get(name, None) is None
        ]
        for name in applied:
            if not ref_counts[name]:
                spark.conf.set(name, settings[name])
        ref_counts.update(applied)
    try:
        yield
    finally:
        with _defaults_lock:
            ref_counts.subtract(applied)
            for name in applied:
                if not ref_counts[name]:
                    spark.conf.unset(name)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, however often it is used.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a JSON string once per predicate. Emitting the columns from a generator prevents this inlining.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which it also uses to choose join strategies."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fingerprint(rows: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    hashes = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast("decimal(28)")
    return F.concat_ws(":", F.count("*"), F.sum(hashes))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
