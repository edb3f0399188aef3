"""The application's scratch directory under the cluster's shared checkpoint directory."""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from wickline.session import with_defaults
from wickline.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_scratch_paths: dict[tuple[str, str], str] = {}
_scratch_lock = Lock()
_shipped_to: set[str] = set()
_shipping_lock = Lock()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, made the context's checkpoint folder if it has none."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not runs_locally(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="wickline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def get_scratch_dir(spark: SparkSession) -> Location:
    """Get or create a shared scratch directory that is deleted when the application exits."""
    with _scratch_lock:
        root = checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _scratch_paths:
            _scratch_paths[cache_key] = (
                Location(spark, root).temporary_folder("wickline").path
            )
        return Location(spark, _scratch_paths[cache_key])


def resolve_output_dir(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output directory: ``path`` if given, otherwise a new scratch subdirectory."""
    return Location(spark, path) if path else get_scratch_dir(spark).fresh("job")


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    Use this for expensive results that are reused. Unlike a cache, the copy survives executor
    loss, and later reads benefit from column and partition pruning. It also helps on the smaller
    side of a join: Spark then knows its actual size before shuffling the other side, and
    broadcasts it only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _copy(rows, get_scratch_dir(rows.sparkSession).fresh("rows"), partition_by)


def _copy(
    rows: DataFrame, folder: Location, partition_by: str | None = None
) -> DataFrame:
    with with_defaults(folder.spark, PARQUET_SETTINGS):
        rows.write.parquet(folder.path, partitionBy=partition_by)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


class WorkingCopy(ExitStack):
    """A materialized DataFrame that is deleted when replaced or when its ``with`` block exits."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the current copy, then delete the old copy."""
        folder = get_scratch_dir(rows.sparkSession).fresh("rows")
        materialized_df = _copy(rows, folder)
        self.close()
        self.callback(folder.remove)
        return materialized_df


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_modules(child, f"{path}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{path}/{child.name}", child.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installation."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to:
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for path, source in _iter_modules(files("wickline"), "wickline"):
                archive.writestr(path, source)
        target = get_scratch_dir(spark) / "wickline-workers.zip"
        target.create_bytes(buffer.getvalue())
        sc.addPyFile(target.uri)
        _shipped_to.add(sc.applicationId)
