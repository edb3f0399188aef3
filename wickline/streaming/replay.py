"""Replay an archived table through a streaming job in batches, in arrival order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.statistics import quantiles
from wickline.session import fingerprint
from wickline.sources.tables import spread
from wickline.sources.topic import Inbox
from wickline.storage.files import Location
from wickline.streaming.job import StreamJob

ROWS_PER_CORE_SETTING = "spark.wickline.replayRowsPerCore"
DEFAULT_ROWS_PER_CORE = 1_000_000


class ArchiveChanged(RuntimeError):
    """Raised when a replay is resumed with a different archive than it started with."""


def assign_batch_number(
    archive: DataFrame, row_count: int, arrival: Column, min_batches: int
) -> Column:
    """Return a column that assigns rows to roughly equal batches sized to fit the cluster."""
    spark = archive.sparkSession
    rows_per_core = int(
        spark.conf.get(ROWS_PER_CORE_SETTING, str(DEFAULT_ROWS_PER_CORE))
    )
    max_batch_rows = rows_per_core * spark.sparkContext.defaultParallelism
    num_batches = max(min_batches, math.ceil(row_count / max_batch_rows))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = probabilities and archive.agg(quantiles(arrival, probabilities)).first()[0]
    return (
        F.size(F.filter(F.lit(bounds), lambda bound: bound < arrival))
        if bounds
        else F.lit(0)
    )


class ReplayFeed:
    """Stages an archive once, then delivers it to a stream one batch at a time.

    ``arrival`` is a numeric column that increases in arrival order. A feed recreated on the same
    directory resumes with the batches that have not been delivered yet.
    """

    def __init__(
        self, archive: DataFrame, arrival: Column, folder: Location, min_batches: int
    ):
        self._inbox = Inbox(folder)
        self._staged = folder / "staged"
        row_count, checksum = archive.agg(F.count("*"), fingerprint(archive)).first()
        if not self._staged.exists():
            batch_id = assign_batch_number(archive, row_count, arrival, min_batches)
            batched_df = spread(archive).withColumn("batch", batch_id)
            temp_dir = folder.fresh("rows")
            batched_df.write.parquet(temp_dir.path, partitionBy="batch")
            (temp_dir / "_fingerprint").create_text(checksum)
            temp_dir.move_to(self._staged)
        elif (self._staged / "_fingerprint").read_text() != checksum:
            raise ArchiveChanged(
                f"{folder} replays an archive of other rows; use a new folder"
            )
        staged_ids = [
            name.partition("=")[2] for name in self._staged.names() if "=" in name
        ]
        self._waiting = sorted(map(int, staged_ids))
        if not self._waiting:
            self._inbox.deliver(archive.filter(F.lit(False)), "nothing")
        self.stream = self._inbox.stream(archive.schema)

    def __len__(self) -> int:
        return len(self._waiting)

    def advance(self) -> None:
        """Deliver the next pending batch, if any."""
        if self._waiting:
            batch_id = self._waiting.pop(0)
            self._inbox.take(self._staged / f"batch={batch_id}", f"batch-{batch_id}")


def replay(job: StreamJob, *feeds: ReplayFeed) -> DataFrame:
    """Run a job until its feeds are exhausted and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, so it never
    reads a partially delivered batch.
    """
    for _ in range(max(1, *map(len, feeds))):
        for feed in feeds:
            feed.advance()
        job.catch_up(*[feed.stream for feed in feeds])
    return job.result()
