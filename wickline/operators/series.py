"""Skew-resistant window functions over ordered series that are too large for one task.

``Window.partitionBy("symbol")`` sends a symbol's whole history to one task, and the largest
symbol may hold a third of all rows. A ``Series`` range-partitions long series into slices of
roughly equal row count and evaluates windows per slice. Results stay exact across boundaries:

* lag and lead use a short overlap that is replicated into the adjacent slice and dropped later;
* row positions and running aggregates use a table with one summary row per slice.

Boundaries are chosen from a sample, but they only affect load balancing, never results. They use
the full sort key, so they can also split bursts and duplicates that share a timestamp.
If no series needs splitting, the plan is a single ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.session import cached, estimate_size_bytes, evaluate_once
from wickline.storage.workspace import materialize

SLICE = "_slice"
POSITION = "position"
LENGTH = "length"

SLICE_ROWS_SETTING = "spark.wickline.sliceRows"
DEFAULT_SLICE_ROWS = 131_072

# Beyond this many boundaries, slices grow instead. This caps the size of everything broadcast or
# collected per series: the boundaries, the slice summaries and the sample used to pick boundaries.
MAX_CUTS = 131_072
SAMPLES_PER_SLICE = 256

# Assumed row size, used to skip sampling when a table's estimated size fits in one slice.
_ROW_BYTES = 48

_OWN = "_own"
_MARKS = "_marks"
_PASSED = "_passed"
_PLACE = "_place"

Aggregate = Callable[[Column], Column]

# Functions that merge two partial aggregates; null represents an empty input.
_COMBINE: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True)
class Series:
    """A partitioning of a table into one series per value of ``keys``, in ascending ``order``.

    Use ``Series.cut``, or construct it directly for series known to be short. Key and order
    columns must not be null. ``marks`` lists the boundaries of each long series, alternating
    between overlap starts and slice starts; ``most_marks`` is the length of the longest list.
    ``tasks`` sets the partition count for ``with_neighbours``, for workloads that are more
    expensive than their input size suggests.
    """

    keys: Sequence[str]
    order: Sequence[str]
    marks: DataFrame | None = None
    most_marks: int = 0
    tasks: int | None = None

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("ts", "seq"),
        lookback: int = 1,
        most_rows: int | None = None,
    ) -> Series:
        """Choose slice boundaries in one scan, for windows of up to ``lookback`` preceding rows.

        Every overlap spans ``lookback`` sampled rows, and therefore at least as many input rows.
        ``most_rows`` lowers the target slice size below the configured value.
        """
        configured_rows = df.sparkSession.conf.get(
            SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
        )
        slice_rows = max(int(configured_rows), lookback + 1)
        if estimate_size_bytes(df) <= slice_rows * _ROW_BYTES:
            return cls(keys, order)
        slice_rows = min(slice_rows, max(most_rows or slice_rows, lookback + 1))
        stride = min(slice_rows, max(SAMPLES_PER_SLICE, 4 * lookback))
        with cached(
            df.select(*keys, *order).sample(stride / slice_rows, seed=0)
        ) as sample:
            key_counts = sample.groupBy(*keys).count()
            sample_size, max_key_count = key_counts.agg(
                F.sum("count"), F.max("count")
            ).first()
            if not sample_size or max_key_count <= stride:
                return cls(keys, order)
            subsample = sample.sample(min(1.0, MAX_CUTS * stride / sample_size), seed=1)
            boundaries = materialize(
                _mark_slice_boundaries(subsample, keys, order, stride, lookback)
            )
        max_boundaries = boundaries.agg(F.max(F.size(_MARKS))).first()[0]
        return (
            cls(keys, order, boundaries, max_boundaries)
            if max_boundaries
            else cls(keys, order)
        )

    @property
    def is_cut(self) -> bool:
        return self.marks is not None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE]

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over the rows of one slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """The ordered window over the slices of one series. Requires one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's ``SLICE`` number, which increases in sort order within its series."""
        if not self.is_cut:
            return df.withColumn(SLICE, F.lit(0))
        located = evaluate_once(self._located(df), **{SLICE: F.shiftright(_PASSED, 1)})
        return located.select(*df.columns, SLICE)

    def of_long_series(self, df: DataFrame) -> DataFrame:
        """Filter to series that span multiple slices. Requires ``is_cut`` to be true."""
        return df.join(
            F.broadcast(self.marks.select(*self.keys)), list(self.keys), "left_semi"
        )

    def with_neighbours(
        self, df: DataFrame, window_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``SLICE`` and window functions that look up to ``lookback`` rows back or one ahead.

        Pass ``window_exprs`` without ``over``. ``df`` must hold the rows that were passed to
        ``cut``, and the sort key must be unique within each series.
        """
        window = self.within_slice
        columns = {name: expr.over(window) for name, expr in window_exprs.items()}
        overlapped = self._overlapped(df)
        if self.tasks:
            partition_keys = self.slice_keys if self.is_cut else self.keys
            overlapped = overlapped.repartition(self.tasks, *partition_keys)
        return overlapped.withColumns(columns).filter(_OWN).drop(_OWN)

    def numbered(
        self, df: DataFrame, window_exprs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add the ``with_neighbours`` columns, a zero-based ``POSITION`` and series ``LENGTH``."""
        window = self.within_slice
        own_row_count = F.count_if(_OWN)
        columns = {
            name: expr.over(window) for name, expr in (window_exprs or {}).items()
        }
        columns[POSITION] = own_row_count.over(preceding_frame(window))
        columns[LENGTH] = own_row_count.over(_unbounded_frame(window))
        slice_results = (
            self._overlapped(df).withColumns(columns).filter(_OWN).drop(_OWN)
        )
        if not self.is_cut:
            return slice_results
        slice_counts = (
            self.of_long_series(self.sliced(df)).groupBy(*self.slice_keys).count()
        )
        offsets = slice_counts.select(
            *self.slice_keys,
            F.sum("count").over(preceding_frame(self.across_slices)).alias("_offset"),
            F.sum("count").over(_unbounded_frame(self.across_slices)).alias("_total"),
        )
        return (
            slice_results.join(F.broadcast(offsets), self.slice_keys, "left")
            .withColumn(POSITION, F.col(POSITION) + F.coalesce("_offset", F.lit(0)))
            .withColumn(LENGTH, F.coalesce("_total", LENGTH))
            .select(*slice_results.columns)
        )

    def with_earlier(
        self, sliced: DataFrame, output_col: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add ``F.sum``, ``F.max`` or ``F.min`` of a value over all earlier rows of the series."""
        return self._running(sliced, output_col, aggregate, value, F.asc)

    def with_later(
        self, sliced: DataFrame, output_col: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add ``F.sum``, ``F.max`` or ``F.min`` of a value over all later rows of the series."""
        return self._running(sliced, output_col, aggregate, value, F.desc)

    def _running(
        self,
        sliced: DataFrame,
        output_col: str,
        aggregate: Aggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        row_window = Window.partitionBy(*self.slice_keys).orderBy(
            *map(direction, self.order)
        )
        slice_results = sliced.withColumn(
            output_col, aggregate(value).over(preceding_frame(row_window))
        )
        if not self.is_cut:
            return slice_results
        slice_window = Window.partitionBy(*self.keys).orderBy(direction(SLICE))
        prefix_aggs = (
            self.of_long_series(sliced)
            .groupBy(*self.slice_keys)
            .agg(aggregate(value).alias("_carried"))
            .withColumn(
                "_carried",
                aggregate(F.col("_carried")).over(preceding_frame(slice_window)),
            )
        )
        return (
            slice_results.join(F.broadcast(prefix_aggs), self.slice_keys, "left")
            .withColumn(
                output_col, _COMBINE[aggregate](F.col("_carried"), F.col(output_col))
            )
            .select(*slice_results.columns)
        )

    def _located(self, df: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row by binary search, one step per projection."""
        located = df.join(F.broadcast(self.marks), list(self.keys), "left").withColumns(
            {_PLACE: F.struct(*self.order), _PASSED: F.lit(0)}
        )
        for bit in reversed(range(self.most_marks.bit_length())):
            candidate_count = F.col(_PASSED) + (1 << bit)
            boundary_reached = F.get(_MARKS, candidate_count - 1) <= F.col(_PLACE)
            located = located.withColumn(
                _PASSED,
                F.when(boundary_reached, candidate_count).otherwise(F.col(_PASSED)),
            )
        return located

    def _overlapped(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices and replicate those near a boundary into the adjacent slice."""
        if not self.is_cut:
            return df.withColumns({SLICE: F.lit(0), _OWN: F.lit(True)})
        boundary_count = F.col(_PASSED)
        own_slice = F.shiftright(boundary_count, 1)
        in_overlap = boundary_count.bitwiseAND(1) == 1
        is_slice_start = F.get(_MARKS, boundary_count - 1) == F.col(_PLACE)
        target_slices = (
            F.when(in_overlap, F.array(own_slice, own_slice + 1))
            .when(is_slice_start, F.array(own_slice - 1, own_slice))
            .otherwise(F.array(own_slice))
        )
        replicated = self._located(df).select(
            *df.columns, _PASSED, F.explode(target_slices).alias(SLICE)
        )
        return replicated.withColumn(_OWN, F.col(SLICE) == own_slice).drop(_PASSED)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _mark_slice_boundaries(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stride: int,
    lookback: int,
) -> DataFrame:
    """Return the sorted slice and overlap boundaries of each series.

    A slice starts every ``stride`` sampled rows, and its overlap ``lookback`` sampled rows earlier.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    sort_key = F.struct(*order)
    ranked = sample.select(
        *keys,
        (F.row_number().over(window) - 1).alias("_rank"),
        F.array(F.lag(sort_key, lookback).over(window), sort_key).alias("_pair"),
    )
    boundaries = ranked.filter((F.col("_rank") > 0) & (F.col("_rank") % stride == 0))
    return boundaries.groupBy(*keys).agg(
        F.sort_array(F.flatten(F.collect_list("_pair"))).alias(_MARKS)
    )
