"""Prune scans of a large table to the time ranges covered by a batch."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import bucket_start

MAX_SPANS = 16


@dataclass(frozen=True)
class TimeSpans:
    """A small set of closed intervals, in epoch microseconds, covering a batch's timestamps.

    With a single interval, one candle arriving weeks late would force a scan of weeks of data.
    """

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> TimeSpans:
        """Compute each day's time range, then merge ranges across all but the largest gaps."""
        micros = F.unix_micros(time_col)
        bounds_df = (
            df.groupBy(bucket_start(time_col, "1d"))
            .agg(F.min(micros), F.max(micros))
            .dropna()
        )
        day_ranges = sorted((start, end) for _, start, end in bounds_df.collect())
        split_indices = nlargest(
            MAX_SPANS - 1,
            range(1, len(day_ranges)),
            lambda i: day_ranges[i][0] - day_ranges[i - 1][1],
        )
        boundaries = sorted({0, *split_indices, len(day_ranges)})
        return cls(
            tuple(
                (day_ranges[i][0], day_ranges[j - 1][1])
                for i, j in zip(boundaries, boundaries[1:])
            )
        )

    def widened(self, earlier: int = 0, later: int = 0) -> TimeSpans:
        return TimeSpans(
            tuple((start - earlier, end + later) for start, end in self.spans)
        )

    def meet(self, range_start: int, range_end: int) -> bool:
        """Return whether any span overlaps the given closed interval."""
        return any(
            start <= range_end and range_start <= end for start, end in self.spans
        )

    def hold(self, time_col: str) -> Column:
        """Build a filter predicate for the spans, allowing scans to skip other row groups."""

        def is_in_span(*bounds: int) -> Column:
            return F.col(time_col).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )

        return reduce(
            operator.or_, (is_in_span(*span) for span in self.spans), F.lit(False)
        )
