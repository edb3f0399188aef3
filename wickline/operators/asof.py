"""Forward and backward as-of joins that match each row to the nearest event with the same key.

Rows and events are unioned into one sorted, sliced timeline, and a running aggregate propagates
the nearest event. No row-event pairs are built, so the cost is that of a sort regardless of how
dense either side is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import bucket_start
from wickline.operators.series import Series
from wickline.storage.workspace import materialize

MATCH = "match"


def _build_timeline(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event: Column
) -> tuple[Series, DataFrame]:
    """Union both sides into one series. Events sort first on ties; a hash salt limits skew."""
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    left_df = rows.select(*keys, F.col(time).alias("_time"), payload.alias("_row"))
    right_df = events.select(*keys, event.alias("_event"))
    event_time = F.col("_event")[right_df.schema["_event"].dataType.names[0]]
    timeline = left_df.unionByName(
        right_df.withColumn("_time", event_time), allowMissingColumns=True
    ).withColumns(
        {"_asks": F.col("_row").isNotNull(), "_tie": F.hash("_row", "_event")}
    )
    series = Series.cut(timeline, keys, ("_time", "_asks", "_tie"))
    return series, series.sliced(timeline)


def first_after(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event: Column
) -> DataFrame:
    """Add a ``MATCH`` column with the earliest event strictly after each row's ``time``, or null.

    ``event`` is a struct expression over ``events``. Its first field is the timestamp, and the
    remaining fields break ties. Join keys and timestamps must not be null.
    """
    series, timeline = _build_timeline(rows, events, keys, time, event)
    matched_df = series.with_later(timeline, MATCH, F.min, F.col("_event"))
    return matched_df.filter("_asks").select(*keys, "_row.*", MATCH)


def find_candidate_events(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event: Column
) -> DataFrame:
    """Prune events without changing ``first_after``'s result, returning them in column ``event``.

    If a key has no rows in a given day or hour, only the first event in that period can match.
    Each task prunes its events with a map-side aggregation before the shuffle.
    """
    keyed_events = events.select(*keys, event.alias("event"))
    event_time = F.col("event")[keyed_events.schema["event"].dataType.names[0]]
    min_row_time = F.timestamp_micros(
        F.lit(rows.agg(F.unix_micros(F.min(time))).first()[0] or 0)
    )
    row_hours = materialize(
        rows.groupBy(*keys, bucket_start(time, "1d").alias("_day")).agg(
            F.collect_set(bucket_start(time, "1h")).alias("_hours")
        )
    )
    hour = bucket_start(event_time, "1h")
    hour_has_rows = F.array_contains("_hours", hour)
    bucket = (
        F.when(hour_has_rows, event_time)
        .when(~hour_has_rows, hour)
        .otherwise(F.col("_day"))
    )
    return materialize(
        keyed_events.filter(event_time > min_row_time)
        .withColumn("_day", bucket_start(event_time, "1d"))
        .join(row_hours, [*keys, "_day"], "left")
        .groupBy(*keys, bucket.alias("_slot"))
        .agg(F.min("event").alias("event"))
        .drop("_slot")
    )


def last_until(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event: Column
) -> DataFrame:
    """Add ``MATCH`` with the latest event at or before each row's ``time``. See ``first_after``."""
    series, timeline = _build_timeline(rows, events, keys, time, event)
    matched_df = series.with_earlier(timeline, MATCH, F.max, F.col("_event"))
    return matched_df.filter("_asks").select(*keys, "_row.*", MATCH)
