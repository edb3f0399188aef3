"""Tests that sliced windows and as-of joins match a single window per key while avoiding skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_values
from wickline.operators import series as slicing
from wickline.operators.asof import MATCH, first_after, last_until
from wickline.operators.series import (
    LENGTH,
    POSITION,
    SLICE,
    SLICE_ROWS_SETTING,
    Series,
    preceding_frame,
)

SLICE_ROWS = 2_000


def full_series_window():
    return Window.partitionBy("symbol").orderBy("ts", "seq")


@pytest.fixture
def rows(spark):
    """Yield skewed rows: two thirds share one symbol, and half of those share one timestamp."""
    spark.conf.set(SLICE_ROWS_SETTING, SLICE_ROWS)
    yield spark.range(30_000).selectExpr(
        "if(id % 3 = 0, string(id % 100), 'hot') AS symbol",
        "if(id % 3 = 1, 500, pmod(hash(id), 1000)) AS ts",
        "xxhash64(id) AS seq",
        "nullif(hash(id, 1) % 50, 0) AS value",
    )
    spark.conf.unset(SLICE_ROWS_SETTING)


def test_slice_size_is_bounded_with_skewed_timestamps(rows):
    series = Series.cut(rows)
    sizes_df = series.sliced(rows).groupBy(*series.slice_keys).count()
    assert sizes_df.agg(F.sum("count")).first()[0] == rows.count()
    assert sizes_df.agg(F.max("count")).first()[0] < 1.5 * SLICE_ROWS
    assert sizes_df.filter((F.col("symbol") != "hot") & (F.col(SLICE) > 0)).isEmpty()


def test_short_series_are_not_sliced(rows):
    assert not Series.cut(rows.filter("symbol != 'hot'")).is_cut
    assert not Series.cut(rows.limit(0)).is_cut


def test_slice_boundary_count_is_capped(rows, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 5)
    series = Series.cut(rows)
    assert 1 <= series.sliced(rows).agg(F.max(SLICE)).first()[0] <= 5


def test_lag_lead_and_row_numbers_span_slice_boundaries(rows):
    window_exprs = {
        "far": F.lag("seq", 19),
        "near": F.lag("seq"),
        "next": F.lead("seq"),
    }
    sliced_df = Series.cut(rows, lookback=19).numbered(rows, window_exprs)
    expected_df = rows.withColumns(
        {
            **{
                name: expr.over(full_series_window())
                for name, expr in window_exprs.items()
            },
            POSITION: F.row_number().over(full_series_window()) - 1,
            LENGTH: F.count("*").over(Window.partitionBy("symbol")),
        }
    )
    assert_same_rows(sliced_df.drop(SLICE), expected_df)


def test_running_aggregates_span_slice_boundaries(rows):
    series, value = Series.cut(rows), F.col("value")
    sparse_value = F.when(F.col("seq") % 4_000 == 0, F.struct("ts", "seq"))
    sliced_df = series.with_earlier(series.sliced(rows), "total", F.sum, value)
    sliced_df = series.with_earlier(sliced_df, "last_rare", F.max, sparse_value)
    sliced_df = series.with_later(sliced_df, "next_rare", F.min, sparse_value)
    descending_window = Window.partitionBy("symbol").orderBy(
        F.desc("ts"), F.desc("seq")
    )
    expected_df = rows.withColumns(
        {
            "total": F.sum(value).over(preceding_frame(full_series_window())),
            "last_rare": F.max(sparse_value).over(
                preceding_frame(full_series_window())
            ),
            "next_rare": F.min(sparse_value).over(preceding_frame(descending_window)),
        }
    )
    assert (
        sliced_df.drop(SLICE).orderBy("seq").collect()
        == expected_df.orderBy("seq").collect()
    )


def test_asof_joins_match_brute_force_search(spark, tiny_slices):
    rng = random.Random(3)
    lookups = [(rng.choice("aaab?"), rng.randrange(-5, 110), n) for n in range(300)]
    events = [(rng.choice("aaab!"), rng.randrange(10) ** 2, n) for n in range(120)]
    left_df = spark.createDataFrame(lookups, "key string, time int, row int")
    right_df = spark.createDataFrame(events, "key string, happened int, event int")

    def collect_matches(asof_join):
        joined_df = asof_join(
            left_df, right_df, ["key"], "time", F.struct("happened", "event")
        )
        return [
            match and tuple(match.values())
            for _, match in collect_sorted_values(joined_df, "row", MATCH)
        ]

    assert collect_matches(first_after) == [
        min((e[1:] for e in events if e[0] == key and e[1] > time), default=None)
        for key, time, _ in lookups
    ]
    assert collect_matches(last_until) == [
        max((e[1:] for e in events if e[0] == key and e[1] <= time), default=None)
        for key, time, _ in lookups
    ]
