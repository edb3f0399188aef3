"""Combine an incremental batch with a large stored table while minimizing the data scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.storage.spans import TimeSpans
from wickline.storage.table import KeyedTable, Table


def read_overlapping_rows(table: Table, df: DataFrame) -> DataFrame:
    """Read a subset of the table containing at least the rows whose timestamp occurs in ``df``."""
    return table.read(TimeSpans.of(df, table.time))


def filter_new_rows(df: DataFrame, table: Table, keys: list[str]) -> DataFrame:
    """Return rows not yet in the table. Rows with equal ``keys`` must have equal timestamps."""
    if not table.exists():
        return df
    return df.join(read_overlapping_rows(table, df), keys, "left_anti").select(
        *df.columns
    )


def union_stored_totals(totals: DataFrame, table: KeyedTable) -> DataFrame:
    """Union a batch's totals with the stored totals for the same keys, ready to be merged."""
    if not table.exists():
        return totals
    keys_df = totals.select(*table.key).distinct()
    return totals.unionByName(table.read(TimeSpans.of(totals, table.time), keys_df))
