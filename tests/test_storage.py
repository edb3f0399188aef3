"""Tests for atomic table commits and scratch storage in the shared checkpoint directory."""

from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_values
from wickline.operators.incremental import read_overlapping_rows
from wickline.session import with_defaults
from wickline.storage import table as tables_module
from wickline.storage import workspace
from wickline.storage.table import (
    Commit,
    CommitLog,
    KeyedTable,
    Table,
    json_table,
    open_table,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(f"VALUES {', '.join(map(str, pairs))}").toDF(
        "key", "value"
    )


def read_key_values(table: Table) -> list[tuple]:
    return collect_sorted_values(table.read(), "key", "value")


def test_replace_overwrites_rows_and_preserves_reader_snapshot(out, rows):
    Table(out).append(rows((1, "a")))
    Table(out).append(rows((2, "b")))
    snapshot_df = Table(out).read()
    Table(out).replace(snapshot_df.filter("key = 2"))
    assert read_key_values(Table(out)) == [(2, "b")]
    assert snapshot_df.count() == 2


def test_write_preserves_unrelated_files(out, rows):
    (out / "notes.txt").create_text("kept")
    Table(out).replace(rows((1, "a")))
    assert (out / "notes.txt").read_text() == "kept"


def test_failed_write_leaves_table_unchanged(out, rows):
    Table(out).replace(rows((1, "a")))
    failing_df = out.spark.range(100).select(
        "id", F.assert_true(F.col("id") < 99).cast("string")
    )
    with pytest.raises(PySparkException):
        Table(out).replace(failing_df.toDF("key", "value"))
    assert read_key_values(Table(out)) == [(1, "a")]


def test_labelled_append_is_idempotent_after_compaction(out, rows):
    Table(out).append(rows((1, "a")), "batch-0")
    Table(out).compact()
    retried_df = Table(out).append(rows((1, "other")), "batch-0")
    assert (
        read_key_values(Table(out))
        == collect_sorted_values(retried_df, "key", "value")
        == [(1, "a")]
    )


def test_reading_missing_table_raises(out):
    with pytest.raises(FileNotFoundError):
        Table(out).read()


def test_conflicting_commit_is_rejected(out):
    CommitLog(out).add(Commit("first", replaces=True), 0)
    with pytest.raises(FileExistsError):
        CommitLog(out).add(Commit("second", replaces=True), 0)


def test_commit_log_finds_latest_version_at_every_length(out):
    existing_log = CommitLog(out)
    for version in range(18):
        assert len(CommitLog(out)) == len(existing_log) == version
        CommitLog(out).add(Commit(str(version), replaces=version % 5 == 0), version)
    assert [commit.folder for commit in existing_log.current()] == ["15", "16", "17"]


def test_upsert_replaces_all_rows_for_matching_keys_only(out, rows):
    table = KeyedTable(out, ["key"])
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(rows((1, "e"), (4, "f")))
    table.upsert(rows((4, "g"), (3, "h"), (3, "i")))
    expected = [(1, "e"), (2, "c"), (3, "h"), (3, "i"), (4, "g")]
    assert read_key_values(table) == expected
    table.compact()
    assert read_key_values(table) == expected and len(table.folders()) == 1
    table.upsert(rows((4, "j")))
    assert read_key_values(table) == expected[:-1] + [(4, "j")]


def test_upsert_keeps_highest_precedence_row_regardless_of_write_order(out, rows):
    table = KeyedTable(out, ["key"], precedence=["value"])
    for batch in ([(1, "m"), (2, "m")], [(1, "a"), (2, "z")], [(1, "m")]):
        table.upsert(rows(*batch))
    assert read_key_values(table) == [(1, "m"), (2, "z")]


def test_open_table_detects_format_and_key(out, rows):
    for table in (KeyedTable(out / "keyed", ["key"]), json_table(out / "documents")):
        table.append(rows((1, "a")))
        table.append(rows((1, "b")))
        assert read_key_values(open_table(table.root)) == read_key_values(table)


def test_write_stores_timestamp_statistics_and_restores_session_config(spark, out):
    stored_df = Table(out).append(spark.sql("SELECT timestamp '2024-03-01' AS ts"))
    (file,) = stored_df.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert all(
        spark.conf.get(name, None) is None for name in workspace.PARQUET_SETTINGS
    )


def test_config_default_applies_until_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in first, second:
        stack.enter_context(with_defaults(spark, {"spark.made.up": "on"}))
    first.close()
    assert spark.conf.get("spark.made.up") == "on"
    second.close()
    assert spark.conf.get("spark.made.up", None) is None


def test_single_late_row_does_not_widen_batch_read_range(spark, out):
    daily_df = spark.range(400).select(
        "id", F.timestamp_seconds(F.col("id") * 86_400).alias("ts")
    )
    Table(out).append(daily_df)
    batch_df = daily_df.filter("id = 3 OR id >= 370")
    assert collect_sorted_values(
        read_overlapping_rows(Table(out, time="ts"), batch_df), "id"
    ) == collect_sorted_values(batch_df, "id")


def test_compaction_writes_files_with_disjoint_time_ranges(spark, out):
    table = Table(out, time="ts")
    for start in (0, 1):
        table.append(
            spark.range(start, 400, 2).select(F.timestamp_seconds("id").alias("ts"))
        )
    with with_defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.compact()
    file_ranges_df = (
        table.read().groupBy("_metadata.file_name").agg(F.min("ts"), F.max("ts"))
    )
    bounds = [
        ts
        for span in collect_sorted_values(file_ranges_df, "min(ts)", "max(ts)")
        for ts in span
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def make_daily_df(spark, days: range, value: str = "first"):
    df = spark.range(days.start, days.stop, numPartitions=1).withColumnRenamed(
        "id", "key"
    )
    return df.withColumns(
        {"value": F.lit(value), "ts": F.timestamp_seconds(df.key * 86_400)}
    )


def test_compaction_rewrites_only_files_in_updated_time_ranges(spark, out, monkeypatch):
    monkeypatch.setattr(tables_module, "_MIN_FILE_ROWS", 1)
    table = KeyedTable(out, ["key"], time="ts")
    for start in (0, 10, 20):
        table.upsert(make_daily_df(spark, range(start, start + 10)))
        table.compact()
    files_before = set(table.read().inputFiles())
    table.upsert(make_daily_df(spark, range(12, 13), "second"))
    table.compact()
    assert (
        len(files_before) == 3
        and len(files_before & set(table.read().inputFiles())) == 2
    )
    assert read_key_values(table) == [
        (n, "second" if n == 12 else "first") for n in range(30)
    ]


def test_batch_reads_bounded_number_of_files_after_2000_commits(spark, out):
    table = KeyedTable(out, ["key"], time="ts", private=True)
    log = CommitLog(out)
    table.upsert(make_daily_df(spark, range(1)))
    table.compact()
    # The fake history references nonexistent directories, so reading any of them would fail.
    (compaction_commit,) = log.current()
    fake_history = [
        [-day, -day, 1, f"made-up-{day}/part"] for day in range(2000, 0, -1)
    ]
    for version in range(2, 1998):
        (Path(out.path) / f"_commits/{version:010d}.json").write_text("never read")
    log.add(Commit("made-up-write", replaces=False), 1998)
    log.add(
        replace(compaction_commit, settled=fake_history + compaction_commit.settled),
        1999,
    )
    for day in range(1, 21):
        table.upsert(
            make_daily_df(spark, range(day - 1, day + 1), str(day)), f"batch-{day}"
        )
        overlapping_df = read_overlapping_rows(
            table, make_daily_df(spark, range(day + 1))
        )
        assert (
            len(overlapping_df.inputFiles()) <= tables_module.MAX_UNCOMPACTED_WRITES + 1
        )
    assert collect_sorted_values(overlapping_df, "key", "value") == [
        (n, str(min(n + 1, 20))) for n in range(21)
    ]
    assert len(out.names()) < 20


def test_remove_rejects_directories_not_named_by_application(out):
    (out / "given").make_folder()
    with pytest.raises(PermissionError):
        (out / "given").remove()


def test_materialize_writes_to_session_checkpoint_dir(spark, rows):
    root = workspace.checkpoint_root(spark).removeprefix("file:")
    files = workspace.materialize(rows((1, "a"))).inputFiles()
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(root) for file in files
    )


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.made.up.setting")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_scratch_dir(spark)
