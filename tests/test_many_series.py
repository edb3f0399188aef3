"""Test writing and reading CSV history that consists of many short series."""

from pathlib import Path

import pytest

from tests.building import timestamp_at, make_candle, csv_text, make_wave_series
from wickline.settings import CsvFormat
from wickline.sources import history_csv
from wickline.sources.history_csv import CsvExport, parse_history
from wickline.sources.tables import read_usable_candles
from wickline.storage.files import Location


def export_and_read_files(
    root: Location, candles_df, dialect: CsvFormat, pattern: str
) -> list[tuple[str, bytes]]:
    export = CsvExport(root, dialect)
    export.write(candles_df)
    (folder,) = export.table.folders()
    return [
        (file.parent.name, file.read_bytes())
        for file in sorted(Path(folder).glob(pattern))
    ]


@pytest.mark.parametrize(
    "dialect",
    [
        CsvFormat(),
        CsvFormat("utf-16", ";", "'"),
        CsvFormat("utf-32"),
        CsvFormat("iso-8859-1", "o"),
    ],
)
def test_export_to_mounted_path_matches_spark_csv_output_without_extra_files(
    spark, tables, out, monkeypatch, dialect
):
    symbols = ["A"] * 5 + [' "B", b; ', "C's", "É€"]
    data = tables(
        candles=[
            make_candle(n, timestamp_at(n), 1e-7 + n, symbol)
            for n, symbol in enumerate(symbols)
        ]
    )
    candles_df = read_usable_candles(spark, data)
    monkeypatch.setattr(history_csv, "MAX_LINES_PER_FILE", 2)
    all_files = export_and_read_files(out / "with space", candles_df, dialect, "*/*")
    monkeypatch.setattr(Location, "mounted_path", None, raising=False)
    assert all_files == export_and_read_files(
        out / "remote", candles_df, dialect, "*/*.csv"
    )
    assert len(all_files) == 6


def test_small_files_are_read_by_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for file_index in range(100 * parallelism):
        (tmp_path / f"{file_index}.csv").write_text(csv_text(make_wave_series(2)))
    lines_df = parse_history(spark, "", str(tmp_path), CsvFormat())
    assert lines_df.count() == 200 * parallelism
    assert len(lines_df.inputFiles()) <= parallelism + 2
