"""Read and write training history as CSV, mapping each file to the candle columns by its header."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, is_ohlcv_finite
from wickline.functions.numbers import all_of, has_decimal_notation
from wickline.functions.times import format_iso, parse_iso
from wickline.operators.series import cumulative_frame
from wickline.session import configure, evaluate_once, with_defaults
from wickline.settings import CsvFormat
from wickline.sources.tables import read_text_table
from wickline.storage.files import Location
from wickline.storage.table import Table
from wickline.storage.workspace import materialize, ship_library

HEADER = ("timestamp", "symbol", *OHLCV_COLUMNS)

# Keeps every exported file small enough to be read back by one task.
MAX_LINES_PER_FILE = 250_000

# By default Spark lists a table's folders with one task each, which is slow for many symbols.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark's default open cost is 4 MB per file, so a task would read at most 32 short series.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 64 * 1024}

# The BOM and byte order that Spark writes, for encodings where Python's defaults differ.
_WIDE_ENCODINGS = {"utf-16": ("\ufeff", "utf-16-be"), "utf-32": ("", "utf-32-be")}

_BYTE_ORDER_MARK = r"\A\uFEFF"
_LINE_END = r"\r?\n"
_LAYOUT_COLUMNS = ("places", "width", "fault")


def _with_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    return with_defaults(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


def _split_fields(line: Column, dialect: CsvFormat) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a fast path."""
    delimiter, quote = (
        rf"\x{{{ord(c):x}}}" for c in (dialect.delimiter, dialect.quote)
    )
    quoted_pattern = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}"
    field_pattern = F.lit(f"({quoted_pattern}|[^{delimiter}]*+){delimiter}")
    terminated = F.concat(line, F.lit(dialect.delimiter))
    return F.when(
        line.contains(dialect.quote), F.regexp_extract_all(terminated, field_pattern)
    ).otherwise(F.split(line, re.escape(dialect.delimiter)))


def _unquote(field: Column, dialect: CsvFormat) -> Column:
    quote = dialect.quote
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(quote * 2), F.lit(quote)
    )
    is_quoted = field.startswith(quote) & field.endswith(quote) & (field != quote)
    return F.when(is_quoted, unquoted).otherwise(field)


def _with_header_layout(
    files: DataFrame, first_line: Column, dialect: CsvFormat
) -> DataFrame:
    """Add the header's column indexes (``places``), field count (``width``) and error (``fault``)."""
    header = _split_fields(F.regexp_replace(first_line, _BYTE_ORDER_MARK, ""), dialect)
    with_names = evaluate_once(
        files, names=F.transform(header, lambda name: _unquote(name, dialect))
    )
    names = F.col("names")
    has_ohlcv = all_of(F.array_contains(names, name) for name in OHLCV_COLUMNS)
    return evaluate_once(
        with_names,
        places=F.struct(
            *[(F.array_position(names, n) - 1).cast("int").alias(n) for n in HEADER]
        ),
        width=F.size(names),
        fault=F.when(names.isNull(), "no_text").when(~has_ohlcv, "missing_column"),
    )


def _split_file_texts(files: DataFrame, dialect: CsvFormat) -> DataFrame:
    """Explode each ``file_text`` into numbered lines with the file's header layout."""
    with_lines = evaluate_once(files, lines=F.split("file_text", _LINE_END))
    exploded = F.posexplode_outer("lines").alias("place", "line")
    lines = _with_header_layout(with_lines, F.get("lines", 0), dialect).select(
        "file_id", *_LAYOUT_COLUMNS, exploded
    )
    return lines.withColumn("line_no", F.coalesce("place", F.lit(0)) + 1)


def _read_raw_lines(spark: SparkSession, path: str, dialect: CsvFormat) -> DataFrame:
    """Read each line with its file path, block offset and a counter increasing within the block.

    A file whose encoding has no single-byte newline, such as UTF-16, is read as one block.
    """
    whole_text = "\n".encode(dialect.encoding) != b"\n"
    raw_rows = spark.read.text(
        path, whole_text, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    text = F.decode(F.col("value").cast("binary"), dialect.encoding)
    return raw_rows.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        (F.explode(F.split(text, _LINE_END)) if whole_text else text).alias("line"),
    ).withColumn("counter", F.monotonically_increasing_id())


def _read_numbered_lines(
    spark: SparkSession, path: str, dialect: CsvFormat
) -> DataFrame:
    """Read numbered lines from the CSV files at or under a path, splitting large files across tasks.

    Each task numbers the lines within its blocks, and a per-block summary supplies the line
    offset and the header. ``file_id`` is the ``xxhash64`` of the series path.
    """
    with _with_listing_parallelism(spark), with_defaults(spark, _SMALL_FILE_SETTINGS):
        lines = materialize(_read_raw_lines(spark, path, dialect))
    series_path = F.regexp_replace(
        "file_path", "[^/]+$" if dialect.series_per_folder else "^", ""
    )
    summaries = lines.groupBy("file_path", "block").agg(
        F.xxhash64(series_path).alias("file_id"),
        F.count("*").alias("length"),
        F.max("counter").alias("last_counter"),
        F.min_by("line", "counter").alias("first_line"),
    )
    series_window = Window.partitionBy("file_id").orderBy(
        F.length("file_path"), "file_path", "block"
    )
    blocks = summaries.withColumns(
        {
            "header": F.first("first_line").over(cumulative_frame(series_window)),
            "shift": F.sum("length").over(cumulative_frame(series_window))
            - F.col("last_counter"),
            "opening": F.when(
                F.col("block") == 0, F.col("last_counter") - F.col("length") + 1
            ),
        }
    )
    with_layout = _with_header_layout(blocks, F.col("header"), dialect)
    block_metadata = with_layout.select(
        "file_path", "block", "file_id", "shift", "opening", *_LAYOUT_COLUMNS
    )
    return (
        lines.join(materialize(block_metadata), ["file_path", "block"])
        .withColumn("line_no", F.col("counter") + F.col("shift"))
        .filter(
            (F.col("line_no") == 1) | ~F.col("counter").eqNullSafe(F.col("opening"))
        )
    )


def _parse_lines(lines: DataFrame, dialect: CsvFormat) -> DataFrame:
    """Return one row per non-blank line after a valid header, and one row per invalid header.

    Valid lines have ``symbol``, ``ts`` and the OHLCV values. Invalid lines have a ``reason`` and
    keep their raw text in ``line``.
    """
    is_header = F.col("line_no") == 1
    is_data = ~is_header & (F.col("line") != "")
    lines = lines.filter(F.when(F.col("fault").isNull(), is_data).otherwise(is_header))
    lines = evaluate_once(lines, fields=_split_fields(F.col("line"), dialect))
    fields = {
        name: _unquote(F.get("fields", F.col("places")[name]), dialect)
        for name in HEADER
    }
    lines = evaluate_once(
        lines,
        texts=F.struct(*[F.trim(fields[name]).alias(name) for name in OHLCV_COLUMNS]),
        timestamp=fields["timestamp"],
        symbol=fields["symbol"],
    )
    raw_ohlcv = {name: F.col("texts")[name] for name in OHLCV_COLUMNS}
    lines = evaluate_once(
        lines, **{name: text.try_cast("double") for name, text in raw_ohlcv.items()}
    )
    line_error = F.when(F.size("fields") != F.col("width"), "wrong_field_count").when(
        ~(is_ohlcv_finite() & has_decimal_notation(raw_ohlcv.values())), "bad_number"
    )
    return evaluate_once(lines, reason=F.coalesce("fault", line_error)).select(
        "file_id",
        "line_no",
        F.nullif(F.col("symbol"), F.lit("")).alias("symbol"),
        parse_iso(F.col("timestamp")).alias("ts"),
        *OHLCV_COLUMNS,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )


def parse_history(
    spark: SparkSession, data_dir: str, csv_path: str | None, dialect: CsvFormat
) -> DataFrame:
    """Parse and validate lines from the ``history_files`` table, or from ``csv_path`` if given.

    Spark's CSV reader is unsuitable here: it maps all files to a single header by position, and
    it does not provide line numbers.
    """
    if csv_path:
        return _parse_lines(
            _read_numbered_lines(configure(spark), csv_path, dialect), dialect
        )
    return _parse_lines(
        _split_file_texts(read_text_table(spark, data_dir, "history_files"), dialect),
        dialect,
    )


def quarantine_invalid_lines(parsed: DataFrame, folder: Location) -> DataFrame:
    """Write invalid lines to ``quarantine`` under ``folder``, and return the valid candle rows."""
    is_invalid = F.col("reason").isNotNull()
    Table(folder / "quarantine").replace(
        parsed.filter(is_invalid).select("file_id", "line_no", "reason", "line")
    )
    return parsed.filter(~is_invalid).drop("reason", "line")


def _write_series(
    root: str, header: str, encoding: str, most_lines: int, rows: Iterator[Row]
) -> None:
    """Write a partition's lines to one folder per series. Each series' rows must be contiguous.

    Files are written atomically, and a retried task produces the same file names.
    """
    task = TaskContext.get()
    bom, encoding = _WIDE_ENCODINGS.get(codecs.lookup(encoding).name, ("", encoding))
    for pair, series_rows in groupby(rows, itemgetter(0)):
        folder = Path(root, f"pair={pair}")
        file_counter = count()
        folder.mkdir(exist_ok=True)
        temp_file = folder / f"_attempt-{task.taskAttemptId()}"
        while lines := "".join(
            f"{line}\n" for _, line in islice(series_rows, most_lines)
        ):
            temp_file.write_bytes(f"{bom}{header}\n{lines}".encode(encoding, "replace"))
            temp_file.replace(
                folder / f"part-{task.partitionId():05d}.c{next(file_counter):03d}.csv"
            )


class CsvExport:
    """An export of the candle history as CSV files with headers, partitioned by series."""

    def __init__(self, root: Location, dialect: CsvFormat = CsvFormat()):
        self._line_options = {
            "sep": dialect.delimiter,
            "quote": dialect.quote,
            "escape": dialect.quote,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        self._options = self._line_options | {
            "header": True,
            "encoding": dialect.encoding,
            "multiLine": True,
            "maxRecordsPerFile": MAX_LINES_PER_FILE,
        }
        self.table = Table(root, "csv", self._options)

    def write(
        self, candles: DataFrame, series: Sequence[str] = ("symbol",)
    ) -> DataFrame:
        """Overwrite the export, and read its rows back with ``read``."""
        self.save(candles, series)
        with _with_listing_parallelism(candles.sparkSession):
            return self.read()

    def save(self, candles: DataFrame, series: Sequence[str] = ("symbol",)) -> Location:
        """Replace the export, and return the folder that holds it.

        A long series is spread over many tasks and files, each in order. Folder names pair a
        readable stem with a hash, since symbols may be too long for a file system or differ
        only in case and punctuation.
        """
        prefix = F.left(
            F.regexp_replace(F.concat(*series), "[^A-Za-z0-9]+", ""), F.lit(32)
        )
        partition_key = F.concat_ws("_", prefix, F.hex(F.xxhash64(*series)))
        partitions = materialize(
            candles.select(*series).distinct().withColumn("pair", partition_key)
        )
        ordered = candles.join(partitions, list(series)).orderBy("pair", "ts", "seq")
        lines = ordered.select(
            format_iso("ts").alias("timestamp"), "symbol", *OHLCV_COLUMNS, "pair"
        )
        return self.table.replace_files(partial(self._write_files, lines), lines.schema)

    def _write_files(self, lines: DataFrame, folder: Location) -> None:
        """Write the CSV files, bypassing Hadoop on a mounted file system.

        Without its native library, Hadoop spawns a ``chmod`` process there for every folder, file
        and checksum. That takes far longer than writing a short series.
        """
        if not folder.mounted_path:
            lines.write.save(folder.path, "csv", partitionBy="pair", **self._options)
            return
        header_expr = F.to_csv(F.struct(*map(F.lit, HEADER)), self._line_options)
        (header,) = (
            folder.spark.range(0, 1, numPartitions=1).select(header_expr).first()
        )
        writer_args = (
            header,
            self._options["encoding"],
            self._options["maxRecordsPerFile"],
        )
        ship_library(folder.spark)
        folder.make_folder()
        csv_lines = lines.select(
            "pair", F.to_csv(F.struct(*HEADER), self._line_options)
        )
        csv_lines.foreachPartition(
            partial(_write_series, folder.mounted_path, *writer_args)
        )

    def read(self) -> DataFrame:
        return _as_candles(self.table.read())


def _as_candles(lines: DataFrame) -> DataFrame:
    return lines.select(
        "symbol", F.col("timestamp").cast("timestamp").alias("ts"), *OHLCV_COLUMNS
    )
