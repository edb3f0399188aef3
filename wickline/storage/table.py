"""Output tables with atomic commits and idempotent retries.

Each write goes to a new directory and becomes visible only once a small numbered file in
``_commits`` references it. Files are never overwritten, so readers get snapshot isolation and a job
can read the table it is about to modify. Each table supports one writer at a time.

Tables with a time column or a key are compacted every few writes: recent writes are merged into
the files whose time ranges they overlap. A batch therefore reads only a few recent directories and
the files covering its own time range, regardless of the table's age.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache, reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.session import with_defaults
from wickline.storage.files import Location
from wickline.storage.spans import TimeSpans
from wickline.storage.workspace import PARQUET_SETTINGS

MAX_UNCOMPACTED_WRITES = 8

# Table layout for JSON Lines output that writes null fields explicitly.
JSON_LINES = {
    "file_format": "json",
    "options": {"ignoreNullFields": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"},
}

_WRITE_NUMBER = "_write"
_CACHED_COMMITS = 64

# The latest compacted file is included in each compaction until it reaches this many rows.
_MIN_FILE_ROWS = 1_000_000


class CompactedFile(NamedTuple):
    """A data file under the table root, with its min and max timestamps in microseconds."""

    first: int
    last: int
    n_rows: int
    path: str


@dataclass(frozen=True)
class Commit:
    """A completed write. ``replaces`` indicates whether it supersedes all earlier commits.

    ``layout`` stores the table's constructor arguments so that readers can reopen it.
    ``settled``, if set, lists the commit's compacted files, which may be in earlier directories.
    ``facts`` is writer-defined metadata committed together with the data.
    """

    folder: str
    replaces: bool
    label: str | None = None
    schema: dict | None = None
    layout: dict | None = None
    settled: list[CompactedFile] | None = None
    facts: dict = field(default_factory=dict)


class CommitLog:
    """The commit history of a directory, with consecutive versions starting at 0.

    A stream adds thousands of commits a day, so the log is never listed, only read from its tail.
    """

    def __init__(self, root: Location):
        self._folder = root / "_commits"
        self._length = 0
        self._read = lru_cache(_CACHED_COMMITS)(
            lambda version: Commit(**json.loads(self._file(version).read_text()))
        )

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def _is_unused(self, version: int) -> bool:
        return not self._file(version).exists()

    def __len__(self) -> int:
        known_length, offset = self._length, 0
        while not self._is_unused(known_length + offset):
            offset = 2 * offset + 1
        self._length = known_length + bisect_left(
            range(known_length, known_length + offset), True, key=self._is_unused
        )
        return self._length

    def newest_first(self) -> Iterator[Commit]:
        return map(self._read, reversed(range(len(self))))

    def facts(self) -> dict:
        """Return the ``facts`` metadata of the latest commit."""
        return next((commit.facts for commit in self.newest_first()), {})

    def current(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        commits = []
        for commit in self.newest_first():
            commits.append(commit)
            if commit.replaces:
                break
        return commits[::-1]

    def add(self, commit: Commit, version: int) -> None:
        """Record a commit as the next version. Fails if another writer already committed it."""
        self._file(version).create_text(json.dumps(asdict(commit)))


class Table:
    """A file-backed table with atomic commits.

    A write may pass a ``label``, such as a streaming batch ID, as an idempotency key. Repeating
    the latest label writes nothing, so batch replays are safe. Writes return their rows as stored.
    ``time`` optionally names the timestamp column used to prune scans; it must not contain nulls.

    A ``private`` table is read only by its own job, so directories written by this instance are
    deleted once they are no longer referenced.
    """

    def __init__(
        self,
        root: Location,
        file_format: str = "parquet",
        options: Mapping | None = None,
        time: str | None = None,
        private: bool = False,
    ):
        self.root = root
        self.time = time
        self._format = file_format
        self._options = dict(options or {})
        self._layout = {
            "file_format": file_format,
            "options": self._options,
            "time": time,
        }
        self._log = CommitLog(root)
        self._settles = time is not None
        self._private = private
        self._own_folders: list[Location] = []

    def exists(self) -> bool:
        return len(self._log) > 0

    def facts(self) -> dict:
        """Return the ``facts`` metadata from the latest write that supplied any."""
        return self._log.facts()

    def folders(self) -> list[str]:
        """Return the current snapshot's data directories. Any others can be cleaned up."""
        files, dirs = self._parts()
        dir_names = dict.fromkeys(
            [*(file.path.partition("/")[0] for file in files), *dirs]
        )
        return [f"{self.root}/{name}" for name in dir_names]

    def read(self, spans: TimeSpans | None = None) -> DataFrame:
        """Read all rows, or only those whose ``time`` falls within ``spans``."""
        files, dirs = self._parts(spans)
        return self._load([*(file.path for file in files), *dirs], spans)

    def append(
        self, df: DataFrame, label: str | None = None, facts: dict | None = None
    ) -> DataFrame:
        """Append rows to the table."""
        stored_df = self._write(df, False, label, facts)
        if self._settles and len(self._parts()[1]) > MAX_UNCOMPACTED_WRITES:
            self.compact()
        return stored_df

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        partition_by: str | None = None,
        facts: dict | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(df, True, label, facts, partition_by)

    def replace_files(
        self, write_fn: Callable[[Location], None], schema: StructType
    ) -> Location:
        """Replace the table with a new directory populated by ``write_fn``; return the directory."""
        version = len(self._log)
        data_dir = self.root.fresh("data")
        write_fn(data_dir)
        metadata = {
            "schema": schema.jsonValue(),
            "layout": self._layout,
            "facts": self.facts(),
        }
        self._log.add(Commit(data_dir.name, replaces=True, **metadata), version)
        return data_dir

    def compact(self) -> None:
        """Compact recent writes now. Without a ``time`` column, this rewrites the whole table."""
        self._remove_unused()
        files, dirs = self._parts()
        if self.time and dirs:
            self._settle(files, dirs)
        elif len(dirs) > 1:
            self.replace(self.read().hint("rebalance"))

    def _settle(self, files: list[CompactedFile], dirs: list[str]) -> None:
        spans = TimeSpans.of(self._load(dirs), self.time)
        files_to_rewrite = {file for file in files if spans.meet(file.first, file.last)}
        files_to_rewrite |= {
            file for file in files[-1:] if file.n_rows < _MIN_FILE_ROWS
        }
        merged_df = self._combined(
            [file.path for file in files_to_rewrite], dirs, self._load
        )
        dir_name = self._store(merged_df.orderBy(self.time))
        micros = F.unix_micros(self.time)
        file_stats_df = (
            self._load([dir_name])
            .groupBy("_metadata.file_name")
            .agg(F.min(micros), F.max(micros), F.count("*"))
        )
        new_files = {
            CompactedFile(*stats, f"{dir_name}/{name}")
            for name, *stats in file_stats_df.collect()
        }
        compacted_files = sorted(set(files) - files_to_rewrite | new_files)
        schema = merged_df.schema.jsonValue()
        commit = Commit(
            dir_name, True, None, schema, self._layout, compacted_files, self.facts()
        )
        self._log.add(commit, len(self._log))

    def _combined(
        self, files: list[str], dirs: list[str], load: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        """Merge the rows of compacted files and subsequent writes."""
        return load(files + dirs)

    def _parts(
        self, spans: TimeSpans | None = None
    ) -> tuple[list[CompactedFile], list[str]]:
        """Return compacted files, optionally pruned to ``spans``, and uncompacted directories."""
        commits = self._log.current()
        files = [
            CompactedFile(*file) for commit in commits for file in commit.settled or ()
        ]
        matching_files = [
            file for file in files if not spans or spans.meet(file.first, file.last)
        ]
        return matching_files, [
            commit.folder for commit in commits if commit.settled is None
        ]

    def _write(
        self,
        df: DataFrame,
        replaces: bool,
        label: str | None,
        facts: dict | None,
        partition_by: str | None = None,
    ) -> DataFrame:
        version = len(self._log)
        # Checking two commits is enough: at most one compaction can have followed the last write.
        previous_commit = label and next(
            (c for c in islice(self._log.newest_first(), 2) if c.label), None
        )
        if previous_commit and previous_commit.label == label:
            # Streaming state only advances when the batch is evaluated, so run it even on replay.
            df.write.format("noop").mode("append").save()
            return self._load([previous_commit.folder])
        dir_name = self._store(df, partition_by)
        schema = df.schema.jsonValue()
        commit = Commit(
            dir_name, replaces, label, schema, self._layout, None, facts or self.facts()
        )
        self._log.add(commit, version)
        return self._load([dir_name])

    def _store(self, df: DataFrame, partition_by: str | None = None) -> str:
        data_dir = self.root.fresh("data")
        with with_defaults(df.sparkSession, PARQUET_SETTINGS):
            df.write.save(
                data_dir.path, self._format, partitionBy=partition_by, **self._options
            )
        if self._private:
            self._own_folders.append(data_dir)
        return data_dir.name

    def _remove_unused(self) -> None:
        active_paths = set(self.folders())
        for data_dir in [
            owned_dir
            for owned_dir in self._own_folders
            if owned_dir.path not in active_paths
        ]:
            data_dir.remove()
            self._own_folders.remove(data_dir)

    def _load(self, paths: Sequence[str], spans: TimeSpans | None = None) -> DataFrame:
        latest_commit = next(self._log.newest_first(), None)
        if latest_commit is None:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        schema = StructType.fromJson(latest_commit.schema)
        full_paths = [f"{self.root}/{p}" for p in paths]
        df = self.root.spark.read.load(
            full_paths, self._format, schema, **self._options
        )
        return df.filter(spans.hold(self.time)) if spans else df


def json_table(root: Location) -> Table:
    """Return a table that uses the ``JSON_LINES`` layout."""
    return Table(root, **JSON_LINES)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the incoming rows, and reads filter out superseded rows until compaction
    removes them. If ``precedence`` columns are given, the row with the highest values in them is
    kept regardless of write order. Keys must not be null, and all rows with the same key must have
    the same ``time`` value.
    """

    def __init__(
        self,
        root: Location,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        **layout,
    ):
        super().__init__(root, **layout)
        self.key = list(key)
        self._precedence = list(precedence)
        self._layout |= {"key": self.key, "precedence": self._precedence}
        self._settles = True

    def upsert(
        self, df: DataFrame, label: str | None = None, facts: dict | None = None
    ) -> DataFrame:
        """Insert rows with new keys and replace rows with existing keys."""
        return self.append(df, label, facts)

    def read(
        self, spans: TimeSpans | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``spans`` and ``keys``."""

        def load(paths: list[str]) -> DataFrame:
            df = self._load(paths, spans)
            return (
                df
                if keys is None
                else df.join(keys, self.key, "semi").select(*df.columns)
            )

        compacted_files, dirs = self._parts(spans)
        files = [file.path for file in compacted_files]
        if spans or not self.time or len(dirs) < 2 - bool(files):
            return self._combined(files, dirs, load)
        # Rows outside the upserted time ranges can skip the merge join.
        in_upsert_range = TimeSpans.of(
            load(dirs if files else dirs[1:]), self.time
        ).hold(self.time)
        merged_df = self._combined(
            files, dirs, lambda paths: load(paths).filter(in_upsert_range)
        )
        return load(files + dirs).filter(~in_upsert_range).union(merged_df)

    def _combined(
        self, files: list[str], dirs: list[str], load: Callable[[list[str]], DataFrame]
    ) -> DataFrame:
        path_groups = [
            paths for paths in (files, *([dir_name] for dir_name in dirs)) if paths
        ]
        if len(path_groups) < 2:
            return load(files + dirs)
        versioned_dfs = [
            load(paths).withColumn(_WRITE_NUMBER, F.lit(i))
            for i, paths in enumerate(path_groups)
        ]
        candidates_df = reduce(
            DataFrame.union, versioned_dfs if self._precedence else versioned_dfs[1:]
        )
        rank = F.struct(*self._precedence, _WRITE_NUMBER)
        grouped_by_key = candidates_df.groupBy(
            *[F.col(k).alias(f"_key_{k}") for k in self.key]
        )
        max_rank_df = grouped_by_key.agg(F.max(rank).alias("_winner"))
        is_superseded = [
            *(F.col(k) == F.col(f"_key_{k}") for k in self.key),
            rank < F.col("_winner"),
        ]
        return (
            reduce(DataFrame.union, versioned_dfs)
            .join(max_rank_df, is_superseded, "anti")
            .drop(_WRITE_NUMBER)
        )


def open_table(root: Location) -> Table:
    """Open the table at ``root`` with the format and key recorded in its commit log."""
    layout = next((commit.layout for commit in CommitLog(root).newest_first()), {})
    return KeyedTable(root, **layout) if "key" in layout else Table(root, **layout)
