"""Partitioned Parquet tables with atomic multi-table commits for incremental jobs and streams.

A commit writes new folders for the partitions it changes, then a small JSON manifest listing the
folders of every table. A run that fails before that leaves only unreferenced folders, so the
previous version stays readable and the run can safely be retried.

The partition count scales with table size, so the cost of looking up or updating a key does not
grow with the table. The count only ever doubles. An older folder then covers several of the new
partitions, and is split the next time a batch rewrites it.
"""

import copy
import uuid
from collections import Counter, deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewright.errors import InputError, OutputError
from quotewright.sources import files
from quotewright.sources.literals import empty_dataframe

# Initial partition count of a new table. A good estimate avoids writing a large initial load twice.
PARTITIONS_SETTING = "spark.quotewright.store.partitions"
# A table's partition count doubles when the average partition size exceeds this many bytes.
PARTITION_BYTES_SETTING = "spark.quotewright.store.partitionBytes"
# Number of recent versions a run retains before deleting the files it wrote for older versions.
KEPT_VERSIONS_SETTING = "spark.quotewright.store.keptVersions"

_DEFAULTS = {
    PARTITIONS_SETTING: 1,
    PARTITION_BYTES_SETTING: 2**27,
    KEPT_VERSIONS_SETTING: 100,
}

# Compact a partition's small folders into one once appends have accumulated this many.
MERGED_FOLDERS = 8

# Split a full partition across this many tasks so that each can sort its rows in memory.
_TASKS_PER_PARTITION = 16

_VERSIONS = "_versions"
_PARTITION = "partition"


@dataclass(frozen=True)
class Table:
    """A table definition: its DDL schema and, for merge targets, its non-null key.

    ``together`` is the SQL partitioning expression, such as a week or a range bucket. Rows with the
    same value share a partition, so a batch with few distinct values touches few partitions.
    Without it the table has a single partition. Files are sorted by the ``order`` columns so that
    filters on them skip most Parquet pages.
    """

    schema: str
    key: Sequence[str] = ()
    together: str | None = None
    order: Sequence[str] = ()

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to the schema's types."""
        columns = StructType.fromDDL(self.schema)
        return df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in columns
            )
        )


class TaskAssignment(NamedTuple):
    """Each row's ``task`` index and the total number of ``tasks``. No task spans partitions."""

    task: Column
    tasks: int


class _PartitionFolder(NamedTuple):
    """A data folder of one ``partition``. ``partitions`` is the partition count at write time."""

    partition: int
    name: str
    partitions: int
    size: int


def range_bucket_expr(column: str) -> str:
    """Return a ``together`` expression that buckets zero-padded numbers into ranges of 1,000.

    Updates concentrate on recent numbers, so they touch few buckets.
    """
    return f"left({column}, length({column}) - 3)"


class Store:
    """The latest version of a group of tables in one folder. Supports one writer at a time.

    The job that owns the store declares its ``tables``. Readers may omit them.

    A store deletes only files it has written since it was opened, once no retained version
    references them. ``unused_folders`` and ``old_versions`` list the files left by earlier runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, Table] | None = None
    ):
        self.spark = spark
        self.path = path
        self._committing = False
        self._made: set[str] = set()
        self._superseded: deque[set[str]] = deque()
        self.version = max(self._versions(), default=0)
        if self.version:
            self._state = self._read_version(self.version)
        elif tables:
            self._state = {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "partitions": dict.fromkeys(tables, self._setting(PARTITIONS_SETTING)),
                "folders": {name: [] for name in tables},
                "notes": {},
            }
        else:
            raise InputError(f"Nothing has been stored in {path}")
        self.tables = {
            name: Table(**table) for name, table in self._state["tables"].items()
        }
        if tables and set(tables) != set(self.tables):
            raise OutputError(
                f"{path} holds the tables of another job: {', '.join(self.tables)}"
            )

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata recorded by the commits so far, such as the last batch."""
        return self._state["notes"]

    def pin(self, name: str, moment: datetime) -> datetime:
        """Return the timestamp pinned under ``name``, setting it to ``moment`` on the first run.

        Incremental aggregates are only consistent if every run uses the same cutoff.
        """
        return datetime.fromisoformat(
            self._state["notes"].setdefault(name, moment.isoformat())
        )

    def partitions_of(self, name: str, df: DataFrame) -> set[int]:
        """Return the table partitions that ``df`` maps to, based on its ``together`` columns."""
        if not self._state["folders"][name]:
            return set()
        if self._count(name) == 1:
            return {0}
        return {row[0] for row in df.select(self._partition(name)).distinct().collect()}

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of a table, or of just the folders that cover ``partitions``."""
        return self._scan(name, self._holding(name, partitions))

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[None]:
        """Commit the block's writes atomically as one version, or roll back on failure."""
        previous_state = copy.deepcopy(self._state)
        self._committing = True
        try:
            yield
            self._state["notes"].update(notes)
            if max(self._versions(), default=0) != self.version:
                raise OutputError(f"Another run has written to {self.path} meanwhile")
            files.publish_json(
                self.spark, self._version_file(self.version + 1), self._state
            )
            self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._committing = False
        self._expire()

    def make_room(self, name: str, size: int) -> TaskAssignment:
        """Scale the partition count for a load of about ``size`` bytes to avoid writing it twice.

        The table must define ``together``. Rows distributed by the returned task assignment can be
        written with ``placed=True``.
        """
        self._require_commit()
        self._grow(name, size)
        max_bytes = self._setting(PARTITION_BYTES_SETTING)
        count = self._count(name)
        num_tasks = count * (size * _TASKS_PER_PARTITION // (max_bytes * count) + 1)
        return TaskAssignment(self._partition(name, num_tasks), num_tasks)

    def place(self, name: str, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition into evenly sized tasks."""
        if self._count(name) == 1:
            return df
        with_partition_df = df.withColumn(_PARTITION, self._partition(name))
        return with_partition_df.hint("rebalance", _PARTITION).drop(_PARTITION)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        placed: bool = False,
    ) -> DataFrame:
        """Overwrite the rows of ``read(name, partitions)`` with ``df`` and return the written rows.

        Set ``placed`` to skip the shuffle when each task already holds rows of few partitions.
        If set incorrectly, rows still reach the right partitions, but in many small files.
        """
        self._require_commit()
        replaced = set(self._holding(name, partitions))
        retained = [
            folder for folder in self._state["folders"][name] if folder not in replaced
        ]
        written = self._write(name, self.tables[name].conformed(df), placed)
        max_bytes = self._setting(PARTITION_BYTES_SETTING)
        count = self._count(name)
        self._grow(name, sum(folder.size for folder in retained + written))
        if self._count(name) > count and any(
            folder.size > max_bytes for folder in written
        ):
            staged, written = written, self._write(name, self._scan(name, written))
            self._remove(self._paths(name, staged))
        self._state["folders"][name] = self._merged(name, retained + written)
        return self._scan(name, written)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self.replace(name, df, partitions=())

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """List the folders that no retained version references, for a retention job to delete."""
        states = [
            self._read_version(version)
            for version in self._versions()[-retained_versions:]
        ]
        unused = []
        for name in self.tables:
            table_path = files.join_path(self.path, name)
            used = set().union(
                *(self._paths(name, state["folders"][name]) for state in states)
            )
            for write_id in files.list_names(self.spark, table_path):
                path = files.join_path(table_path, write_id)
                if path in used:
                    subfolders = (
                        files.join_path(path, folder)
                        for folder in self._partition_names(path)
                    )
                    unused += [folder for folder in subfolders if folder not in used]
                elif write_id < f"{self.version + 1:010d}":
                    unused.append(path)
        return unused

    def old_versions(self, retained_versions: int = 1) -> list[str]:
        """List the manifest files of all but the latest ``retained_versions`` versions."""
        return [
            self._version_file(version)
            for version in self._versions()[:-retained_versions]
        ]

    def _require_commit(self) -> None:
        if not self._committing:
            raise RuntimeError("A store is written only inside `with store.commit():`")

    def _setting(self, key: str) -> int:
        return int(self.spark.conf.get(key, str(_DEFAULTS[key])))

    def _count(self, name: str) -> int:
        return self._state["partitions"][name] if self.tables[name].together else 1

    def _grow(self, name: str, size: int) -> None:
        max_bytes = self._setting(PARTITION_BYTES_SETTING)
        while self.tables[name].together and size > max_bytes * self._count(name):
            self._state["partitions"][name] *= 2

    def _partition(self, name: str, count: int | None = None) -> Column:
        return F.expr(
            f"pmod(hash({self.tables[name].together}), {count or self._count(name)})"
        )

    def _holding(
        self, name: str, partitions: Collection[int] | None
    ) -> list[_PartitionFolder]:
        folders = self._state["folders"][name]
        if partitions is None:
            return folders
        counts = {folder.partitions for folder in folders}
        requested = {
            (partition % count, count) for count in counts for partition in partitions
        }
        return [
            folder
            for folder in folders
            if (folder.partition, folder.partitions) in requested
        ]

    def _merged(
        self, name: str, folders: list[_PartitionFolder]
    ) -> list[_PartitionFolder]:
        """Compact small folders in partitions that have too many and return the new folder list."""
        max_bytes = self._setting(PARTITION_BYTES_SETTING)
        small_folders = {
            f: (f.partition, f.partitions) for f in folders if 2 * f.size < max_bytes
        }
        folder_counts = Counter(small_folders.values())
        to_compact = {
            f
            for f, key in small_folders.items()
            if folder_counts[key] >= MERGED_FOLDERS
        }
        if not to_compact:
            return folders
        num_tasks = sum(folder.size for folder in to_compact) // max_bytes + 1
        compacted = self._write(name, self._scan(name, to_compact).coalesce(num_tasks))
        return [folder for folder in folders if folder not in to_compact] + compacted

    def _write(
        self, name: str, df: DataFrame, placed: bool = False
    ) -> list[_PartitionFolder]:
        write_id = f"{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        count = self._count(name)
        path = files.join_path(self.path, name, write_id)
        sort_columns = self.tables[name].order
        if count == 1:
            df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
            df.write.parquet(files.join_path(path, f"{_PARTITION}=0"))
        else:
            df = df if placed else self.place(name, df)
            with_partition_df = df.withColumn(_PARTITION, self._partition(name))
            sorted_df = with_partition_df.sortWithinPartitions(
                _PARTITION, *sort_columns
            )
            sorted_df.write.partitionBy(_PARTITION).parquet(path)
        folders = [
            _PartitionFolder(
                int(folder.partition("=")[2]),
                f"{write_id}/{folder}",
                count,
                files.size_in_bytes(self.spark, files.join_path(path, folder)),
            )
            for folder in self._partition_names(path)
        ]
        self._made.update({path}, self._paths(name, folders))
        return folders

    def _expire(self) -> None:
        folders = self._state["folders"]
        in_use = set().union(*(self._paths(name, folders[name]) for name in folders))
        self._superseded.append(self._made - in_use)
        self._made = self._made & in_use | {self._version_file(self.version)}
        # Always retain the previous version, as a job may still be comparing it with the latest.
        while len(self._superseded) >= max(self._setting(KEPT_VERSIONS_SETTING), 2):
            self._remove(self._superseded.popleft())

    def _remove(self, owned_paths: set[str]) -> None:
        for path in owned_paths:
            file_system, location = files.resolve(self.spark, path)
            file_system.delete(location, True)

    def _paths(self, name: str, folders: Collection[_PartitionFolder]) -> set[str]:
        """Return the paths of the partition folders and their parent write folders."""
        names = {
            part
            for folder in folders
            for part in (folder.name, folder.name.split("/")[0])
        }
        return {files.join_path(self.path, name, part) for part in names}

    def _partition_names(self, path: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(_PARTITION)
        ]

    def _scan(self, name: str, folders: Collection[_PartitionFolder]) -> DataFrame:
        schema = self.tables[name].schema
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = (files.join_path(self.path, name, folder.name) for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _versions(self) -> list[int]:
        file_names = files.list_names(self.spark, files.join_path(self.path, _VERSIONS))
        return [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]

    def _version_file(self, version: int) -> str:
        return files.join_path(self.path, _VERSIONS, f"{version:010d}.json")

    def _read_version(self, version: int) -> dict[str, Any]:
        state = files.read_json(self.spark, self._version_file(version))
        if "partitions" not in state:
            raise InputError(
                f"{self.path} is in the layout of version 0.1; load it anew"
            )
        if isinstance(legacy_count := state["partitions"], int):
            # Version 0.2 used one partition count for all tables and did not record folder sizes.
            state["partitions"] = dict.fromkeys(state["tables"], legacy_count)
            for name, folders in state["folders"].items():
                for folder in folders:
                    size = files.size_in_bytes(
                        self.spark, files.join_path(self.path, name, folder[1])
                    )
                    folder += [
                        legacy_count if state["tables"][name]["together"] else 1,
                        size,
                    ]
        for name, folders in state["folders"].items():
            state["folders"][name] = [_PartitionFolder(*folder) for folder in folders]
        return state
