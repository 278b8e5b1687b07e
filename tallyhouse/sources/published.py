"""Tables published at a fixed path that exposes only the current rows to any reader.

Each transaction is staged in a hidden folder next to the table and committed with a single rename. The staged folders
are then moved into place. If the job fails in between, the next transaction completes those moves first. Replaced data
stays in the hidden folder until a storage lifecycle policy expires it. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.formats import PARQUET, FileFormat

# Maps each write scope to its directory depth below the table folder.
_REPLACE_DEPTHS = {"tables": 0, "partitions": 1, "files": 2}


class Journal:
    """Stages and commits writes to tables in ``root`` via a hidden folder. A transaction can span multiple tables."""

    def __init__(self, root: Folder, name: str):
        self._root, self._folder = root, root / f"_{name}"
        self._pending: Folder | None = None

    @contextmanager
    def change(self) -> Iterator[Folder]:
        """Stage writes and commit them together on exit. Nested blocks join the outer transaction."""
        if self._pending:
            yield self._pending
            return
        self._complete()
        self._pending = self._folder / f"pending-{uuid.uuid4().hex}"
        try:
            self._pending.create()
            yield self._pending
            self._pending.move_to(self._folder / "committed")
        finally:
            self._pending = None
        self._complete()

    def _complete(self) -> None:
        committed = self._folder / "committed"
        if committed.exists():
            for scope, depth in _REPLACE_DEPTHS.items():
                _move_staged_files(
                    committed / scope, self._root, committed / "replaced", depth
                )
            committed.move_to(
                self._folder / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
            )


def _move_staged_files(
    staged: Folder, target: Folder, archive: Folder, depth: int
) -> None:
    staged_names = staged.names()
    existing_names = set(target.names()) if staged_names else set()
    for name in staged_names:
        if name in existing_names and depth:
            _move_staged_files(staged / name, target / name, archive / name, depth - 1)
            continue
        if name in existing_names:
            archive.create()
            (target / name).move_to(archive / name)
        (staged / name).move_to(target / name)


class ReplaceTable:
    """A table that is fully overwritten on each commit."""

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        journal: Journal | None = None,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.file_format = file_format
        self._journal = journal or Journal(folder.parent, folder.name)
        self._schema: StructType | None = None

    def commit(self, df: DataFrame) -> None:
        self._write(df, "tables")

    def store(self, df: DataFrame) -> DataFrame:
        """Commit the DataFrame and read the table back."""
        self.commit(df)
        return self.read()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self.file_format.reader(self.folder.spark, schema or self._schema).load(
            self.folder.path
        )

    def _write(self, df: DataFrame, scope: str) -> None:
        self._schema = df.schema
        with self._journal.change() as staging_folder:
            staged = staging_folder / scope / self.folder.name
            self.file_format.write(df, staged.path, self.partition_by)
            if _REPLACE_DEPTHS[scope]:
                (staged / "_SUCCESS").remove()


class PartitionedTable(ReplaceTable):
    """A table partitioned by a single column and updated at the partition level."""

    def __init__(
        self,
        folder: Folder,
        column: str,
        cluster_by: Sequence[str],
        journal: Journal | None = None,
    ):
        super().__init__(folder, [column], journal=journal)
        self.column = column
        self.cluster_by = cluster_by

    def partitions(self) -> list[str]:
        """Return the sorted partition values as they appear in the folder names."""
        prefix = f"{self.column}="
        return sorted(
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        )

    def commit(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(self._clustered(df), "partitions")

    def append(self, df: DataFrame) -> None:
        """Append the rows to their partitions as new files."""
        self._write(self._clustered(df), "files")

    def appended(self, staging_folder: Folder) -> "PartitionedTable":
        """Return the data staged by ``append`` as a table, readable only until the transaction ends."""
        return PartitionedTable(
            staging_folder / "files" / self.folder.name, self.column, self.cluster_by
        )

    def retire(self, is_expired: Callable[[str], bool]) -> None:
        """Archive expired partitions by moving their folders, without reading or rewriting data."""
        with self._journal.change() as staging_folder:
            archive = staging_folder / "replaced" / self.folder.name
            archive.create()
            for name in (
                f"{self.column}={value}"
                for value in self.partitions()
                if is_expired(value)
            ):
                (self.folder / name).move_to(archive / name)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows to produce sorted files, splitting large partitions across tasks.

        Range partitioning would evaluate the DataFrame twice because of its sampling pass.
        """
        return df.hint("rebalance", self.column).sortWithinPartitions(
            self.column, *self.cluster_by
        )
