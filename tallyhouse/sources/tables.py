"""Incremental tables and job state, stored as plain files in one numbered folder per batch.

Each batch is staged in a hidden folder and committed by rename, so readers never see a partial batch
and a failed write leaves the table unchanged. Committing an existing batch ID is a no-op, which makes
replays idempotent. Data is never overwritten. The table types differ only in how they resolve the
current rows. Like Spark's streaming checkpoints, they require a file system with atomic renames.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.functions.text import named
from tallyhouse.operators.skew import skew_safe_join
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.formats import PARQUET, FileFormat


class BatchTable:
    """Base class for listing, committing and reading a table's batches."""

    _prefix = "batch="

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.file_format = file_format
        self._schema: StructType | None = None
        self._written: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(self._prefix))
            for name in names
            if name.startswith(self._prefix)
        )

    def batches_not_in(self, downstream: "BatchTable") -> list[int]:
        """Return the IDs of batches not yet committed to the downstream table."""
        return sorted(set(self.batches()) - set(downstream.batches()))

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def commit(self, df: DataFrame, batch: int | None = None) -> int:
        """Write ``df`` as the given batch (the next one by default) and return the batch ID."""
        batch = self.next_batch() if batch is None else batch
        self._schema = df.schema
        if not self.batch_folder(batch).exists():
            staging_folder = self.folder / f"_pending-{uuid.uuid4().hex}"
            self.file_format.write(df, staging_folder.path, self.partition_by)
            staging_folder.move_to(self.batch_folder(batch))
            self._written.add(batch)
        return batch

    def store(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next batch and read that batch back."""
        return self.read_batch(self.commit(df))

    def batch_folder(self, batch: int) -> Folder:
        return self.folder / f"{self._prefix}{batch}"

    def read_batch(self, batch: int) -> DataFrame:
        return self.file_format.reader(self.folder.spark, self._schema).load(
            self.batch_folder(batch).path
        )

    def _committed(self) -> list[int]:
        batches = self.batches()
        if not batches:
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.path} yet"
            )
        return batches


class AppendTable(BatchTable):
    """An append-only table. Any Parquet reader can read the folder as a single table."""

    def read(self) -> DataFrame:
        return self.history().drop("batch")

    def history(self) -> DataFrame:
        """Return all rows committed so far, including the ``batch`` column."""
        latest_batch = self._committed()[-1]
        schema = self._schema and StructType(
            [*self._schema, StructField("batch", IntegerType())]
        )
        df = self.file_format.reader(self.folder.spark, schema).load(self.folder.path)
        return df.filter(col("batch") <= latest_batch)


class VersionedTable(BatchTable):
    """A state table with a full snapshot per batch, so a replay can start from the previous version."""

    _prefix = "version-"

    def read(self) -> DataFrame:
        return self.read_batch(self._committed()[-1])

    def discard_own_versions(self, before: int) -> None:
        """Delete versions older than ``before`` written by this instance. Versions from earlier runs are retained."""
        for batch in [batch for batch in self._written if batch < before]:
            self.batch_folder(batch).remove()
            self._written.remove(batch)


class UpsertTable(BatchTable):
    """A merge-on-read table: batches store only changed rows, and reads return the latest row per key.

    Every 16th batch is a full snapshot, which bounds the number of batches a read has to scan.
    """

    _full_every = 16

    def __init__(self, folder: Folder, keys: Sequence[str]):
        super().__init__(folder)
        self.keys = keys

    def commit(self, df: DataFrame, batch: int | None = None) -> int:
        batch = self.next_batch() if batch is None else batch
        df = df.withColumn("changed_in", lit(batch))
        if batch % self._full_every == 0 and self.batches():
            df = self._newest(df.unionByName(self.read()))
        return super().commit(df, batch)

    def read(
        self, only: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, with the batch that last modified it in ``changed_in``.

        ``before`` limits the read to earlier batches. ``only`` holds the keys to read, using a subset of the key
        columns. Other keys are filtered out before deduplication.
        """
        batches = [
            batch for batch in self._committed() if before is None or batch < before
        ]
        last_snapshot = max(
            (batch for batch in batches if batch % self._full_every == 0), default=0
        )
        paths = [
            self.batch_folder(batch).path for batch in batches if batch >= last_snapshot
        ]
        changes = self.file_format.reader(self.folder.spark, self._schema).load(paths)
        if only is not None:
            changes = skew_safe_join(changes, only, only.columns, "left_semi")
        return self._newest(changes) if len(paths) > 1 else changes

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("changed_in"))
        )
        return (
            changes.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the order and types of a DDL schema."""
    return df.select(
        *(
            named(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )


def append_rows(table: AppendTable, df: DataFrame, schema: str) -> DataFrame:
    """Conform ``df`` to the schema, append it to the table and return the stored batch."""
    return table.store(conform_to_schema(df, schema))


def get_or_create_table(initial_df: DataFrame, folder: Folder) -> AppendTable:
    """Return the table in ``folder``, creating it from ``initial_df`` if it does not exist."""
    table = AppendTable(folder)
    table.commit(initial_df, batch=0)
    return table
