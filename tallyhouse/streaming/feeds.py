"""Streaming file sources that read an externally populated inbox or replay a stored table in micro-batches."""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampNTZType

from tallyhouse.functions.times import epoch_seconds
from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import SCHEMAS, input_path, read_input
from tallyhouse.sources.tables import AppendTable, BatchTable

log = logging.getLogger(__name__)

MIN_MICRO_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class StreamSource:
    """A streaming source for one input table, used by a job that writes its tables to ``out``.

    Reads Parquet files from ``inbox`` if set; otherwise replays the stored table in micro-batches. A replay
    reads the table's files directly unless there are too few or ``ordered_by`` is set. In that case the
    table is split into chunks, each moved into the source folder once the previous one has been processed.
    """

    table: str
    data_dir: str
    out: Folder
    inbox: str | None = None
    ordered_by: str | None = None

    def catch_up(self, process_batch: Callable[[DataFrame, int], object]) -> None:
        """Resume from the checkpoint and call ``process_batch`` with each new micro-batch and its ID.

        An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent.
        """
        self._run(lambda df: df.writeStream.foreachBatch(process_batch), {})

    def maintain(
        self,
        table: BatchTable,
        transform: Callable[[DataFrame], DataFrame],
        output_mode: str,
        conf: Mapping[str, str],
    ) -> None:
        """Run a stateful query on all available data with ``conf`` overrides, committing each batch exactly once."""

        def commit_batch(df: DataFrame, batch_id: int) -> None:
            if table.batch_folder(batch_id).exists():
                # A replayed batch must still be evaluated so that Spark commits the state store.
                df.write.format("noop").mode("append").save()
            table.commit(df, batch_id)

        self._run(
            lambda df: transform(df)
            .writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch),
            conf,
        )

    def _run(
        self,
        build_writer: Callable[[DataFrame], DataStreamWriter],
        conf: Mapping[str, str],
    ) -> None:
        spark = self.out.spark
        source, options, pending_chunks = self._source()
        reader = spark.readStream.schema(SCHEMAS[self.table]).options(**options)
        with settings(spark, conf):
            query = build_writer(reader.parquet(source.path)).start(
                checkpointLocation=(self.out / "checkpoint").path
            )
        try:
            query.processAllAvailable()
            for chunk in pending_chunks:
                chunk.move_to(source / chunk.name)
                # Wait twice: the first call may return based on a file listing that started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
            state_operators = (
                op
                for progress in query.recentProgress
                for op in progress.stateOperators
            )
            if num_dropped := sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ):
                log.warning(
                    "%d row(s) of %s came out of order, too late to be counted",
                    num_dropped,
                    self.table,
                )
        finally:
            query.stop()

    def _source(self) -> tuple[Folder, dict[str, object], list[Folder]]:
        """Return the source folder, its reader options and any pending replay chunks."""
        spark = self.out.spark
        if self.inbox:
            return (
                Folder(spark, self.inbox),
                {"maxBytesPerTrigger": MAX_BATCH_BYTES},
                [],
            )
        input_df = read_input(spark, self.data_dir, self.table)
        landing_folder = self.out / "delivered"
        input_folder = Folder(spark, input_path(self.data_dir, self.table))
        num_files = len(input_df.inputFiles())
        num_chunks = max(
            MIN_MICRO_BATCHES, math.ceil(input_folder.size() / MAX_BATCH_BYTES)
        )
        if (
            num_files >= num_chunks
            and not self.ordered_by
            and not landing_folder.exists()
        ):
            return (
                input_folder,
                {"maxFilesPerTrigger": math.ceil(num_files / num_chunks)},
                [],
            )
        landing_folder.create()
        return (
            landing_folder,
            {"recursiveFileLookup": True},
            self._pending_deliveries(input_df, num_chunks),
        )

    def _pending_deliveries(self, df: DataFrame, num_chunks: int) -> list[Folder]:
        staging_table = AppendTable(self.out / "replay", ["delivery"])
        staged = staging_table.batch_folder(0)
        if not staging_table.batches():
            sort_key = self._position(df).cast("double")
            percentiles = [index / num_chunks for index in range(1, num_chunks)]
            bounds = df.agg(
                percentile_approx(sort_key, percentiles, 30 * num_chunks)
            ).first()[0]
            chunk_id_col = array_size(
                F.filter(lit(bounds or [0.0]), lambda bound: sort_key > bound)
            )
            staging_table.commit(df.withColumn("delivery", chunk_id_col))
            if bounds is None:
                # Replay an empty table as one empty file so that the job still creates its output tables.
                df.write.parquet((staged / "delivery=0").path)
        chunk_ids = sorted(
            int(name.partition("=")[2])
            for name in staged.names()
            if name.startswith("delivery=")
        )
        return [staged / f"delivery={chunk_id}" for chunk_id in chunk_ids]

    def _position(self, df: DataFrame) -> Column:
        if not self.ordered_by:
            return col("_metadata.row_index")
        is_timestamp_ntz = isinstance(
            df.schema[self.ordered_by].dataType, TimestampNTZType
        )
        return (
            epoch_seconds(col(self.ordered_by))
            if is_timestamp_ntz
            else col(self.ordered_by)
        )
