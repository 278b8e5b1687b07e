"""Helpers for running Python functions on whole texts inside Spark tasks, in size-bounded Arrow blocks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import create_scratch_folder

BLOCK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64

type Columns = Sequence[pa.Array | np.ndarray | Sequence]


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[Column | str],
    func: Callable[..., Columns | Iterator[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to blocks of ``input_columns``, passed as Arrow arrays.

    Only the input columns are serialized to Python. The first determines the block size and must be a non-null string
    or binary column. ``func`` may yield a large result in consecutive chunks instead of returning it.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_blocks(
            map(pa.RecordBatch.from_struct_array, batches), block_bytes
        ):
            computed = func(*block.columns)
            for columns in computed if isinstance(computed, Iterator) else [computed]:
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it for a filter.
    result = arrow_udf(process_batches, return_type).asNondeterministic()(
        struct(*input_columns)
    )
    name = temp_column_name()
    return (
        df.withColumn(name, result)
        .withColumns({field: col(name)[field] for field in return_type.names})
        .drop(name)
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each partition's blocks to any number of output rows. Blocks are sized as in ``with_computed_columns``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(iter_blocks(batches, block_bytes))
        )

    return df.mapInArrow(process_batches, schema)


def distributed_bincount(
    df: DataFrame, get_bins: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count how often ``get_bins`` returns each integer below ``num_bins`` across all blocks of the DataFrame.

    Each task shuffles at most ``num_bins`` rows, and at most that many are collected to the driver.
    """

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(
            (np.bincount(get_bins(block), minlength=num_bins) for block in blocks),
            np.zeros(num_bins, np.int64),
        )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    sums = (
        map_blocks(df, count_partition, "number int, n long")
        .groupBy("number")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(num_bins, np.int64)
    totals[sums["number"].to_numpy()] = sums["n"].to_numpy()
    return totals


def vectorize_text_function(
    func: Callable[[str], tuple],
) -> Callable[[pa.Array], Columns]:
    """Wrap a function that maps one text to a tuple so that it maps an array of texts to columns."""
    return lambda texts: list(zip(*map(func, texts.to_pylist()), strict=True))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each at the row where the first column's total size reaches ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch.column(0)).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        first_row = 0
        while first_row < len(batch):
            consumed_bytes = end_offsets[first_row - 1] if first_row else 0
            last_row = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)),
                len(batch) - 1,
            )
            pending.append(batch.slice(first_row, last_row + 1 - first_row))
            remaining_bytes -= end_offsets[last_row] - consumed_bytes
            first_row = last_row + 1
            if remaining_bytes <= 0:
                block = _concat_batches(pending)
                pending = []
                remaining_bytes = block_bytes
                yield block
                # Otherwise Arrow retains each task's peak memory for the lifetime of its Python worker.
                pa.default_memory_pool().release_unused()
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, including those that replace lost ones."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(files("tallyhouse"), "tallyhouse"):
            archive.writestr(path, source)
    zip_path = create_scratch_folder(spark) / f"tallyhouse{temp_column_name()}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
