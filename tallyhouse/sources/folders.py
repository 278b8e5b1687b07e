"""Folder operations on any Spark-configured file system, and scratch space on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._hadoop
        fs.mkdirs(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that this run created and named itself."""
        fs, path = self._hadoop
        fs.delete(path, True)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._hadoop
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        fs, path = self._hadoop
        if not fs.isFile(path):
            raise FileNotFoundError(self.path)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at this path. Fails if the file already exists."""
        fs, path = self._hadoop
        with closing(fs.create(path, False)) as stream:
            stream.write(bytearray(content))

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. Fails if the target exists, including when a concurrent writer has just created it."""
        fs, path = self._hadoop
        moved = not target.exists() and fs.rename(path, target._hadoop[1])
        # If the target was created after the existence check, the rename moves the source inside it.
        if not moved or (target / path.getName()).exists():
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    @cached_property
    def _hadoop(self):
        path = _hadoop_path_class(self.spark._jvm)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@cache
def _hadoop_path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder under the one that the cluster shares through ``spark.checkpoint.dir``.

    It lasts until the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = f"file:{tempfile.gettempdir()}"
    return _get_app_folder(spark, shared_dir) / uuid.uuid4().hex


@cache
def _get_app_folder(spark: SparkSession, shared: str) -> Folder:
    folder = Folder(spark, shared) / f"tallyhouse-{uuid.uuid4().hex}"
    folder.create()
    fs, path = folder._hadoop
    fs.deleteOnExit(path)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new scratch folder."""
    return Folder(spark, out_dir) if out_dir else create_scratch_folder(spark)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


def materialized(
    rows: DataFrame, within: Folder | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame by writing it to shared scratch space and reading it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = within / uuid.uuid4().hex if within else create_scratch_folder(spark)
    rows.write.parquet(folder.path, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder.path)
