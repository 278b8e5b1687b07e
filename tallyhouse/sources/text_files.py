"""Read small UTF-8 files, such as scripts and config files, from any Spark-supported file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from tallyhouse.sources.folders import Folder


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file as text, stripping any byte order mark."""
    return Folder(spark, path).read_bytes().decode("utf-8-sig")


def read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path``, ``name`` and ``text`` of each matching file, or no rows if the folder is missing."""
    paths = [folder] if Folder(spark, folder).exists() else []
    return spark.read.text(paths, wholetext=True, pathGlobFilter=pattern).select(
        col("_metadata.file_path").alias("path"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias("name"),
        col("value").alias("text"),
    )
