"""File formats that jobs exchange, with read and write options for lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to ``path``, which must not already exist."""
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)

    def reader(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrameReader:
        reader = spark.read.format(self.name).options(**self.read_options)
        return reader.schema(schema) if schema else reader


PARQUET = FileFormat("parquet")

# One UTF-8 object per line. Spark leaves non-ASCII text unescaped.
JSON_LINES = FileFormat("json", read_options={"mode": "FAILFAST"})

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV with a header row, where null is an empty field and an empty string is a pair of quotes. The reader converts
# any value equal to ``nullValue`` to null, quoted or not, so use a random sentinel that will not match real data.
CSV_EXTRACT = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
)

# Match a line holding a complete CSV record. Exclude whitespace-only lines, which only multiLine mode preserves.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A\x{{FEFF}}?(?![\x00-\x20]+\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
)


def read_extract(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a CSV extract with all columns as strings.

    A file is splittable across tasks only if its values contain no line breaks. If ``multiline`` is None, it is
    detected with a plain-text scan, which is always splittable.
    """
    if multiline is None:
        multiline = (
            spark.read.text(path)
            .filter(~col("value").rlike(_CSV_RECORD_PATTERN))
            .count()
            > 0
        )
    return CSV_EXTRACT.reader(spark).option("multiLine", multiline).load(path)
