"""DataFrame operations for legacy text fields with byte-based lengths and offsets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from tallyhouse.functions.byte_width import byte_length, byte_mask, substring_by_bytes
from tallyhouse.functions.text import named


def measure_byte_widths(df: DataFrame, byte_limits: Mapping[str, int]) -> DataFrame:
    """Return byte width statistics and overflow counts for each column in ``byte_limits``, in a single scan.

    ``over_in_bytes_only`` counts the overflowing values that would fit if the limit were in characters.
    """
    width_columns = {name: f"_width_{index}" for index, name in enumerate(byte_limits)}
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).cast("long").alias("byte_limit"),
            count(width_columns[name]).alias("measured"),
            F.max(width_columns[name]).alias("max_bytes"),
            F.sum(width_columns[name]).alias("total_bytes"),
            count_if(col(width_columns[name]) > limit).alias("over_limit"),
            count_if(
                (col(width_columns[name]) > limit) & (length(named(name)) <= limit)
            ).alias("over_in_bytes_only"),
        )
        for name, limit in byte_limits.items()
    ]
    widths_df = df.withColumns(
        {
            width_column: byte_length(named(name))
            for name, width_column in width_columns.items()
        }
    )
    return widths_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def slice_byte_fields(
    df: DataFrame, column: str, layout: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Parse a fixed-width record into additional columns by byte position.

    ``layout`` maps each field to its 1-based start byte and its width, or None to read to the end of the record.
    A multibyte character that spans a field boundary is excluded from both fields.
    """
    fields = {}
    for name, (start, width) in layout.items():
        if start < 1 or (width is not None and width < 1):
            raise ValueError(f"field {name} needs a position and a width of at least 1")
        fields[name] = substring_by_bytes(
            named(column), col("_mask"), start, width and start + width - 1
        )
    return (
        df.withColumn("_mask", byte_mask(named(column)))
        .withColumns(fields)
        .drop("_mask")
    )
