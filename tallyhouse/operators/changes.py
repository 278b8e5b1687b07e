"""Table operations, such as upserts and retention, that return the resulting table as a DataFrame."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_diff, date_sub, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.text import named
from tallyhouse.functions.times import day


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of strings and numbers. Unlike ``createDataFrame``, this needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def replace_by_key(
    target: DataFrame,
    affected_keys: DataFrame,
    keys: Sequence[str],
    new_rows: DataFrame,
) -> DataFrame:
    """Delete ``affected_keys`` from ``target`` and insert their new rows. ``target`` must have one row per key.

    The ``action`` column marks each row as kept, replaced or inserted.
    """
    unchanged_rows = target.join(
        affected_keys.select(*keys).distinct(), list(keys), "left_anti"
    ).withColumn("action", lit("kept"))
    existing_keys = target.select(*keys, lit("replaced").alias("action"))
    return unchanged_rows.unionByName(
        new_rows.join(existing_keys, list(keys), "left").fillna("inserted", ["action"])
    )


def retain_recent(
    df: DataFrame, date_column: str, as_of: date | str, days: int = 730
) -> DataFrame:
    """Keep the rows whose date is at most ``days`` before ``as_of``, and add their ``age_days``."""
    recent_df = df.filter(named(date_column) >= date_sub(day(as_of), days))
    return recent_df.withColumn(
        "age_days", date_diff(day(as_of), named(date_column)).cast("long")
    )
