"""Corpus table access and row-level helpers shared by all operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyhouse.llm.tasks import temp_column_name
from tallyhouse.sources.inputs import read_input

ROW_KEY = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_input(spark, data_dir, "documents")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def exclude_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents on ``row_key`` against the single-column DataFrame ``keys``.

    Spark broadcasts materialized keys if their measured size is small enough, and otherwise shuffles both sides.
    """
    key_column = temp_column_name()
    return docs.join(keys.toDF(key_column), row_key() == col(key_column), "left_anti")


def literal_lookup_array(values: Sequence[int]) -> Column:
    """Build a constant lookup array. Passing it as a JSON string takes one JVM call instead of one per value."""
    return from_json(lit(json.dumps(values)), "array<long>")
