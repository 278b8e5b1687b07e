"""Parse manually maintained CSV control lists, allowing per-file column order, comments and extra whitespace."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    ltrim,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_replace,
    reverse,
    shiftleft,
    size,
    split,
    substring_index,
    transform,
    when,
)

from tallyhouse.functions.csv_line import parse_csv_line
from tallyhouse.functions.text import is_flag_enabled, trim_whitespace
from tallyhouse.operators.skew import range_bucket_id, skew_safe_join, with_row_number

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Fields of the data warehouse (dw) and data mart (dm) job lists.
CATALOG_FIELDS = {
    "dw": [
        "mid",
        "pgm_id",
        "job_d",
        "target_table",
        "job_seq",
        "temp_table",
        "cycle",
        "use_yn",
    ],
    "dm": ["mid", "pgm_id", "job_d", "tbl_nm", "cycle", "use_yn"],
}
CATALOG_COLUMNS = [
    "mid",
    "pgm_id",
    "job_d",
    "target_table",
    "job_seq",
    "temp_table",
    "tbl_nm",
    "cycle",
    "use_yn",
]


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Split files (``path``, ``list_type``, ``text``) into one row per line, numbered in path order."""
    numbered_files = with_row_number(
        files, "file_id", [], ["path"], range_bucket_id(files, ["path"])
    )
    lines = numbered_files.select(
        "file_id",
        "list_type",
        posexplode(split("text", r"\r\n?|\n")).alias("n", "line_text"),
    )
    return lines.select(
        (shiftleft("file_id", 32) + col("n")).alias("line_id"),
        "file_id",
        "list_type",
        "line_text",
    )


def parse_control_records(
    lines: DataFrame, list_types: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines into records, skipping headers, blank lines and comments. Use ``field`` to read values by name."""
    names = col("names")

    def find_last_index(name: Column) -> Column:
        return (size(names) - array_position(reverse(names), name)).cast("int")

    distinct_names = array_remove(array_distinct(names), "")
    headers = (
        lines.groupBy("file_id")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header"),
        )
        .withColumn("names", parse_csv_line(ltrim("header", lit(BYTE_ORDER_MARK))))
        .withColumn(
            "positions",
            map_from_arrays(distinct_names, transform(distinct_names, find_last_index)),
        )
        .select("file_id", "header_id", "positions")
    )
    selected_lines = (
        lines
        if list_types is None
        else lines.filter(col("list_type").isin(*list_types))
    )
    return (
        skew_safe_join(selected_lines, headers, ["file_id"])
        .filter(col("line_id") > col("header_id"))
        .select(
            "file_id",
            "line_id",
            "list_type",
            "positions",
            parse_csv_line(col("line_text")).alias("fields"),
        )
        .filter(
            (array_join("fields", "") != "")
            & ~trim_whitespace(col("fields")[0]).startswith("#")
        )
    )


def field(name: str) -> Column:
    """Return a trimmed field from ``parse_control_records`` output, or an empty string if the file or line lacks it."""
    return _get_field_at(col("positions")[name])


def _get_field_at(position: Column) -> Column:
    return coalesce(trim_whitespace(get("fields", position)), lit(""))


def read_control_csv(lines: DataFrame) -> DataFrame:
    """Return one row per record and named field. If a column name is duplicated, use its last occurrence."""
    cells = parse_control_records(lines).select(
        "*", explode("positions").alias("field_name", "position")
    )
    value = _get_field_at(col("position"))
    return cells.select(
        "file_id", "line_id", "list_type", "field_name", value.alias("field_value")
    )


def job_catalog(lines: DataFrame) -> DataFrame:
    """Combine the warehouse and mart job lists into one catalog. Fields not defined for a list type are null."""

    def build_column(name: str) -> Column:
        list_types = [
            list_type for list_type, fields in CATALOG_FIELDS.items() if name in fields
        ]
        return when(col("list_type").isin(*list_types), field(name)).alias(name)

    records = parse_control_records(lines, list(CATALOG_FIELDS))
    return records.select(
        "line_id",
        col("list_type").alias("program_type"),
        *map(build_column, CATALOG_COLUMNS)
    )


def is_enabled() -> Column:
    return is_flag_enabled(col("use_yn"))


def script_name() -> Column:
    """Return the file name of a catalog job's script."""
    return substring_index("pgm_id", "/", -1)


def program() -> Column:
    """Return the program ID used in a catalog job's logs: its script name without the extension."""
    return regexp_replace(script_name(), r"\.[^.]*\z", "")
