"""Parse CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of untrimmed fields.

    A field that starts with a double quote may contain commas and escapes quotes by doubling them. An unclosed
    quote runs to the end of the line, and text after a closing quote stays part of the field.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
