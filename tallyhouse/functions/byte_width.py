"""Length and substring functions using legacy byte widths: one byte per character up to U+007F, otherwise two.

Byte positions are mapped to character positions using a mask with one character per byte, where each double-byte
character becomes an opening and a closing marker. This runs in linear time and avoids a Python UDF.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    when,
)

_NON_ASCII_PATTERN = r"[^\x00-\x7F]"
_OPENS, _CLOSES = "«", "»"

# (name, parameters, return type, body), in dependency order.
_SQL_FUNCTIONS = [
    (
        "byte_length_euckr",
        "source STRING",
        "BIGINT",
        f"CASE WHEN source <> '' THEN 2L * length(source) - length(regexp_replace(source, r'{_NON_ASCII_PATTERN}+', '')) END",
    ),
    (
        "legacy_byte_range",
        "source STRING, mask STRING, first_byte BIGINT, byte_count BIGINT",
        "STRING",
        f"""substr(
            left(source, length(replace(
                left(mask, int(least(first_byte - 1 + byte_count, length(mask)))), '{_OPENS}'))),
            length(replace(left(mask, int(first_byte - 1)), '{_CLOSES}')) + 1)""",
    ),
    (
        "legacy_byte_substring",
        "source STRING, mask STRING, pos BIGINT, len BIGINT",
        "STRING",
        """legacy_byte_range(
            source,
            mask,
            CASE WHEN pos < 0 THEN greatest(length(mask) + pos + 1, 1)
                 WHEN pos >= 0 THEN least(greatest(pos, 1), length(mask) + 1) END,
            greatest(least(len, length(mask)), 0))""",
    ),
    (
        "substrb_euckr",
        "source STRING, pos BIGINT, len BIGINT",
        "STRING",
        f"legacy_byte_substring(source, regexp_replace(source, r'{_NON_ASCII_PATTERN}', '{_OPENS}{_CLOSES}'), pos, len)",
    ),
]


def byte_length(text: Column) -> Column:
    """Return the length in legacy bytes, or null for null or empty text."""
    ascii_count = length(regexp_replace(text, _NON_ASCII_PATTERN + "+", ""))
    return when(text != "", length(text).cast("long") * 2 - ascii_count)


def byte_mask(text: Column) -> Column:
    """Build the mask for ``substring_by_bytes``. Compute it once per record and reuse it for all fields."""
    return regexp_replace(text, _NON_ASCII_PATTERN, _OPENS + _CLOSES)


def substring_by_bytes(
    text: Column, mask: Column, first_byte: int, last_byte: int | None
) -> Column:
    """Return the characters fully within a 1-based, inclusive byte range. ``last_byte=None`` reads to the end."""
    start_offset = length(replace(substring(mask, 1, first_byte - 1), lit(_CLOSES)))
    if last_byte is None:
        return substr(text, start_offset + 1)
    end_offset = length(replace(substring(mask, 1, last_byte), lit(_OPENS)))
    return substr(text, start_offset + 1, end_offset - start_offset)


def register_byte_functions(spark: SparkSession) -> None:
    """Register ``byte_length_euckr(text)`` and ``substrb_euckr(text, pos, len)`` as temporary SQL functions.

    Position 0 is treated as 1, a negative position counts from the end and a null length reads to the end.
    """
    for name, parameters, return_type, body in _SQL_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
        )
