"""Text helpers that follow Unicode rather than ASCII rules."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    lpad,
    split,
    translate,
    upper,
    when,
)

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots, spaces or Korean characters."""
    return col("`" + name.replace("`", "``") + "`")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def word(text: Column | str, position: int) -> Column:
    """Return the word at a 1-based position, or null if the text has fewer words."""
    return get(split(trim_whitespace(text), r"\p{IsWhite_Space}+"), position - 1)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_upper_case(text: Column) -> Column:
    """Uppercase text, using Spark's ``upper`` only when needed because its Unicode tables take seconds to load."""
    needs_unicode_casing = text.rlike(r"[\P{ASCII}&&[\p{IsLowercase}\p{IsTitlecase}]]")
    return when(needs_unicode_casing, upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width``. It must be non-negative and have at most ``width`` digits."""
    return lpad(number.cast("string"), width, "0")


def is_flag_enabled(flag: Column) -> Column:
    """Check whether a manually maintained Y/N flag is enabled. An empty string counts as enabled."""
    return flag.isin("", "Y", "y")
