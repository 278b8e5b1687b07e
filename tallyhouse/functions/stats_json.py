"""Serialize and parse the JSON metrics stored in validation snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform_values,
    try_element_at,
    when,
)

METRIC_TYPE = "decimal(38,2)"

# Spark parses a number with an exponent as a double, which loses cent precision on large sums. Numbers are
# therefore rewritten as marker-prefixed strings before parsing, and cast from their digits afterwards. The marker
# is a Unicode noncharacter, which is reserved for internal use and does not occur in text.
_NUMBER_MARKER = chr(0xFDD0)
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def stats_to_json(fields: Mapping[str, Column | Mapping]) -> Column:
    """Serialize fields to a JSON object, preserving order and nulls. Mappings become nested objects."""
    return to_json(_build_struct(fields), {"ignoreNullFields": "false"})


def _build_struct(fields: Mapping[str, Column | Mapping]) -> Column:
    return struct(
        *(
            (_build_struct(value) if isinstance(value, Mapping) else value).alias(key)
            for key, value in fields.items()
        )
    )


def parse_object(text: Column, keys: Sequence[str], nested_key: str) -> Column:
    """Parse ``keys`` and the object at ``nested_key`` from a JSON object once, for use with the accessors below.

    Duplicate keys resolve to the last value. Spark stops reading after one value, so the text is wrapped in an array
    and followed by a sentinel element. Finding the sentinel confirms that the text was exactly one complete object.
    """
    fields_ddl = ", ".join(
        [
            *(f"{key}: variant" for key in keys),
            f"{nested_key}: map<string,string>",
            f"`{_NUMBER_MARKER}`: boolean",
        ]
    )
    marked_json = regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    wrapped_json = concat(lit("["), marked_json, lit(f',{{"{_NUMBER_MARKER}":true}}]'))
    return from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)


def parse_stats(text: Column) -> Column:
    """Parse a profile's stats JSON with ``parse_object``."""
    return parse_object(
        text, ("FILTER_TYPE", "FILTER_VALUE", "FILTER_CNT"), "METRICS_CNT"
    )


def has_key(stats: Column, key: str) -> Column:
    """Check whether the object contains ``key``, even if its value is null."""
    return _value(stats, key).isNotNull()


def get_string(stats: Column, key: str) -> Column:
    """Return the string at ``key``, or null for any other type."""
    text = _value(stats, key).try_cast("string")
    return when(
        (schema_of_variant(_value(stats, key)) == "STRING")
        & ~text.startswith(_NUMBER_MARKER),
        text,
    )


def get_number(stats: Column, key: str, data_type: str = METRIC_TYPE) -> Column:
    """Return the number at ``key``, or null for any other type. Rounds half up to two decimals by default."""
    return _number(_value(stats, key).try_cast("string"), data_type)


def get_integer(stats: Column, key: str) -> Column:
    """Return the integer at ``key``, in any numeric notation, or null for any other value."""
    number = get_number(stats, key, "decimal(38,19)")
    return coalesce(
        get_number(stats, key, "long"), when(number % 1 == 0, number.try_cast("long"))
    )


def get_number_map(stats: Column, key: str, data_type: str = METRIC_TYPE) -> Column:
    """Return the nested object at ``key`` as a map, with values parsed as in ``get_number``."""
    reversed_entries = reverse(map_entries(_value(stats, key)))
    deduped_entries = F.filter(
        reversed_entries,
        lambda entry, index: array_position(reversed_entries["key"], entry["key"])
        > index,
    )
    return transform_values(
        map_from_entries(deduped_entries), lambda _, text: _number(text, data_type)
    )


def get_nested_number(stats: Column, key: str, name: str) -> Column:
    """Return a single value of ``get_number_map`` without parsing the other values."""
    values = F.filter(
        map_entries(_value(stats, key)), lambda entry: entry["key"] == name
    )["value"]
    return _number(try_element_at(values, lit(-1)), METRIC_TYPE)


def _value(stats: Column, key: str) -> Column:
    return when(get(stats, 1)[_NUMBER_MARKER], get(stats, 0)[key])


def _number(text: Column, data_type: str) -> Column:
    return when(
        text.startswith(_NUMBER_MARKER), substr(text, lit(2)).try_cast(data_type)
    )
