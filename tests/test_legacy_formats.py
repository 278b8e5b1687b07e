from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions.byte_width import register_byte_functions
from tallyhouse.functions.times import (
    business_clock,
    parse_compact_timestamp,
    is_compact_timestamp,
)
from tallyhouse.operators import business_dates, legacy_text
from tests.support import assert_same_rows, make_df

TEXT = st.none() | st.text("ab \n\x7f\x80가«»😀$\\", max_size=12)
NUMBER = (
    st.none() | st.integers(-26, 26) | st.sampled_from([-(2**63), 2**31, 2**63 - 1])
)


def byte_to_char_indices(text: str) -> list[int]:
    """Return the character index for each byte of the text in the legacy encoding."""
    return [
        index
        for index, character in enumerate(text)
        for _ in range(1 if character.isascii() else 2)
    ]


def byte_substring(
    text: str | None, position: int | None, length: int | None
) -> str | None:
    if text is None or position is None:
        return None
    char_indices = byte_to_char_indices(text)
    start = (
        max(len(char_indices) + position, 0) if position < 0 else max(position - 1, 0)
    )
    end = len(char_indices) if length is None else start + max(length, 0)
    return "".join(
        character
        for index, character in enumerate(text)
        if index not in char_indices[:start] + char_indices[end:]
    )


def apply_sql_functions(spark, rows):
    register_byte_functions(spark)
    arguments_df = make_df(spark, "s string, p long, n long", rows)
    return arguments_df.selectExpr(
        "*", "substrb_euckr(s, p, n)", "byte_length_euckr(s)"
    )


def test_known_byte_substrings(spark):
    cases = [
        (1, 3, "ABC"),
        (4, 2, "가"),
        (4, 4, "가나"),
        (-4, 4, "나다"),
        (0, 2, "AB"),
        (5, 3, "나"),
        (4, None, "가나다"),
    ]
    cases += [(-99, 4, "ABC"), (5, 2, ""), (10, 1, ""), (1, 0, ""), (None, 1, None)]
    rows = [("ABC가나다", *case, 9) for case in cases]
    assert_same_rows(apply_sql_functions(spark, [row[:3] for row in rows]), rows)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(TEXT, min_size=8, max_size=20, unique=True),
    st.lists(NUMBER, min_size=12, max_size=20, unique=True),
)
def test_sql_byte_functions_match_reference_implementation(spark, texts, numbers):
    rows = list(product(texts, numbers, numbers))
    expected = [
        (*row, byte_substring(*row), len(byte_to_char_indices(row[0] or "")) or None)
        for row in rows
    ]
    assert_same_rows(apply_sql_functions(spark, rows), expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(TEXT, min_size=20, max_size=60, unique=True),
    st.lists(
        st.tuples(st.integers(1, 20), st.none() | st.integers(1, 9)),
        min_size=4,
        max_size=8,
        unique=True,
    ),
)
def test_slice_byte_fields_matches_reference_implementation(spark, texts, fields):
    layout = {f"field_{index}": field for index, field in enumerate(fields)}
    sliced_df = legacy_text.slice_byte_fields(
        make_df(spark, "record string", [(text,) for text in texts]), "record", layout
    )
    assert_same_rows(
        sliced_df,
        [(text, *(byte_substring(text, *field) for field in fields)) for text in texts],
    )


def test_compact_timestamp_parsing_matches_python_datetime(spark):
    def try_make_datetime(parts) -> datetime | None:
        try:
            return datetime(*parts)
        except ValueError:
            return None

    cases = [(year, 2, 29, 0, 0, 0) for year in range(10_000)]
    cases += [
        (*day, 2, 30, 0)
        for day in product([0, 1, 1582, 2024, 2026, 9999], range(14), range(33))
    ]
    cases += [
        (2026, 3, 8, *time)
        for time in product([0, 2, 23, 24], [0, 59, 60], [0, 59, 60])
    ]
    expected = [
        (
            "{:04}{:02}{:02}{:02}{:02}{:02}".format(*parts),
            try_make_datetime(parts) is not None,
            try_make_datetime(parts),
        )
        for parts in cases
    ]
    df = make_df(spark, "text string", [row[:1] for row in expected])
    text_col = col("text")
    assert_same_rows(
        df.select(
            text_col, is_compact_timestamp(text_col), parse_compact_timestamp(text_col)
        ),
        expected,
    )


def test_relative_dates_at_month_and_year_ends(spark):
    dates_df = make_df(
        spark,
        "base string",
        [("20240331",), ("202601",), ("20260230",), ("189912",), (None,)],
    )
    result_df = business_dates.with_relative_dates(dates_df, "base").selectExpr(
        "work_date",
        "month_end",
        "previous_day",
        "next_month",
        "previous_month_end",
        "months_back[13]",
        "month_back_24",
    )
    assert_same_rows(
        result_df,
        [
            (
                "20240331",
                "20240331",
                "20240330",
                "202404",
                "20240229",
                "202301",
                "202203",
            ),
            (
                "20260101",
                "20260131",
                "20251231",
                "202602",
                "20251231",
                "202411",
                "202401",
            ),
        ],
    )


def test_audit_stamps_roll_over_at_seoul_midnight_and_default_to_now(spark):
    loads_df = make_df(spark, "at timestamp", [(datetime(2026, 1, 1, 15, tzinfo=UTC),)])
    start_date = f"{business_clock():%Y%m%d}"
    row = business_dates.with_audit_stamps(loads_df, "at").first()
    assert (row.loaded_seoul, row.business_date) == (datetime(2026, 1, 2), "20260102")
    assert start_date <= row.audit_date <= f"{business_clock():%Y%m%d}"
    with pytest.raises(ValueError, match="UTC offset"):
        business_dates.with_audit_stamps(loads_df, "at", "2026-01-01 00:00")
