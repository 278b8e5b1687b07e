import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.operators import extracts as operators
from tallyhouse.plans import extracts
from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.formats import CSV_EXTRACT, read_extract
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.published import ReplaceTable
from tests.support import assert_same_rows, make_df, write_inputs


def test_csv_extract_round_trips_arbitrary_text(spark, tmp_path):
    rng, characters = (
        random.Random(1),
        'a가😀 \t\n\r",\\#\0\N{ZERO WIDTH NO-BREAK SPACE}',
    )

    def generate_text() -> str | None:
        return rng.choice([None, "".join(rng.choices(characters, k=rng.randrange(5)))])

    rows = [
        (generate_text(), generate_text(), generate_text()) for _ in range(5_000)
    ] + [("가" * 2_000_000, "", None)]
    table = ReplaceTable(Folder(spark, tmp_path / "t"), file_format=CSV_EXTRACT)
    assert_same_rows(
        table.store(make_df(spark, "a string, b string, c string", rows)), rows
    )


@pytest.mark.parametrize("name", ["slip_extracts", "bill_lines", "step_calls"])
def test_csv_extract_round_trips_all_data_types(spark, odd_data, tmp_path, name):
    df = read_input(spark, odd_data, name)
    assert_same_rows(
        ReplaceTable(Folder(spark, tmp_path / "t"), file_format=CSV_EXTRACT).store(df),
        df,
    )


def test_compare_extracts_reports_unmatched_duplicates_per_side(spark, monkeypatch):
    monkeypatch.setattr(operators, "COPIES_PER_CHUNK", 3)
    source_df = make_df(
        spark, "`값.1` string, load long", [("a", 1)] * 9 + [(None, 1), ("same", 1)]
    )
    target_df = make_df(
        spark,
        "`값.1` string, load long",
        [("a", 2)] * 2 + [("", 2)] * 6 + [("same", 2)],
    )
    expected = [("source", "a")] * 7 + [("source", None)] + [("target", "")] * 6
    assert_same_rows(
        operators.compare_extracts(source_df, target_df, ["load"]), expected
    )
    assert operators.compare_extracts(source_df, target_df).count() == 20
    assert operators.compare_extracts(source_df, source_df).isEmpty()
    with pytest.raises(ValueError, match="unknown columns"):
        operators.compare_extracts(source_df, target_df, ["typo"])


def test_external_extracts_are_compared_by_column_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        '번호,name,at\n1,"a,b",9\n2,"",9\n', encoding="utf-8"
    )
    (tmp_path / "new.csv").write_text(
        'name,at,번호\r\n"a,b",10,1\r\n,10,2\r\n', encoding="utf-8"
    )
    diff_df = extracts.compare_extracts(
        spark, str(tmp_path), exclude=("at",), files=("old.csv", "new.csv")
    )
    assert_same_rows(diff_df, [("source", "2", ""), ("target", "2", None)])


def test_unmatched_and_conflicting_slips_are_reported(spark, tmp_path):
    rows = [
        (1, "source", 1),
        (2, "target", 1),
        (3, "source", 1),
        (3, "source", 2),
        (3, "target", 1),
    ]
    rows += [(4, "source", 1), (4, "source", 1), (4, "target", None)]
    data_dir = write_inputs(
        tmp_path / "in",
        slip_extracts=[{"slip_no": n, "side": s, "member_no": m} for n, s, m in rows],
    )
    assert_same_rows(
        extracts.extract_column_diffs(spark, data_dir, str(tmp_path)),
        [(4, "member_no", "1", None)],
    )
    unpaired_df = ReplaceTable(Folder(spark, tmp_path / "unpaired_slips")).read()
    assert_same_rows(
        unpaired_df, [(1, "source_only"), (2, "target_only"), (3, "conflicting_rows")]
    )


def test_compare_extracts_rejects_mismatched_headers_in_either_order(spark, tmp_path):
    (tmp_path / "old.csv").write_text("id\n1\n")
    (tmp_path / "new.csv").write_text("id,extra\n1,x\n")
    for files in (("old.csv", "new.csv"), ("new.csv", "old.csv")):
        with pytest.raises(
            ValueError, match=r"only one extract has the columns \['extra'\]"
        ):
            extracts.compare_extracts(spark, str(tmp_path), exclude=(), files=files)
        assert extracts.compare_extracts(
            spark, str(tmp_path), exclude=("extra",), files=files
        ).isEmpty()


@pytest.mark.parametrize("last", ["", "two\nlines", "old\rbreak"])
def test_large_extract_is_split_into_partitions_unless_multiline(spark, tmp_path, last):
    rows = [(str(i), 'say "가", ok') for i in range(20_000)] + [("last", last)]
    lines = [f'{key},"{text.replace('"', '""')}"\r\n' for key, text in rows]
    (tmp_path / "large.csv").write_bytes(
        "".join(["key,text\r\n", *lines, "null,\r\n"]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        actual_rows = (
            read_extract(spark, str(tmp_path / "large.csv"))
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    assert_same_rows([row[:2] for row in actual_rows], [*rows, ("null", None)])
    assert (len({row[2] for row in actual_rows}) > 5) == (not last)


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            "string",
            [
                ("", None, "null_or_empty"),
                ("a", None, "lost"),
                (None, "a", "filled_in"),
                ("", " ", "padding"),
            ],
        ),
        (
            "string",
            [
                ("120", "12", "cut_off"),
                ("가", "\u1100\u1161", "decomposed"),
                ("1.4", "1.0", "other"),
            ],
        ),
        (
            "long",
            [
                (120, 12, "other"),
                (5, -5, "sign_flip"),
                (1499, 1500, "rounding"),
                (5000, 0, "other"),
            ],
        ),
        (
            "decimal(15,2)",
            [
                (Decimal("32900.00"), Decimal("32000.00"), "rounding"),
                (Decimal("-0.45"), Decimal("-0.50"), "rounding"),
                (Decimal("900.00"), Decimal("0.00"), "rounding"),
                (Decimal("32900.00"), Decimal("31000.00"), "other"),
            ],
        ),
        (
            "date",
            [
                (date(2026, 1, 1), date(2025, 12, 31), "date_shift"),
                (date(2026, 1, 2), date(2026, 2, 1), "other"),
            ],
        ),
        (
            "timestamp_ntz",
            [
                (datetime(2026, 1, 1, 9), datetime(2026, 1, 1), "zone_shift"),
                (datetime(2026, 1, 1, 0, 0, 0, 500), datetime(2026, 1, 1), "rounding"),
                (datetime(2026, 1, 1, 0, 1), datetime(2026, 1, 1), "other"),
            ],
        ),
    ],
)
def test_diff_causes_are_classified_by_data_type(spark, kind, cases):
    columns_ddl = ", ".join(f"c{i} {kind}" for i in range(len(cases)))
    source_values, target_values, causes = zip(*cases, strict=True)
    df = make_df(
        spark,
        f"id long, side string, {columns_ddl}",
        [(7, "source", *source_values), (7, "target", *target_values)],
    )
    cause_counts_df = operators.count_diff_causes(
        operators.find_mismatched_keys(df, "id", df.columns[2:]), "id"
    )
    assert_same_rows(
        cause_counts_df, [(f"c{i}", cause, 1, 7) for i, cause in enumerate(causes)]
    )


def test_amount_and_date_diffs_in_sample_data_have_known_causes(spark, data_root):
    causes_df = extracts.extract_diff_causes(spark, str(data_root / "sf0.1")).select(
        "column_name", "cause"
    )
    filtered_df = causes_df.filter("column_name IN ('sales_amount', 'stat_dt')")
    assert_same_rows(
        filtered_df, [("sales_amount", "rounding"), ("stat_dt", "date_shift")]
    )
