"""Jobs that reconcile sales slip extracts between the source and target systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import extracts
from tallyhouse.operators.snapshots import SIDES
from tallyhouse.sources.folders import (
    materialized,
    resolve_output_folder,
    temporary_folder,
)
from tallyhouse.sources.formats import CSV_EXTRACT, read_extract
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.published import ReplaceTable


def compare_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: tuple[str, ...] = ("loaded_at",),
    files: tuple[str, ...] = (),
    line_breaks: bool | None = None,
) -> DataFrame:
    """Write the rows that differ between the source and target CSV extracts.

    ``files`` names two CSV files with headers in ``data_dir``, which are compared as strings. If omitted,
    the extracts are first exported from the slips table. ``line_breaks`` specifies whether the files contain
    multiline values; setting it skips the scan that detects them.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    if files:
        source, target = (
            read_extract(spark, f"{data_dir}/{name}", line_breaks) for name in files
        )
    else:
        slips = _read_slips(spark, data_dir).filter(col("side").isin(*SIDES))
        csv_slips = ReplaceTable(
            output_folder / "slip_extracts_csv", ["side"], CSV_EXTRACT
        ).store(slips)
        source, target = (
            csv_slips.filter(col("side") == side).drop("side") for side in SIDES
        )
    return ReplaceTable(output_folder / "extract_differences").store(
        extracts.compare_extracts(source, target, exclude)
    )


def extract_column_diffs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the columns the migration changed for each slip, writing unmatched slips to a separate table."""
    output_folder = resolve_output_folder(spark, out_dir)
    with temporary_folder(spark) as scratch:
        mismatches = materialized(_find_mismatched_slips(spark, data_dir), scratch)
        ReplaceTable(output_folder / "unpaired_slips").commit(
            mismatches.select("slip_no", "problem").dropna(subset="problem")
        )
        return ReplaceTable(output_folder / "column_differences").store(
            extracts.find_column_diffs(mismatches, "slip_no")
        )


def extract_diff_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatched values by column and likely cause, such as padding or rounding."""
    return extracts.count_diff_causes(
        _find_mismatched_slips(spark, data_dir), "slip_no"
    )


def reconcile_extract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily aggregates between the two extracts and flag the days that do not match."""
    distinct_count_columns = {"members": "member_no", "merchants": "merchant_name"}
    return extracts.compare_profiles(
        _read_slips(spark, data_dir), "stat_dt", "sales_amount", distinct_count_columns
    )


def preview_table(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` slips and the total row count per system, as a post-load sanity check."""
    slips = _read_slips(spark, data_dir)
    return extracts.preview_table(
        slips, "side", slips.drop("side", "loaded_at").columns, count
    )


def _read_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "slip_extracts")


def _find_mismatched_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    slips = _read_slips(spark, data_dir)
    return extracts.find_mismatched_keys(
        slips, "slip_no", slips.drop("slip_no", "side", "loaded_at").columns
    )
