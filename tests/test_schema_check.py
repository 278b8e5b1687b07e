import logging

import pytest

from tallyhouse.operators.verification_report import require_unique_keys
from tests.support import table

FINDING = {"layer": "DW", "table_name": " T\t", "message": " m ", "check_class": "01"}
PREVIOUS_REPORT_ROW = {
    "base_date": "20260331",
    "layer": "DW",
    "table_name": "T",
    "column_name": "c",
    "check_class": "03",
    "check_type": "04",
}


def test_duplicate_report_key_is_rejected(spark):
    report_df = table(
        spark, "report_history", [PREVIOUS_REPORT_ROW | {"round_no": "01"}]
    )
    with pytest.raises(ValueError, match="would repeat"):
        require_unique_keys(report_df, report_df)
