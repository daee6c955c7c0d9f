from datetime import date

import pytest

from promolens.errors import InputError
from promolens.operators import cleaning
from promolens.settings import Settings
from tests.helpers import get_final_plan, report, collect_sorted_rows

CONVERSIONS = {
    "market_area": {
        "NEW ZEALAND": "NZ",
        "Singapore": "Singapore",
        "JAPAN": "JAPAN",
        None: None,
    },
    "program_id": {
        "100001.0": "100001",
        "007": "7",
        "00": "0",
        "0A.0": "0A",
        "1.0.0": "1.0",
    },
    "campaign_end": {"20241231.0": "20241231", "0012": "0012", "1.0\n": "1.0\n"},
    "clicked": {
        "1,234,567": 1234567,
        None: 0,
        " 1,200 ": 1200,
        "-1": -1,
        "9" * 18: 10**18 - 1,
    },
    "email_title": {
        "Hi |A| and |B|!": "Hi First Name!",
        "A | B\nC | D": "A | B\nC | D",
        "|a\rb|": "First Name",
        "[QC]\u00a0 Sale": "Sale",
        "QC]Sale": "Sale",
        "Q[QC]C] Sale": "Sale",
        "[qc] Sale": "[qc] Sale",
    },
}


@pytest.mark.parametrize("column", CONVERSIONS)
def test_normalizes_column_values(spark, column):
    cases = CONVERSIONS[column]
    normalized_df = cleaning.normalize_lines(
        report(spark, *({column: raw} for raw in cases))
    )
    assert [
        value for _, value in collect_sorted_rows(normalized_df, "src_order", column)
    ] == list(cases.values())


def test_key_is_prefixed_not_padded_and_dates_are_parsed(spark):
    report_df = report(
        spark,
        {"campaign_id": "007.0", "executed_date": "20240229.0"},
        {"campaign_id": "1234567890", "executed_date": "00010101"},
        {"campaign_id": "M1"},
    )
    assert collect_sorted_rows(
        cleaning.normalize_lines(report_df), "campaign_key", "date"
    ) == [
        ("00001234567890", date(1, 1, 1)),
        ("00007", date(2024, 2, 29)),
        ("0000M1", None),
    ]


def test_rejected_line_reports_first_validation_error(spark):
    report_df = report(
        spark,
        {"campaign_id": ".0", "executed_date": "x"},
        {"executed_date": "20241341", "clicked": "x"},
        {"delivery_success": "12.5", "clicked": ""},
        {"clicked": "๕"},
        {},
    )
    rejected_df = cleaning.get_rejected_lines(report_df)
    assert collect_sorted_rows(
        rejected_df, "src_order", "reason", "bad_column", "bad_value"
    ) == [
        (1, "missing_id", "campaign_id", ".0"),
        (2, "bad_date", "executed_date", "20241341"),
        (3, "bad_counter", "delivery_success", "12.5"),
        (4, "bad_counter", "clicked", "๕"),
    ]
    assert collect_sorted_rows(cleaning.normalize_lines(report_df), "src_order") == [
        (5,)
    ]


def test_keywords_match_as_substrings(spark):
    report_df = report(
        spark,
        *(
            {"campaign": name}
            for name in ("C_TEST", "C_latest", "C_dryer", None, "C_yearly")
        ),
        {"marketing_type": "OnBoarding"},
        {"marketing_event": "OnBoarding"},
        {},
    )
    assert collect_sorted_rows(
        cleaning.clean_lines(report_df), "src_order", "ppc", "marketing_event"
    ) == [
        (5, True, "On Boarding"),
        (6, True, "On Boarding"),
        (7, False, "OnBoarding"),
        (8, False, None),
    ]


def test_dedup_keeps_latest_valid_row_and_prunes_before_shuffle(spark):
    report_df = report(
        spark,
        {"campaign_id": "1", "campaign": "C_second", "src_order": 20},
        {
            "campaign_id": "01",
            "campaign": "C_first",
            "src_order": 10,
            "email_title": "old",
        },
        {"campaign_id": "1", "campaign": "C_test", "src_order": 30},
        {"campaign_id": "1", "campaign": "C_broken", "src_order": 40, "clicked": "x"},
    ).selectExpr("*", "src_order + 1 AS `cost.centre`")
    cleaned_df = cleaning.clean_report(report_df)
    assert collect_sorted_rows(
        cleaned_df, "campaign", "email_title", "`cost.centre`"
    ) == [("C_second", None, 21)]
    assert "row_number(), 1, Partial" in get_final_plan(cleaned_df)


def test_settings_override_defaults(spark):
    settings = Settings(
        market_codes={"CÔTE D'IVOIRE": "CI"}, key_prefix="${k}\\", test_keywords=()
    )
    report_df = report(spark, {"campaign": "C_latest", "market_area": "CÔTE D'IVOIRE"})
    cleaned_df = cleaning.clean_lines(report_df, settings)
    assert collect_sorted_rows(cleaned_df, "campaign_key", "market_area") == [
        ("${k}\\1", "CI")
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="channel, clicked"):
        cleaning.clean_report(report(spark, {}).drop("clicked", "channel"))
