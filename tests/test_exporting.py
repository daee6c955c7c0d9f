from datetime import date

import pytest

from promolens.plans import exporting
from promolens.sources.reports import Report
from promolens.sources.sheets import read_review_sheet
from promolens.sources.store import Store
from tests.helpers import name_rules, report, collect_sorted_rows, table, text_rules


@pytest.fixture
def export(spark, tmp_path):
    return exporting.open_export(spark, str(tmp_path), date(2024, 12, 31))


def build_tagging_run(spark, *campaign_ids):
    report_df = report(
        spark, *({"campaign_id": n, "campaign": "C_NOVA9"} for n in campaign_ids)
    )
    name_rules_df = name_rules(spark, ("nova9", "Nova 9"), ("multi", "A,B"))
    creatives_df = table(spark, "creatives", [])
    return exporting.TaggingRun(
        Report(report_df), creatives_df, name_rules_df, text_rules(spark), None
    )


def test_revise_export_sorts_by_key_and_reexport_resets_state(spark, export):
    exporting.export_batch(export, build_tagging_run(spark, "9", "10", "2"))
    review_df = table(
        spark, "review_sheet", [("00002", "Tab", "Tab"), (None, "Lost", None)]
    )
    exporting.revise_export(export, review_df)
    for table_name in ("hub", "detail"):
        files = sorted(export.read(table_name).inputFiles())
        rows_in_file_order = [
            row for file in files for row in spark.read.parquet(file).collect()
        ]
        assert [(row.campaign_key, row.model) for row in rows_in_file_order] == [
            ("000010", "Nova 9"),
            ("00002", "Tab"),
            ("00009", "Nova 9"),
        ]
    assert collect_sorted_rows(
        export.read(exporting.REJECTED_REVIEWS_TABLE), "reason"
    ) == [("no_key",)]

    exporting.export_batch(export, build_tagging_run(spark, "2"))
    reopened_store = Store(spark, export.root)
    assert collect_sorted_rows(reopened_store.read("bridge")) == [("00002", "Nova 9")]
    new_review_df = read_review_sheet(
        spark, reopened_store.notes[exporting.REVIEW_SHEET_TABLE]
    )
    assert collect_sorted_rows(new_review_df) == [("00002", "Nova 9", "Nova 9")]
    assert collect_sorted_rows(
        reopened_store.read(exporting.IGNORED_RULES_TABLE), "sheet", "rule_order"
    ) == [("name", 2)]
    assert exporting.REJECTED_REVIEWS_TABLE not in reopened_store
