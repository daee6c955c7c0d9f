"""End-to-end CLI tests covering the workflow from raw files to dashboard metrics."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from promolens.cli import main
from promolens.plans import exporting
from promolens.schemas import REPORT_COLUMNS
from promolens.sources.store import Store
from tests.helpers import (
    build_export_text,
    collect_sorted_rows,
    write_table,
    write_text,
)

DAY = date(2024, 12, 31)


def promolens(command, **options):
    argv = [command]
    for name, value in options.items():
        values = [] if value is True else value if isinstance(value, list) else [value]
        argv += [f"--{name.replace('_', '-')}", *map(str, values)]
    return main(argv)


@pytest.fixture
def inputs(spark, tmp_path):
    email_fields = {
        "channel": "EMAIL",
        "market_area": "SINGAPORE",
        "executed_date": "20241220",
    }
    report_rows = [
        {
            **email_fields,
            "campaign_id": "1",
            "campaign": "C_NOVA9_launch",
            "cost_centre/no.": "K1",
        },
        {**email_fields, "campaign_id": "2", "campaign": "C_OTHER", "clicked": "1,200"},
        {**email_fields, "campaign_id": "3", "campaign": "C_OTHER", "clicked": "many"},
    ]
    write_text(tmp_path / "texts/sg/00001.txt", "A new Ring\r\n")
    return {
        "report": write_text(
            tmp_path / "Campaign Results.csv",
            build_export_text(report_rows, [*REPORT_COLUMNS, "cost_centre/no."]),
        ),
        "creatives": tmp_path / "texts",
        "name_rules": write_text(
            tmp_path / "names.csv", "Pattern,Model\nnova9,Nova 9\n"
        ),
        "text_rules": write_text(tmp_path / "texts.csv", "Pattern,Model\nring,Ring\n"),
        "exports": tmp_path / "exports",
        "reporting_date": DAY,
        "last_run": date(2024, 12, 15),
    }


def write_single_click_log(output_dir):
    interactions = [("u1", "00001", "CLICK_THROUGH", DAY, datetime(2024, 12, 31))]
    return write_table(output_dir / "log.parquet", "interactions", interactions)


def edit_sheet_in_place(sheet_dir, campaign_key, **updates):
    for path in Path(sheet_dir.removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            records = [
                {**r, **updates} if r["campaign_key"] == campaign_key else r
                for r in reader
            ]
        with path.open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, reader.fieldnames)
            writer.writeheader()
            writer.writerows(records)


def test_export_review_and_publish(spark, inputs, tmp_path, capsys):
    export_options = {"exports": inputs["exports"], "reporting_date": DAY}
    warehouse = tmp_path / "warehouse"
    log_path = write_single_click_log(tmp_path)

    assert promolens("init", warehouse=warehouse) == 0
    assert promolens("export", **inputs) == 0
    export = exporting.open_export(spark, str(inputs["exports"]), DAY)
    assert collect_sorted_rows(
        export.read(exporting.REJECTED_LINES_TABLE), "bad_value"
    ) == [("many",)]
    assert collect_sorted_rows(
        export.read(exporting.MISSING_CREATIVES_TABLE), "campaign_key"
    ) == [("00002",)]

    edit_sheet_in_place(
        export.notes[exporting.REVIEW_SHEET_TABLE],
        "00002",
        model="Tab",
        all_models="Tab,Pen",
    )
    assert promolens("revise", **export_options) == 0
    assert (
        promolens(
            "publish",
            warehouse=warehouse,
            interactions=log_path,
            as_of=DAY,
            **export_options,
        )
        == 0
    )
    assert "step 5 (engagement): done" in capsys.readouterr().out

    store = Store(spark, str(warehouse))
    assert collect_sorted_rows(
        store.read("detail"), "model", "clicked", "source", "`cost_centre_no.`"
    ) == [
        ("Nova 9", 1, "interactions", "K1"),
        ("Tab", 1200, "bo_report", None),
    ]
    assert collect_sorted_rows(store.read("bridge")) == [
        ("00001", "Nova 9"),
        ("00001", "Ring"),
        ("00002", "Pen"),
        ("00002", "Tab"),
    ]

    assert promolens("run", warehouse=warehouse, **inputs) == 1
    assert "confirm to replace it" in capsys.readouterr().err

    tagging_inputs = {
        name: inputs[name] for name in ("creatives", "name_rules", "text_rules")
    }
    restate_options = {
        "new_name_rules": write_text(
            tmp_path / "new.csv", "Pattern,Model\nnova9,Nova IX\n"
        ),
        "review_sheet": write_text(
            tmp_path / "late.csv", "Id,Model,All_Models\n00002,Pen,Pen\n"
        ),
        "columns": write_text(
            tmp_path / "own.json", '{"review_sheet": {"Id": "campaign_key"}}'
        ),
    }
    assert (
        promolens("restate", warehouse=warehouse, **tagging_inputs, **restate_options)
        == 0
    )
    assert (
        promolens(
            "sql",
            warehouse=warehouse,
            statement="SELECT model FROM hub",
            output=tmp_path / "tags",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "tags"))) == [
        ("Nova IX",),
        ("Pen",),
    ]

    assert promolens("withdraw", warehouse=warehouse) == 1
    assert promolens("withdraw", warehouse=warehouse, discard_later_changes=True) == 0
    assert Store(spark, str(warehouse)).read("hub").isEmpty()


def test_backfill_from_dated_directories_then_diff_and_refresh(
    spark, inputs, tmp_path, capsys
):
    first_day = date(2024, 12, 15)
    for day, clicked in ((first_day, 3), (DAY, 4)):
        report_row = {"campaign_id": "1", "campaign": "C_NOVA9", "clicked": clicked}
        write_text(
            tmp_path / f"backlog/{day}/report.csv", build_export_text([report_row])
        )
    tagging_inputs = {
        name: inputs[name] for name in ("creatives", "name_rules", "text_rules")
    }
    warehouse = tmp_path / "warehouse"
    diff_path = tmp_path / "changes"

    promolens("init", warehouse=warehouse)
    promolens(
        "catch-up", reports=tmp_path / "backlog", warehouse=warehouse, **tagging_inputs
    )
    assert "published: 2024-12-15, 2024-12-31" in capsys.readouterr().out
    promolens("diff", warehouse=warehouse, since=first_day, until=DAY, output=diff_path)
    assert collect_sorted_rows(spark.read.parquet(str(diff_path))) == [
        ("00001", "clicked", "changed", "3", "4")
    ]

    promolens(
        "refresh",
        warehouse=warehouse,
        interactions=write_single_click_log(tmp_path),
        incremental=True,
    )
    detail_df = Store(spark, str(warehouse)).read("detail")
    assert collect_sorted_rows(detail_df, "model", "clicked", "source") == [
        ("Nova 9", 1, "interactions")
    ]


def test_stream_processes_backlog_and_show_prints_output_table(spark, tmp_path, capsys):
    stream_options = {
        "interactions": write_single_click_log(tmp_path),
        "store": tmp_path / "clicks",
    }
    assert promolens("watch-log", job="kpis", **stream_options) == 1
    assert promolens("watch-log", job="clicks", **stream_options) == 0
    assert promolens("show", store=tmp_path / "clicks", table="attributed_clicks") == 0
    assert "00001|CLICK_THROUGH|2024-12-31" in capsys.readouterr().out


def test_invalid_rule_sheet_fails_run_before_writing_output(inputs, tmp_path, capsys):
    inputs["report"] = write_table(tmp_path / "report.parquet", "campaign_report", [])
    write_text(tmp_path / "texts.csv", "Regex,Model\nring,Ring\n")
    promolens("init", warehouse=tmp_path / "warehouse")
    assert promolens("run", warehouse=tmp_path / "warehouse", **inputs) == 1
    assert "text rule sheet lacks required columns: pattern" in capsys.readouterr().err
    assert not inputs["exports"].exists()


def test_named_query_writes_result(spark, awkward_dir, tmp_path, capsys):
    query_options = {"name": "report_file_check", "data": awkward_dir}
    assert promolens("query", output=tmp_path / "result", **query_options) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 14
    assert promolens("query", as_of=DAY, **query_options) == 1
    assert "takes no as_of" in capsys.readouterr().err
    assert promolens("query", name="funnel_gaps", data=tmp_path) == 1
    assert "interactions.parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "value"),
    [("lookback", 3), ("lookback_days", "3"), ("test_keywords", "test")],
)
def test_rejects_unknown_settings_and_invalid_types(tmp_path, capsys, name, value):
    settings_path = write_text(tmp_path / "settings.json", json.dumps({name: value}))
    with pytest.raises(SystemExit):
        promolens(
            "refresh", warehouse=tmp_path, interactions=tmp_path, settings=settings_path
        )
    assert name in capsys.readouterr().err
