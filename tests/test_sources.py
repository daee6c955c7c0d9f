import random
from datetime import date

import pytest

from promolens.errors import InputError
from promolens.operators import tagging
from promolens.operators.text_matching import HAS_TEXT_EXPR
from promolens.plans.compaction import CREATIVES_TABLE, compact_creatives
from promolens.schemas import REPORT_COLUMNS
from promolens.sources import mounted, report_csv, rule_sheets
from promolens.sources.creatives import read_creatives, scan_creative_folder
from promolens.sources.files import FileSystem
from promolens.sources.report_folder import read_report_folder
from promolens.sources.reports import read_report
from promolens.sources.sheets import read_sheet, write_sheet
from promolens.sources.store import Store
from tests.helpers import (
    build_export_text,
    create_df,
    collect_sorted_rows,
    table,
    write_text,
)

# Synthetic edge-case values for CSV parsing. The longest spans several input splits.
EDGE_CASE_CELLS = [
    "a,b",
    '"',
    'say "hi"',
    "one\ntwo",
    "\r\n\r\n",
    '",\n"',
    " x ",
    "đợt",
    "z\n\n" * 400,
]


def generate_edge_case_exports():
    """Return LF and CRLF exports with shuffled columns, and the expected parsed rows."""
    rng = random.Random(3)
    files, expected_rows = {}, []
    for path, line_ending in (
        ("2024-12-01/a b+c.csv", "\n"),
        ("2024-12-02/d.CSV", "\r\n"),
    ):
        columns = [
            "campaign",
            *rng.sample(sorted({*REPORT_COLUMNS} - {"campaign"}), 24),
        ]
        records = [
            {
                name: rng.choice(EDGE_CASE_CELLS)
                for name in rng.sample(columns, 2) + columns[-1:]
            }
            for _ in range(20)
        ]
        lines = [*records[:9], "", "  ", *records[9:], '55" TV,NA,"N/A"']
        text = build_export_text(lines, columns, line_ending)
        files[path] = text.removesuffix("\n") if line_ending == "\n" else text
        for record_no, record in enumerate([*records, {"campaign": '55" TV'}], 1):
            expected_rows.append((path, record_no, *map(record.get, REPORT_COLUMNS)))
    return files, expected_rows


def test_each_file_is_parsed_using_its_own_header(spark):
    files, expected_rows = generate_edge_case_exports()
    files_df = table(
        spark, "report_files", [(path, None, text) for path, text in files.items()]
    )
    lines_df = report_csv.parse_report_contents(files_df).lines()
    assert (
        collect_sorted_rows(lines_df, "file_path", "record_no", *REPORT_COLUMNS)
        == expected_rows
    )


def test_files_are_parsed_correctly_across_input_splits(spark, tmp_path):
    files, expected_rows = generate_edge_case_exports()
    for path, text in files.items():
        write_text(tmp_path / "raw reports" / path, text)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_report_folder(session, str(tmp_path / "raw reports")).lines()
    actual = collect_sorted_rows(
        lines_df, "file_path", "record_no", *REPORT_COLUMNS, "run_date"
    )
    assert [row[:-1] for row in actual] == expected_rows
    assert {row[-1] for row in actual} == {date(2024, 12, 1), date(2024, 12, 2)}


def test_invalid_headers_are_reported(spark):
    contents = {
        "empty": "",
        "no preamble": build_export_text([{}]).split("\n", 5)[5],
        "no records": build_export_text([], [*REPORT_COLUMNS, "zone", "cost_centre"]),
        "short": build_export_text([{}], REPORT_COLUMNS[2:]),
    }
    files_df = table(
        spark, "report_files", [(path, None, text) for path, text in contents.items()]
    )
    assert collect_sorted_rows(
        report_csv.validate_report_contents(files_df).drop("run_date")
    ) == [
        ("empty", "no_header", None, None, 0),
        ("no preamble", "no_header", None, None, 0),
        ("no records", "ok", None, "cost_centre,zone", 0),
        ("short", "missing_columns", "campaign_end,campaign_start", None, 0),
    ]


def test_every_file_in_folder_is_read_or_reported_unreadable(spark, tmp_path):
    for name in (
        "a.csv",
        "export 10:30.csv",
        "abs/b%20.csv",
        "_late.csv",
        ".drafts/c.csv",
    ):
        write_text(tmp_path / name, build_export_text([{"campaign": name}]))
    write_text(tmp_path / "nothing.csv", "")
    exports = read_report_folder(spark, str(tmp_path))
    actual = collect_sorted_rows(exports.lines(), "file_path", "campaign")
    assert actual == [
        (name, name) for name in ("a.csv", "abs/b%20.csv", "export 10:30.csv")
    ]
    assert collect_sorted_rows(exports.unreadable(), "file_path", "status") == [
        (".drafts/c.csv", "hidden_name"),
        ("_late.csv", "hidden_name"),
        ("nothing.csv", "no_header"),
    ]


def test_many_unknown_columns_are_preserved(spark):
    extra_columns = [f"extra_{i:04}" for i in range(1001)]
    content = build_export_text(
        [dict(zip(extra_columns, extra_columns))], [*REPORT_COLUMNS, *extra_columns]
    )
    exports = report_csv.parse_report_contents(
        table(spark, "report_files", [("a.csv", None, content)])
    )
    assert collect_sorted_rows(exports.lines(exports.unknown_columns()))[0][
        -1001:
    ] == tuple(extra_columns)


def test_zero_byte_creative_is_reported_as_empty_not_absent(spark, tmp_path):
    write_text(tmp_path / "all texts/s g/1.txt", "")
    write_text(tmp_path / "all texts/s g/2.txt", "text")
    campaigns_df = table(
        spark,
        "campaign_detail",
        [{"campaign_key": k, "market_area": "S G"} for k in "123"],
    )
    files_df = tagging.prune_creative_files(
        campaigns_df, read_creatives(spark, str(tmp_path / "all texts")), "true"
    )
    missing_df = tagging.missing_creatives(
        campaigns_df, files_df.selectExpr("creative_path", HAS_TEXT_EXPR), "true"
    )
    assert collect_sorted_rows(missing_df, "campaign_key", "reason") == [
        ("1", "empty"),
        ("3", "absent"),
    ]


def test_mounted_folder_read_matches_spark_without_driver_listing(
    spark, tmp_path, monkeypatch
):
    texts = {f"m{n % 3}/{n}.txt": f"text {n}" for n in range(60)}
    texts |= {
        "top.txt": "é",
        "a/b c/d+%20.txt": "deep",
        "_day=1/x.txt": "x",
        "d.txt/e.txt": "",
    }
    ignored_paths = ("m0/_1.txt", "m0/.1.txt", "_old/1.txt", "m0/1.txt.bak", "m0/1.TXT")
    for path, text in (texts | dict.fromkeys(ignored_paths, "stray")).items():
        write_text(tmp_path / path, text)
    monkeypatch.setattr(mounted, "ENTRIES_PER_BATCH", 7)
    creatives_df = read_creatives(spark, str(tmp_path))
    assert not [uri for uri in creatives_df.inputFiles() if uri.endswith(".txt")]
    assert collect_sorted_rows(creatives_df) == sorted(texts.items())

    monkeypatch.setattr(FileSystem, "mounted_folder", lambda self, path: None)
    assert collect_sorted_rows(read_creatives(spark, str(tmp_path))) == sorted(
        texts.items()
    )


def test_read_report_raises_when_no_file_is_readable(spark, tmp_path):
    path = write_text(
        tmp_path / "report.csv", build_export_text([{}], REPORT_COLUMNS[1:])
    )
    with pytest.raises(InputError, match="report.csv lacks campaign_start"):
        read_report(spark, path)
    with pytest.raises(InputError, match="does not exist"):
        read_report(spark, str(tmp_path / "elsewhere"))


def test_creatives_are_compacted_into_one_file_without_truncation(spark, tmp_path):
    folder = tmp_path / "all texts"
    long_text = "x" * 300_000 + "END"
    texts = {
        "sg/00007.txt": "\ufeffÉa\r\nB\rC\n",
        "nz/00007.txt": long_text,
        "sg/00008.txt": "",
        "sg/00009.txt.bak": "stray",
        "old/sg/00009.txt": "too deep",
    }
    for path, text in texts.items():
        write_text(folder / path, text)
    store = Store(spark, str(tmp_path / "store"))
    compact_creatives(store, str(folder))
    assert collect_sorted_rows(store.read(CREATIVES_TABLE)) == [
        ("nz/00007.txt", "nz", "00007", 300_003, long_text.lower()),
        ("sg/00007.txt", "sg", "00007", 12, "\ufefféa\nb\nc\n"),
    ]
    assert len(store.read(CREATIVES_TABLE).inputFiles()) == 1
    without_cr_df = scan_creative_folder(spark, str(folder), delete_cr=True).where(
        "n_bytes < 100"
    )
    assert collect_sorted_rows(without_cr_df, "text") == [("\ufefféa\nbc\n",)]


def test_sheet_round_trips_through_csv(spark, tmp_path):
    values = [
        *EDGE_CASE_CELLS,
        "00007",
        "#note",
        "back\\slash\\",
        "NULL",
        "a\rb",
        "😀",
        "",
        None,
    ]
    rows = [(f"{i:02}", value) for i, value in enumerate(values)]
    write_sheet(
        create_df(spark, "id STRING, cell STRING", rows), str(tmp_path / "sheet")
    )
    expected = [(row_id, value or None) for row_id, value in rows]
    assert collect_sorted_rows(read_sheet(spark, str(tmp_path / "sheet"))) == expected


def test_csv_rule_sheet_preserves_order_and_blanks_and_reports_invalid_rules(
    spark, tmp_path, caplog
):
    text = (
        '\ufeffPattern,Model\r\n"Z[,.]",Zed\r\ngift,\r\n(open,Broken\r\nkit,"A,B"\r\n'
    )
    sheet_df = rule_sheets.read_rule_sheet(
        spark, write_text(tmp_path / "rules.csv", text)
    )
    rule_set = rule_sheets.load_text_rules(sheet_df)
    assert collect_sorted_rows(
        rule_set.rules, "rule_order", "pattern", "model", "fault"
    ) == [
        (1, "z[,.]", "Zed", None),
        (2, "gift", "", None),
        (3, "(open", "Broken", "invalid_pattern"),
        (4, "kit", "A,B", "comma_in_model"),
    ]
    assert "Ignoring 2 unusable text rules" in caplog.text


def test_sheet_with_duplicate_rule_order_is_rejected(spark):
    sheet_df = table(spark, "name_rules", [(1, "a", "A"), (1, "b", "B")])
    with pytest.raises(InputError, match="rule_order of its own"):
        rule_sheets.load_name_rules(sheet_df)


def test_last_rule_takes_precedence_in_large_name_sheet(spark_without_broadcast):
    sheet_df = spark_without_broadcast.range(100_001).selectExpr(
        "id AS rule_order",
        "lpad(id % 100000, 5, '0') AS pattern",
        "string(id) AS model",
    )
    campaigns_df = table(
        spark_without_broadcast, "campaign_detail", [{"campaign": "C_00000"}]
    )
    tagged_df = tagging.tag_by_name(campaigns_df, rule_sheets.load_name_rules(sheet_df))
    assert collect_sorted_rows(tagged_df, "name_model") == [("100000",)]
