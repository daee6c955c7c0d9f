from datetime import date

import pytest

from promolens.functions.campaigns import is_recent_email
from promolens.operators import cleaning, tagging
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.creatives import read_creatives
from tests.helpers import (
    create_df,
    name_rules,
    report,
    collect_sorted_rows,
    table,
    text_rules,
    write_text,
)

# (name_model, ppc, text_models, expected model, expected all_models)
RECONCILIATION_CASES = [
    (None, False, None, None, None),
    (None, False, ["A", "B"], "A", "A,B"),
    (None, True, ["A", "B"], "A", "A,B"),
    ("N", False, None, "N", "N"),
    ("N", False, ["A", "B"], "N", "N,A,B"),
    ("N", False, ["A", "N"], "N", "A,N"),
    ("N", False, [""], "N", "N,"),
    ("N", True, None, None, None),
    ("N", True, ["N"], None, None),
    ("N", True, ["N", "A", "B"], "A", "A,B"),
    ("N", True, ["A", "B"], "A", "A,B"),
    ("Nova 9", False, ["Nova 9 Pro"], "Nova 9", "Nova 9 Pro"),
    ("", False, ["A"], "", "A"),
    ("", False, None, "", ""),
    ("", True, ["A"], "A", "A"),
]
TAG_INPUT_SCHEMA = "id INT, name_model STRING, ppc BOOLEAN, text_models ARRAY<STRING>"


def test_last_valid_rule_for_name_code_takes_precedence(spark):
    rules = name_rules(
        spark,
        ("nova9", "Old"),
        ("tabx_", "Tab X"),
        ("NOVA9", "Nova 9"),
        ("brand", ""),
        ("nova9", "A,B"),
    )
    campaigns_df = report(
        spark,
        {"campaign": "C_NOVA9_launch"},
        {"campaign": "C_TA", "product": "BX_2"},
        {"campaign": "CC_NOVA9"},
        {"campaign": "C_BRAND_day"},
        {"campaign": "C_"},
    )
    assert collect_sorted_rows(
        tagging.tag_by_name(campaigns_df, rules), "src_order", "name_code", "name_model"
    ) == [
        (1, "nova9", "Nova 9"),
        (2, "tabx_", "Tab X"),
        (3, "_nova", None),
        (4, "brand", ""),
        (5, "nan", None),
    ]


def test_name_and_text_tags_are_reconciled(spark):
    cases_df = create_df(
        spark,
        TAG_INPUT_SCHEMA,
        [(i, *case[:3]) for i, case in enumerate(RECONCILIATION_CASES)],
    )
    actual = collect_sorted_rows(
        tagging.reconcile_tags(cases_df), "id", "model", "all_models"
    )
    assert actual == [(i, *case[3:]) for i, case in enumerate(RECONCILIATION_CASES)]


def test_exact_membership_keeps_model_that_is_substring_of_another(spark):
    input_df = create_df(
        spark, TAG_INPUT_SCHEMA, [(1, "Nova 9", False, ["Nova 9 Pro"])]
    )
    reconciled_df = tagging.reconcile_tags(input_df, Settings(exact_membership=True))
    assert collect_sorted_rows(reconciled_df, "all_models") == [("Nova 9,Nova 9 Pro",)]


def test_only_recent_emails_get_text_tags_and_missing_creatives_are_reported(spark):
    email = {
        "channel": "EMAIL",
        "market_area": "SINGAPORE",
        "executed_date": "20241211",
    }
    campaigns_df = cleaning.clean_lines(
        report(
            spark,
            email,
            {**email, "executed_date": "20241210"},
            {**email, "executed_date": None},
            {**email, "channel": "PUSH"},
            {**email, "market_area": "THAILAND"},
            {**email, "market_area": None},
            email,
        )
    )
    texts = [(f"sg/0000{n}.txt", "a ring") for n in range(1, 6)] + [
        ("sg/00007.txt", "")
    ]
    creatives_df = table(spark, "creatives", [*texts, ("00006", "a ring")])
    is_eligible = is_recent_email(date(2024, 12, 15), DEFAULT_SETTINGS)

    matched_df = tagging.match_texts(
        campaigns_df, creatives_df, text_rules(spark, ("ring", "R")), is_eligible
    )
    tagged_df = tagging.tag_by_text(campaigns_df, matched_df, is_eligible)
    model_lists = [
        models
        for _, models in collect_sorted_rows(tagged_df, "src_order", "text_models")
    ]
    assert model_lists == [["R"], None, ["R"], None, None, None, None]
    assert collect_sorted_rows(
        tagging.missing_creatives(campaigns_df, matched_df, is_eligible)
    ) == [
        ("00005", "th/00005.txt", "absent", "sg/00005.txt"),
        ("00006", None, "no_market", None),
        ("00007", "sg/00007.txt", "empty", None),
    ]


@pytest.mark.parametrize("too_many_to_list", [False, True])
def test_file_pruning_skips_creatives_of_other_campaigns(
    spark, tmp_path, monkeypatch, too_many_to_list
):
    paths = ["nz/00001.txt", "sg/00001.txt", "sg/00002.txt"]
    for path in paths:
        write_text(tmp_path / path, "text")
    creatives_df = read_creatives(spark, str(tmp_path))
    if too_many_to_list:
        monkeypatch.setattr(tagging, "MAX_LISTED_FILES", 0)
    else:
        # The file has already been listed, so deleting it makes the scan fail unless it is pruned.
        (tmp_path / paths.pop()).unlink()
    campaigns_df = create_df(spark, "campaign_key STRING", [("00001",)])
    pruned_df = tagging.prune_creative_files(campaigns_df, creatives_df, "true")
    assert collect_sorted_rows(pruned_df) == [(path, "text") for path in paths]
