import pytest

from promolens.operators import batches, merging, review, staging
from tests.helpers import get_final_plan, collect_sorted_rows, table


def create_staged_campaigns_df(spark, *campaigns):
    return table(
        spark, "staged_campaigns", [{"source": "bo_report", **row} for row in campaigns]
    )


def test_merge_detail_preserves_tags_and_counters_but_replaces_placeholders(spark):
    existing_df = table(
        spark,
        "campaign_detail",
        [
            {"campaign_key": "1", "model": "A", "source": "temporary"},
            {"campaign_key": "2", "model": "A"},
            {"campaign_key": "3", "model": "A", "clicked": 1, "email_title": "x"},
            {"campaign_key": "4", "source": "temporary"},
        ],
    )
    batch = batches.split_batch(
        create_staged_campaigns_df(
            spark, *({"campaign_key": key, "model": "B", "clicked": 9} for key in "13")
        )
    )
    merged_df = merging.merge_detail(existing_df, batch.detail)
    assert collect_sorted_rows(
        merged_df, "campaign_key", "model", "clicked", "email_title", "source"
    ) == [
        ("1", "B", 9, None, "bo_report"),
        ("2", "A", None, None, None),
        ("3", "A", 1, None, None),
    ]


def test_merge_detail_adds_unknown_columns_with_normalized_names(spark):
    staged_df = create_staged_campaigns_df(spark, {"campaign_key": "2"}).selectExpr(
        "*", "'K1' AS `Cost Centre/No`"
    )
    existing_df = table(spark, "campaign_detail", [{"campaign_key": "1"}])
    merged_df = merging.merge_detail(existing_df, batches.split_batch(staged_df).detail)
    assert collect_sorted_rows(merged_df, "campaign_key", "cost_centre_no") == [
        ("1", None),
        ("2", "K1"),
    ]


def test_combine_loads_deduplicates_identical_campaigns_and_flags_conflicts(spark):
    duplicate_row = {"campaign_key": "1", "all_models": "B,A,A"}
    first_df = create_staged_campaigns_df(
        spark, duplicate_row, {"campaign_key": "2", "all_models": "A,B"}
    )
    second_df = create_staged_campaigns_df(
        spark, duplicate_row, {"campaign_key": "2"}
    ).selectExpr("*", "string(NULL) AS zone")
    loads = [
        staging.build_staging_load(load)
        for load in (first_df, batches.split_batch(first_df), second_df)
    ]
    combined = staging.combine_loads(loads)
    assert collect_sorted_rows(staging.get_conflict_free_batch(combined).bridge) == [
        ("1", "A"),
        ("1", "A"),
        ("1", "B"),
    ]
    assert collect_sorted_rows(
        staging.get_conflicting_rows(combined), "all_models"
    ) == [(None,), ("A,B",), ("A,B",)]


def test_removes_duplicates_and_separates_conflicting_rows(spark):
    duplicate_row = {"campaign_key": "1"}
    conflicting_row = {"campaign_key": "2", "model": ""}
    staged_df = create_staged_campaigns_df(
        spark,
        duplicate_row,
        duplicate_row,
        conflicting_row,
        conflicting_row,
        {"campaign_key": "2"},
    )
    assert collect_sorted_rows(
        batches.get_conflict_free_rows(staged_df), "campaign_key"
    ) == [("1",)]
    assert collect_sorted_rows(
        staging.get_conflicting_rows(staging.build_staging_load(staged_df)), "model"
    ) == [(None,), ("",), ("",)]


def test_review_updates_model_and_model_list_independently(spark):
    tag_fields = {"model": "M", "all_models": "M"}
    exported_df = create_staged_campaigns_df(
        spark, *({"campaign_key": key, **tag_fields} for key in "12345")
    )
    valid_edits = [
        ("3", "B", "A,, B"),
        ("1", "B", "A"),
        ("2", "", None),
        ("2", None, ""),
    ]
    invalid_edits = [("4", "X", None), ("4", "Y", None), ("", "Z", "Z")]
    review_df = table(
        spark, "review_sheet", [*valid_edits, *invalid_edits, ("9", "Q", "Q")]
    )

    accepted_df = review.get_accepted_reviews(review_df)
    revised_batch = review.apply_reviews(batches.split_batch(exported_df), accepted_df)
    expected_tags = [("1", "B"), ("2", None), ("3", "B"), ("4", "M"), ("5", "M")]
    assert (
        collect_sorted_rows(revised_batch.hub, "campaign_key", "model") == expected_tags
    )
    assert collect_sorted_rows(revised_batch.bridge) == [
        ("1", "A"),
        ("3", ""),
        ("3", " B"),
        ("3", "A"),
        ("4", "M"),
        ("5", "M"),
    ]
    assert collect_sorted_rows(
        review.get_rejected_reviews(review_df, accepted_df), "model", "reason"
    ) == [
        ("X", "conflict"),
        ("Y", "conflict"),
        ("Z", "no_key"),
    ]


@pytest.mark.parametrize(
    ("merge", "kind"),
    [
        (merging.merge_detail, "campaign_detail"),
        (merging.merge_hub, "campaign_hub"),
        (merging.merge_bridge, "campaign_models"),
    ],
)
def test_merge_does_not_broadcast_existing_keys(spark, merge, kind):
    existing_df, batch_df = (
        table(spark, kind, [{"campaign_key": key, "model": "A"} for key in keys])
        for keys in ("12", "23")
    )
    merged_df = merge(existing_df, batch_df)
    [anti_join] = [
        line for line in get_final_plan(merged_df).splitlines() if "LeftAnti" in line
    ]
    assert "Broadcast" not in anti_join
    assert collect_sorted_rows(merged_df, "campaign_key") == [("1",), ("2",), ("3",)]
