from datetime import date, datetime

import pytest

from promolens.errors import InputError, SnapshotExistsError
from promolens.insights.stored_tables import preview_publishing
from promolens.operators.batches import split_batch
from promolens.operators.retagging import RuleSet
from promolens.plans import backfill, engagement, restating
from promolens.plans.publishing import (
    QUARANTINE_TABLE,
    Publication,
    Step,
    load_staging,
    publish,
    read_staged_load,
    staging_table,
    rollback_publication,
)
from promolens.plans.warehouse import (
    BRIDGE,
    DETAIL,
    HUB,
    PERFORMANCE,
    create_warehouse,
    list_snapshot_dates,
    get_snapshot_table_name,
    take_snapshot,
)
from promolens.schemas import REPORT_COLUMNS
from promolens.sources.report_csv import parse_report_contents
from promolens.sources.store import Store
from tests.helpers import (
    build_export_text,
    name_rules,
    collect_sorted_rows,
    table,
    text_rules,
)

DAY = date(2024, 12, 31)
CAMPAIGN = {"campaign_key": "1", "date": DAY, "clicked": 7, "all_models": "A,A"}


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def batch(spark):
    return split_batch(table(spark, "staged_campaigns", [CAMPAIGN]))


def create_clicks_df(spark, *customers_and_days):
    click_rows = [
        (customer, "1", "CLICK_THROUGH", DAY, datetime(2024, 12, day))
        for customer, day in customers_and_days
    ]
    return table(spark, "interactions", click_rows)


def read_warehouse_tables(warehouse):
    store = Store(warehouse.spark, warehouse.root)
    return {name: collect_sorted_rows(store.read(name)) for name in store.versions}


def test_steps_run_once_in_requested_order(warehouse, batch, tmp_path):
    step_statuses = publish(warehouse, Publication(DAY, (4, 3, 4)), batch)
    assert list(step_statuses.items()) == [(Step.SNAPSHOT, "done"), (Step.HUB, "done")]
    assert warehouse.read(get_snapshot_table_name(DAY)).isEmpty()
    assert collect_sorted_rows(warehouse.read(HUB), "campaign_key") == [("1",)]
    assert [path.name for path in (tmp_path / "warehouse/staging").iterdir()] == ["hub"]
    assert staging_table(HUB) not in warehouse


def test_publish_writes_nothing_when_validation_fails(warehouse, batch, tmp_path):
    take_snapshot(warehouse, DAY)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(SnapshotExistsError):
        publish(warehouse, Publication(DAY, (1, 4)), batch)
    with pytest.raises(InputError, match="needs the interaction log"):
        publish(warehouse, Publication(DAY, (1, 5)), batch)
    with pytest.raises(InputError, match="no publishing step 6"):
        publish(warehouse, Publication(DAY, (1, 6)), batch)
    with pytest.raises(InputError, match="need a batch"):
        publish(warehouse, Publication(DAY, (1,)))
    assert set(tmp_path.rglob("*")) == files_before


def test_duplicate_load_is_merged_once_and_conflicts_are_quarantined(
    spark, warehouse, batch
):
    load_staging(warehouse, batch, [BRIDGE])
    conflicting_rows = [
        {"campaign_key": "2", "all_models": "B"},
        {"campaign_key": "2", "all_models": "C"},
    ]
    staged_df = table(spark, "staged_campaigns", [CAMPAIGN, *conflicting_rows])
    publish(warehouse, Publication(DAY, (2,)), staged_df)
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == [("1", "A"), ("1", "A")]
    assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLE), "all_models") == [
        ("B",),
        ("C",),
    ]


def test_failed_run_resumes_after_snapshot_step_and_rerun_is_idempotent(
    spark, warehouse, batch, monkeypatch
):
    def read_published_tables():
        store = Store(spark, warehouse.root)
        return [
            collect_sorted_rows(store.read(name))
            for name in (DETAIL, BRIDGE, HUB, PERFORMANCE)
        ]

    def fail_on_performance_commit(replace=None, **kwargs):
        if PERFORMANCE in (replace or {}):
            raise OSError("connection lost")
        Store.commit(warehouse, replace, **kwargs)

    publication = Publication(DAY, as_of=DAY)
    clicks_df = create_clicks_df(spark, ("u1", 1))
    monkeypatch.setattr(warehouse, "commit", fail_on_performance_commit)
    with pytest.raises(OSError, match="connection lost"):
        publish(warehouse, publication, batch, clicks_df)

    reopened_store = Store(spark, warehouse.root)
    assert collect_sorted_rows(reopened_store.read(DETAIL), "clicked") == [(7,)]
    step_statuses = publish(reopened_store, publication, None, clicks_df)
    assert list(step_statuses.values()) == ["done earlier"] * 4 + ["done"]
    assert collect_sorted_rows(reopened_store.read(DETAIL), "clicked", "source") == [
        (1, "interactions")
    ]

    state_before_rerun = read_published_tables()
    publish(
        reopened_store,
        Publication(DAY, replace_snapshot=True, as_of=DAY),
        batch,
        clicks_df,
    )
    assert read_published_tables() == state_before_rerun


def test_conflict_across_loads_is_previewed_and_quarantined(spark, warehouse, batch):
    load_staging(
        warehouse,
        table(
            spark,
            "staged_campaigns",
            [{**CAMPAIGN, "clicked": 8}, {"campaign_key": "2"}],
        ),
    )
    load_staging(warehouse, batch)
    existing_dfs = map(warehouse.read, (DETAIL, HUB, BRIDGE))
    assert collect_sorted_rows(
        preview_publishing(read_staged_load(warehouse, DETAIL), *existing_dfs)
    ) == [
        ("1", 2, 2, "quarantine", "quarantine", "quarantine"),
        ("2", 1, 1, "insert", "insert", "none"),
    ]
    publish(warehouse, Publication(DAY, (3,)), table(spark, "staged_campaigns", []))
    assert collect_sorted_rows(warehouse.read(HUB), "campaign_key") == [("2",)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLE), "clicked") == [
        (7,),
        (8,),
    ]


def test_publish_and_rollback_are_idempotent(spark, warehouse):
    take_snapshot(warehouse, date(2024, 12, 15))
    conflicting_rows = [
        {"campaign_key": "2", "model": "B"},
        *[{"campaign_key": "2", "model": "C"}] * 2,
    ]
    staged_df = table(spark, "staged_campaigns", [CAMPAIGN, *conflicting_rows])
    publication = Publication(DAY, (1, 2, 3, 4), replace_snapshot=True)
    initial_state = read_warehouse_tables(warehouse)

    publish(warehouse, publication, staged_df)
    published_state = read_warehouse_tables(warehouse)
    assert len(published_state[QUARANTINE_TABLE]) == 3
    assert [rollback_publication(Store(spark, warehouse.root)) for _ in range(2)] == [
        True,
        False,
    ]
    assert read_warehouse_tables(warehouse) == initial_state

    for _ in range(2):
        publish(Store(spark, warehouse.root), publication, staged_df)
    assert read_warehouse_tables(warehouse) == published_state
    assert rollback_publication(Store(spark, warehouse.root))
    assert read_warehouse_tables(warehouse) == published_state


def test_rollback_requires_flag_to_discard_later_changes(warehouse, batch):
    publish(warehouse, Publication(DAY, (3,)), batch)
    warehouse.save(
        {DETAIL: batch.detail},
        notes={engagement.LOG_WATERMARK_KEY: "2024-12-15 00:00:00"},
    )
    with pytest.raises(InputError, match="detail changed after publishing"):
        rollback_publication(warehouse)
    assert rollback_publication(warehouse, discard_later_changes=True)
    assert not any(read_warehouse_tables(warehouse).values())
    assert warehouse.notes[engagement.LOG_WATERMARK_KEY] is None


def test_restate_tags_is_idempotent(spark, warehouse):
    defaults = {"campaign": "C_NOVA9", "model": "Old", "all_models": "Old"}
    campaigns = [
        {**defaults, "campaign_key": "1"},
        {**defaults, "campaign_key": "2", "model": "By hand"},
    ]
    publish(
        warehouse,
        Publication(DAY, (1, 2, 3)),
        table(spark, "staged_campaigns", campaigns),
    )
    old_rules, new_rules = (
        RuleSet(name_rules(spark, ("nova9", model)), text_rules(spark, ("(", model)))
        for model in ("Old", "New")
    )
    inputs = table(spark, "review_sheet", [(None, "Lost", None)]), table(
        spark, "creatives", []
    )

    restating.restate_tags(warehouse, *inputs, old_rules, new_rules)
    first_run_state = read_warehouse_tables(warehouse)
    assert collect_sorted_rows(warehouse.read(HUB), "campaign_key", "model") == [
        ("1", "New"),
        ("2", "By hand"),
    ]
    assert first_run_state[BRIDGE] == [("1", "New"), ("2", "Old")]
    assert (
        len(first_run_state[restating.REJECTED_REVIEWS_TABLE]),
        len(first_run_state[restating.IGNORED_RULES_TABLE]),
    ) == (1, 2)
    restating.restate_tags(warehouse, *inputs, old_rules, new_rules)
    assert read_warehouse_tables(warehouse) == first_run_state


def test_incremental_refresh_includes_historical_events_and_advances_watermark(
    spark, warehouse, batch
):
    warehouse.save(
        {DETAIL: batch.detail},
        notes={engagement.LOG_WATERMARK_KEY: "2024-12-15 00:00:00"},
    )
    clicks_df = create_clicks_df(spark, ("u1", 10), ("u2", 15), ("u1", 20))
    assert collect_sorted_rows(
        engagement.refresh_performance_incrementally(warehouse, clicks_df)
    ) == [("1",)]
    assert collect_sorted_rows(warehouse.read(PERFORMANCE), "clicked") == [(2,)]
    assert warehouse.notes[engagement.LOG_WATERMARK_KEY] == "2024-12-20 00:00:00"

    commit_no = warehouse.commit_no
    assert (
        collect_sorted_rows(
            engagement.refresh_performance_incrementally(warehouse, clicks_df)
        )
        == []
    )
    assert warehouse.commit_no == commit_no


def test_backfill_resumes_using_last_completed_date_as_previous_run(spark, warehouse):
    def build_email_row(campaign_id, executed_date, **overrides):
        defaults = {"campaign": "C_promo", "channel": "EMAIL", "market_area": "SG"}
        return {
            "campaign_id": campaign_id,
            "executed_date": executed_date,
            **defaults,
            **overrides,
        }

    first_run_date = date(2024, 12, 15)
    first_run_row = build_email_row(1, "20240101", clicked=1, zone="north")
    second_run_rows = [
        build_email_row(1, "20241220", clicked=5),
        build_email_row(2, "20241210"),
        build_email_row(3, "20241211"),
        {},
    ]
    files = [
        (
            "a.csv",
            first_run_date,
            build_export_text([first_run_row], [*REPORT_COLUMNS, "zone"]),
        ),
        ("b.csv", DAY, build_export_text(second_run_rows)),
        ("c.csv", DAY, ""),
    ]
    inputs = (
        parse_report_contents(table(spark, "report_files", files)),
        table(
            spark,
            "creatives",
            [(f"sg/0000{campaign_id}.txt", "ring") for campaign_id in (1, 2, 3)],
        ),
        name_rules(spark),
        text_rules(spark, ("ring", "Ring")),
    )
    assert backfill.backfill(warehouse, *inputs, until=first_run_date) == [
        first_run_date
    ]
    reopened_store = Store(spark, warehouse.root)
    assert backfill.backfill(reopened_store, *inputs) == [DAY]
    assert backfill.backfill(reopened_store, *inputs) == []

    hub_df = backfill.read_hub_with_runs_seen(reopened_store)
    assert collect_sorted_rows(
        hub_df, "campaign_key", "model", "clicked", "runs_seen"
    ) == [
        ("00001", "Ring", 5, 2),
        ("00002", None, 0, 1),
        ("00003", "Ring", 0, 1),
    ]
    assert collect_sorted_rows(reopened_store.read(DETAIL), "zone") == [
        (None,),
        (None,),
        ("north",),
    ]
    assert list_snapshot_dates(reopened_store) == [first_run_date, DAY]
    assert collect_sorted_rows(
        reopened_store.read(get_snapshot_table_name(first_run_date)), "clicked"
    ) == [(1,)]
    assert collect_sorted_rows(
        reopened_store.read(backfill.REJECTED_LINES_TABLE), "reason"
    ) == [("missing_id",)]
    assert collect_sorted_rows(
        reopened_store.read(backfill.UNREADABLE_FILES_TABLE), "file_path"
    ) == [("c.csv",)]
