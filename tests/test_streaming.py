"""Test that streaming matches batch results regardless of input order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from promolens.errors import InputError
from promolens.operators.kpis import compute_campaign_kpis, filter_recent_campaigns
from promolens.queries.common import (
    LAST_RUN,
    REPORTING_DATE,
    read_name_rules,
    read_text_rules,
)
from promolens.sources.store import Store
from promolens.sources.tables import read_table
from promolens.streaming import arrivals, engagement, jobs, sightings, tagging
from promolens.streaming.jobs import LiveTable, StreamJob
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    DuckDBQueryRunner,
    to_multiset,
    build_export_text,
    create_df,
    collect_sorted_rows,
    table,
    text_rules,
    write_table,
    write_text,
)

# Maps each job's reference SQL query name to its start function and streaming source tables.
JOBS = {
    "stream_campaign_tagging": (
        tagging.tag_arriving_campaigns,
        ["campaign_report", "creatives"],
    ),
    "stream_report_ingest": (tagging.ingest_reports, ["report_files"]),
    "stream_creative_tagging": (tagging.tag_arriving_creatives, ["creatives"]),
    "stream_campaign_kpis": (engagement.track_campaign_kpis, ["interactions"]),
    "stream_interaction_dedup": (engagement.ingest_events, ["interactions"]),
    "stream_rolling_engagement": (
        engagement.track_rolling_engagement,
        ["interactions"],
    ),
    "stream_click_attribution": (engagement.attribute_clicks, ["interactions"]),
    "stream_bounce_alerts": (engagement.track_bounces, ["interactions"]),
}


@pytest.fixture(scope="module")
def finished_jobs(spark, awkward_dir, tmp_path_factory):
    """Run every job on three micro-batches of shuffled rows, restarting before the third."""
    detail_df = read_table(spark, awkward_dir, "campaign_detail")
    name_rule_set = read_name_rules(spark, awkward_dir)
    text_rule_set = read_text_rules(spark, awkward_dir)
    static_inputs = {
        "stream_campaign_tagging": [name_rule_set, text_rule_set, LAST_RUN],
        "stream_creative_tagging": [text_rule_set],
        "stream_campaign_kpis": [filter_recent_campaigns(detail_df, REPORTING_DATE)],
        "stream_rolling_engagement": [detail_df],
    }
    tables = {
        name: random.Random(1).sample(t, len(t))
        for name, t in generate_edge_case_tables().items()
    }
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        start_job, sources = JOBS[name]
        for batch_ids in ((0, 1), (2,)):
            for source in sources:
                for batch_id in batch_ids:
                    path = root / name / source / f"{batch_id}.parquet"
                    write_table(path, source, tables[source][batch_id::3])
            streams = [
                arrivals.stream_table(spark, str(root / name / s), s, 1)
                for s in sources
            ]
            job = StreamJob(spark, str(root / name / "out"))
            live_table = start_job(job, *streams, *static_inputs.get(name, []))
            job.wait()
        return job, live_table

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.fixture(scope="module")
def statements(awkward_dir):
    return DuckDBQueryRunner(awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(finished_jobs, statements, name):
    job, live_table = finished_jobs[name].result()
    expected = statements.result(name)
    result_df = job.read(live_table)
    if "alert" in result_df.columns:
        result_df = result_df.where("alert")
    assert len(Store(job.spark, job.root).folders(live_table.name)) == 3
    assert to_multiset(result_df.select(*expected.columns).collect()) == to_multiset(
        expected.fetchall()
    )


def test_invalid_input_is_quarantined_exactly_once(finished_jobs, statements):
    job, _ = finished_jobs["stream_campaign_tagging"].result()
    rejects = statements.result("report_rejects")
    actual = collect_sorted_rows(
        job.read_quarantine(tagging.REJECTED_LINES), *rejects.columns
    )
    assert to_multiset(actual) == to_multiset(rejects.fetchall())

    job, _ = finished_jobs["stream_report_ingest"].result()
    bad_files = (
        statements.result("report_file_check")
        .filter("status != 'ok'")
        .select("file_path")
    )
    actual = collect_sorted_rows(
        job.read_quarantine(tagging.UNREADABLE_FILES), "file_path"
    )
    assert actual == sorted(bad_files.fetchall())
    validated_lines = statements.result("judged_lines")
    bad_records = validated_lines.filter("run_date IS NOT NULL AND fault IS NOT NULL")
    assert job.read_quarantine(tagging.REJECTED_RECORDS).count() == len(bad_records)

    job, _ = finished_jobs["stream_interaction_dedup"].result()
    incomplete_events = statements.result("classified_events").filter(
        "is_counted AND (customer_id IS NULL OR campaign_key IS NULL OR ia_date IS NULL)"
    )
    assert job.read_quarantine(engagement.INCOMPLETE_EVENTS_TABLE).count() == len(
        incomplete_events
    )


def test_batch_replay_is_idempotent_and_alert_can_be_cleared(
    spark, tmp_path, monkeypatch
):
    def start_batch(batch_id, event_type, customers):
        events = [
            (f"u{n}", "1", event_type, LAST_RUN, datetime(2024, 12, 15))
            for n in customers
        ]
        write_table(tmp_path / f"log/{batch_id}.parquet", "interactions", events)
        job = StreamJob(spark, str(tmp_path / "out"))
        stream_df = arrivals.stream_table(spark, str(tmp_path / "log"), "interactions")
        engagement.track_bounces(job, stream_df)
        return job

    def commit_then_fail(*args, commit=LiveTable.commit):
        commit(*args)
        raise OSError("connection lost")

    with monkeypatch.context() as patch:
        patch.setattr(LiveTable, "commit", commit_then_fail)
        job = start_batch(1, "EMAIL_BOUNCE_SOFT", range(20))
        with pytest.raises(StreamingQueryException, match="connection lost"):
            job.wait()
    metric_columns = ("targeted", "bounced", "alert")
    assert collect_sorted_rows(job.read(engagement.DAILY_BOUNCES), *metric_columns) == [
        (20, 20, True)
    ]

    start_batch(2, "EMAIL_OUTBOUND", range(201)).wait()
    assert collect_sorted_rows(job.read(engagement.DAILY_BOUNCES), *metric_columns) == [
        (201, 20, False)
    ]
    assert any(tmp_path.rglob("*.changelog")), "state should be kept by RocksDB"


def test_tiered_compaction_preserves_table_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "PARTS_PER_TIER", 2)
    store = Store(spark, str(tmp_path))
    live_table = LiveTable("t", ["id"], precedence=["rank"])
    batches = [
        [(1, 5, "kept"), (2, 1, "old")],
        [(1, 4, "late")],
        [(2, 1, "new")],
        [(1, 3, "last")],
    ]
    parts_by_batch = []
    for batch_id, batch in enumerate([*batches, [], [(1, 2, "later")]]):
        batch_df = create_df(spark, "id INT, rank INT, note STRING", batch)
        live_table.commit(store, batch_df, batch_id, set_aside={"all": batch_df})
        parts_by_batch.append(store.folders("t"))
    assert list(map(len, parts_by_batch)) == [1, 1, 2, 1, 2, 2]
    assert (
        parts_by_batch[5][0] == parts_by_batch[3][0]
    ), "a fold leaves the larger, older parts alone"
    assert collect_sorted_rows(live_table.read(store)) == [
        (1, 5, "kept"),
        (2, 1, "new"),
    ]
    assert (len(store.folders("all")), LiveTable("all").read(store).count()) == (2, 6)


def test_kpis_over_forty_batches_include_campaigns_published_after_restart(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    tables = generate_edge_case_tables()
    all_campaigns = tables["campaign_detail"]
    events = tables["interactions"]
    for batch_ids, campaigns in (
        (range(4), all_campaigns[1:9]),
        (range(4, 40), all_campaigns),
    ):
        for batch_id in batch_ids:
            write_table(
                tmp_path / f"log/{batch_id}.parquet",
                "interactions",
                events[batch_id::40],
            )
        detail_df = table(session, "campaign_detail", campaigns)
        job = StreamJob(session, str(tmp_path / "out"))
        stream_df = arrivals.stream_table(
            session, str(tmp_path / "log"), "interactions", 1
        )
        live_table = engagement.track_campaign_kpis(job, stream_df, detail_df)
        job.wait()
        session.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    expected_df = compute_campaign_kpis(
        detail_df, session.read.parquet(str(tmp_path / "log"))
    )
    assert collect_sorted_rows(
        job.read(live_table), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert (
        len(Store(session, job.root).folders(live_table.name))
        == 40 // jobs.PARTS_PER_TIER
    )


def test_each_report_file_is_read_once(finished_jobs):
    job, _ = finished_jobs["stream_report_ingest"].result()
    [query] = job.queries
    files_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert files_read == len(generate_edge_case_tables()["report_files"][2::3])


def test_batch_progress_is_tracked_per_table_and_must_match_checkpoint(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_table = LiveTable("first")
    second_table = LiveTable("second")
    first_table.commit(store, spark.range(1), 3)
    assert first_table.has_batch(store, 3) and not first_table.has_batch(store, 4)
    assert not second_table.has_batch(store, 0)
    with pytest.raises(InputError, match="does not match its checkpoint"):
        first_table.has_batch(store, 0)


def test_raw_files_can_be_streamed_from_folders(spark, tmp_path):
    record = {"campaign_id": "7", "campaign": "C_promo"}
    write_text(tmp_path / "reports/2024-12-31/a.csv", build_export_text([record]))
    write_text(tmp_path / "texts/sg/00007.txt", "first line\na Ring")

    report_job, creative_job = (
        StreamJob(spark, str(tmp_path / name)) for name in ("campaigns", "tags")
    )
    tagging.ingest_reports(
        report_job, arrivals.stream_report_folder(spark, str(tmp_path / "reports"))
    )
    creatives_df = arrivals.stream_creative_folder(spark, str(tmp_path / "texts"))
    tagging.tag_arriving_creatives(
        creative_job, creatives_df, text_rules(spark, ("ring", "Ring"))
    )
    report_job.wait()
    creative_job.wait()

    campaigns_df = report_job.read(tagging.REPORTED_CAMPAIGNS)
    assert collect_sorted_rows(campaigns_df, "campaign_key", "run_date") == [
        ("00007", date(2024, 12, 31))
    ]
    assert collect_sorted_rows(creative_job.read(tagging.CREATIVE_TAGS)) == [
        ("sg/00007.txt", "00007", "Ring", "Ring", 1)
    ]


def get_state_operators(job):
    progress = [batch for query in job.queries for batch in query.recentProgress]
    assert progress
    return [operator for batch in progress for operator in batch.stateOperators]


def test_kpis_recover_from_failed_commit_without_state_store(
    spark, tmp_path, monkeypatch
):
    def run_batch(batch_id, *event_types):
        events = [
            ("u", key, event_type, LAST_RUN)
            for event_type in event_types
            for key in ("1", "1", None)
        ]
        write_table(tmp_path / f"log/{batch_id}.parquet", "interactions", events)
        job = StreamJob(spark, str(tmp_path / "out"))
        stream_df = arrivals.stream_table(spark, str(tmp_path / "log"), "interactions")
        campaigns_df = table(
            spark, "campaign_detail", [{"campaign_key": "1", "channel": "EMAIL"}]
        )
        engagement.track_campaign_kpis(job, stream_df, campaigns_df)
        job.wait()
        return job

    def fail_commit(*args, **kwargs):
        raise OSError("connection lost")

    with monkeypatch.context() as patch:
        patch.setattr(LiveTable, "commit", fail_commit)
        with pytest.raises(StreamingQueryException, match="connection lost"):
            run_batch(1, "EMAIL_OUTBOUND", "CLICK_THROUGH")
    job = run_batch(2, "EMAIL_BOUNCE_SOFT", "CLICK_THROUGH")
    metric_columns = (
        "targeted_sent",
        "delivery_success",
        "clicked_non_unique",
        "delivery_failed",
    )
    assert collect_sorted_rows(job.read(engagement.CAMPAIGN_KPIS), *metric_columns) == [
        (1, 1, 1, 1)
    ]
    assert not get_state_operators(job)


@pytest.mark.parametrize("listed_days", [0, 1000])
def test_events_are_deduplicated_against_stored_table_without_state_store(
    spark, tmp_path, monkeypatch, listed_days
):
    monkeypatch.setattr(sightings, "MAX_LISTED_VALUES", listed_days)
    first_event, late_event = (
        ("u", "1", "EMAIL_OPENED", day) for day in (LAST_RUN, date(2020, 1, 1))
    )
    for batch_id, batch in enumerate(
        [[first_event, first_event], [first_event, late_event]]
    ):
        write_table(tmp_path / f"log/{batch_id}.parquet", "interactions", batch)
    job = StreamJob(spark, str(tmp_path / "out"))
    stream_df = arrivals.stream_table(spark, str(tmp_path / "log"), "interactions", 1)
    events_table = engagement.ingest_events(job, stream_df)
    job.wait()
    assert collect_sorted_rows(job.read(events_table)) == [late_event, first_event]
    assert not get_state_operators(job)


def test_rolling_windows_store_deduplicated_events_without_state_store(finished_jobs):
    job, _ = finished_jobs["stream_rolling_engagement"].result()
    assert not get_state_operators(job)
    assert set(
        to_multiset(job.read(LiveTable("rolling_events")).collect()).values()
    ) == {1}
