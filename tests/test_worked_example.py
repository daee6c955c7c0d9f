"""Test report output on the example dataset against rows calculated by hand from requirements."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from promolens.queries import catalog, dashboards
from tests.helpers import to_multiset, collect_sorted_rows, write_table
from tests.worked_example import (
    DEC_1,
    DEC_3,
    DEC_9,
    DEC_19,
    DEC_30,
    NOV_1,
    NOV_30,
    build_example_tables,
)

LOGGED_MEASURES = "delivery_failed,delivery_success,opened_displayed"
MEASURES = ("targeted_sent", "delivery_success", "opened_displayed", "clicked")


def build_subtotal_rows(market, channel, month, *metrics):
    """Yield the seven cube rows (grand total excluded) for a group with unique dimension values."""
    for grouping_id in range(7):
        dimensions = (
            None if grouping_id & bit else value
            for bit, value in zip((4, 2, 1), (market, channel, month))
        )
        yield grouping_id, *dimensions, *metrics


EXPECTED = {
    "rule_sheet_check": [
        ("name", 1, "nova9", "Old", "overridden", True),
        ("name", 2, "nova9", "Novix 9", "ok", True),
        ("name", 3, "tabx_", "Tablo X", "ok", True),
        ("name", 4, "brand", "", "blank_model", True),
        ("name", 5, "ab", "Short", "wrong_length", True),
        ("name", 6, "ring_", "A,B", "comma_in_model", False),
        ("text", 1, "novix[ -]?9 pro", "Novix 9 Pro", "ok", True),
        ("text", 2, "tablo x", "Tablo X", "ok", True),
        ("text", 3, "sla?te", "Tablo X", "ok", True),
        ("text", 4, "ring", "Ring", "ok", True),
        ("text", 5, "ring", "Ring", "repeated", True),
        ("text", 6, "(open", "Broken", "invalid_pattern", False),
        ("text", 7, "[bp]uds", "Buds", "empty_anchor", True),
        ("text", 8, r"watch\d", "Watch", "capital_escape", True),
    ],
    "name_code_usage": [
        ("nova9", 2, "Novix 9", 2, 300, 2, "Novix 9 Pro", 1),
        ("tabx_", 3, "Tablo X", 1, 50, 0, None, 0),
        ("other", None, None, 2, 50, 1, "Tablo X", 1),
        ("brand", 4, "", 1, 0, 0, None, 0),
    ],
    "text_rule_usage": [
        (1, "Novix 9 Pro", 1, 0, 1, 1, 1),
        (2, "Tablo X", 2, 0, 2, 1, 1),
        (3, "Tablo X", 2, 2, 1, 1, 1),
        (4, "Ring", 3, 0, 3, 2, 0),
        (5, "Ring", 3, 0, 0, 0, 0),
        (7, "Buds", 0, 0, 0, 0, 0),
        (8, "Watch", 0, 0, 0, 0, 0),
    ],
    "rule_removal_impact": [
        (1, "Novix 9 Pro", 1, 1, 1, 1),
        (2, "Tablo X", 2, 1, 2, 0),
        (3, "Tablo X", 1, 1, 1, 1),
        (4, "Ring", 0, 0, 0, 0),
        (5, "Ring", 0, 0, 0, 0),
        (7, "Buds", 0, 0, 0, 0),
        (8, "Watch", 0, 0, 0, 0),
    ],
    "misspelt_product_words": [("tablp", "tablo", 3, 2, 1)],
    "rule_change_preview": [
        (
            "report",
            "00002",
            "Ring",
            "Tablo X",
            "Ring",
            "Tablo X,Ring",
            "Tablo X",
            None,
            "name",
        ),
        ("report", "00004", "Tablo X", None, "Tablo X", None, None, "Tablo X", "text"),
        ("stored", "00004", "Tablo X", None, "Tablo X", None, None, "Tablo X", "text"),
        (
            "stored",
            "00010",
            "Tablo X",
            "Tablo Y",
            "Tablo X",
            "Tablo Y",
            "Tablo Y",
            "Tablo X",
            "name",
        ),
    ],
    "report_line_audit": [
        (1, "00001", "superseded", 2, False),
        *(
            (number + 1, f"0000{number}", "kept", number + 1, False)
            for number in range(1, 7)
        ),
        (8, "00001", "test", 2, False),
        (9, "00007", "test", None, True),
        (10, "00008", "no_name", None, False),
        (11, None, "rejected", None, False),
    ],
    "campaign_change_history": [
        ("00001", 1, date(2024, 12, 20), None, "Hello", DEC_1, DEC_9, 2),
        ("00001", 2, date(2024, 12, 20), None, "Sale", DEC_9, DEC_30, 1),
        ("00001", 3, date(2024, 12, 20), None, "Hello", DEC_30, None, 1),
    ],
    "tag_evidence": [
        ("00001", "Novix 9", True, 2, None, None),
        ("00001", "Ring", False, None, 4, "slate, ring, tablo x"),
        ("00001", "Tablo X", False, None, 2, "slate, ring, tablo x"),
        ("00002", "Ring", True, None, 4, "tablo x and a ring"),
        ("00003", "Novix 9 Pro", False, None, 1, "novix 9 pro, tablp"),
        ("00004", "Tablo X", True, None, 3, "slate tablp tablp"),
    ],
    "tag_coverage": [
        ("SG", "EMAIL", 5, 2, 2, 1, 1, 400, 0.95),
        (None, "PUSH", 1, 0, 0, 1, 0, 0, None),
    ],
    "retag_history": [
        ("00001", "Novix 9", "Novix 9", "Novix 9,Ring,Tablo X", False, 1, 0),
        ("00004", "Tablo X", "Tablo X", "Tablo X", False, 1, 1),
        ("00010", "Ring", "Tablo X", "Tablo X", True, 1, 1),
    ],
    "lookback_gaps": [("00005", date(2024, 12, 5), 11, None, None, "Ring", "Ring")],
    "unclaimed_creatives": [
        ("nz/00001.txt", "00001", "wrong_folder", "sg/00001.txt"),
        ("sg/00099.txt", "00099", "unknown_campaign", None),
        ("notes.txt", None, "irregular_path", None),
    ],
    "post_purchase_cross_sell": [("Tablo X", "Ring", 1, 1, 40, 10, 0.25)],
    "review_queue": [
        ("00003", "SG", "unlisted", "Novix 9", "Novix 9 Pro", 200, 1),
        ("00001", "SG", "name_text_conflict", "Novix 9", "Ring", 100, 2),
        ("00005", "SG", "untagged", None, None, 20, 3),
        ("00006", None, "blank", "", None, 0, 1),
    ],
    "review_sheet_check": [
        ("00001", 2, 1, "accepted", False, 1),
        ("00002", 1, 1, "accepted", True, 0),
        ("00003", 2, 2, "conflict", None, None),
        ("00005", 1, 1, "accepted", False, 0),
        ("00010", 1, 1, "unknown_key", None, None),
        (None, 1, 1, "no_key", None, None),
    ],
    "review_agreement": [
        ("Novix 9", 1, 1, 1, 1.0, 1.0),
        ("Ring", 1, 0, 0, 0.0, None),
        ("Tablo X", 0, 1, 0, None, 0.0),
        (None, 1, 1, 1, 1.0, 1.0),
    ],
    "ineffective_reviews": [
        ("00001", "bridge", "Ring", None),
        ("00001", "bridge", None, "Pen"),
        ("00010", "detail", "Ring", "Pen"),
    ],
    "staging_preview": [
        ("00001", 2, 1, "none", "update", "none"),
        ("00004", 1, 1, "update", "none", "none"),
        ("00011", 1, 1, "replace", "insert", "insert"),
        ("00020", 2, 2, "quarantine", "quarantine", "quarantine"),
        ("00021", 1, 1, "insert", "insert", "none"),
    ],
    "warehouse_consistency": [
        ("00001", "bridge_repeats"),
        ("00004", "model_differs"),
        ("00004", "date_differs"),
        ("00004", "model_not_in_bridge"),
        ("00004", "performance_missing"),
        ("00010", "missing_in_hub"),
        ("00012", "missing_in_detail"),
        ("00013", "bridge_orphan"),
        ("00014", "performance_orphan"),
    ],
    "restate_stored_tags": [
        ("00001", "reviewed", "Novix 9", "Novix 9", "Novix 9,Pen"),
        ("00004", "retagged", None, None, None),
        ("00010", "reviewed", "Pen", None, "Ring"),
        ("00013", "kept", None, None, "Tablo X"),
        *((key, "kept", None, None, None) for key in ("00011", "00012", "00015")),
    ],
    "named_table_sql": [
        ("00001", "Novix 9", True, None, None, DEC_1, "interactions", 3, 1, None),
        ("00001", "Ring", False, None, None, DEC_1, "interactions", 3, 1, None),
        ("00004", "Ring", True, None, None, DEC_19, "interactions", None, 1, None),
        ("00011", "Pen", False, None, None, DEC_30, "bo_report", None, None, None),
        ("00012", None, False, None, None, None, None, 5, None, 5),
        ("00021", None, False, None, None, None, "bo_report", None, None, None),
    ],
    "publish_rollback": [
        *(
            (
                "detail",
                key,
                "reverted",
                1,
                1,
                f"clicked,clicked_non_unique,{columns},targeted_sent",
            )
            for key, columns in [
                ("00001", f"{LOGGED_MEASURES},source"),
                ("00004", f"date,{LOGGED_MEASURES}"),
                ("00010", f"{LOGGED_MEASURES},source"),
            ]
        ),
        ("detail", "00011", "reverted", 1, 1, "date,source"),
        ("detail", "00015", "reinstated", 0, 1, None),
        ("detail", "00021", "removed", 1, 0, None),
        ("hub", "00001", "reverted", 1, 1, "clicked"),
        ("hub", "00011", "removed", 1, 0, None),
        ("hub", "00021", "removed", 1, 0, None),
        ("bridge", "00011", "removed", 1, 0, None),
        (
            "performance",
            "00001",
            "reverted",
            1,
            1,
            "delivery_success,opened_displayed,targeted_sent",
        ),
        ("performance", "00004", "removed", 1, 0, None),
        ("performance", "00010", "removed", 1, 0, None),
    ],
    "interaction_dedup": [
        ("a", "00010", "PUSH_DELIVERED", NOV_30, 1, NOV_30),
        ("a", "00010", "PUSH_CLICK", DEC_1, 1, DEC_1),
        ("a", "00001", "EMAIL_OUTBOUND", DEC_1, 1, DEC_1),
        ("a", "00001", "EMAIL_OPENED", DEC_1, 2, DEC_3),
        ("a", "00001", "CLICK_THROUGH", DEC_3, 1, DEC_9),
        ("b", "00001", "EMAIL_BOUNCE_HARD", NOV_30, 1, NOV_30),
        ("b", "00001", "EMAIL_OUTBOUND", DEC_1, 1, DEC_1),
        ("b", "00001", "EMAIL_OPENED", DEC_3, 1, DEC_1),
        ("c", "1", "EMAIL_BOUNCE_HARD", DEC_1, 1, DEC_1),
        ("d", "00004", "EMAIL_OPENED", NOV_30, 1, NOV_30),
        ("d", "00004", "EMAIL_OUTBOUND", DEC_1, 1, DEC_1),
        ("e", "00004", "CLICK_THROUGH", None, 1, DEC_3),
        (None, None, "EMAIL_OPENED", None, 1, DEC_3),
    ],
    "report_log_reconciliation": [
        ("00001", "targeted_sent", 2, 2, 0, 0.0, False),
        ("00001", "delivery_success", 4, 2, -2, -0.5, True),
        ("00001", "opened_displayed", 0, 2, 2, None, True),
        ("00001", "clicked", None, 1, None, None, True),
        *(("00004", measure, None, 1, None, None, True) for measure in MEASURES),
    ],
    "orphan_interactions": [
        ("1", "prefix_lost", 1, 1, DEC_1, DEC_1),
        ("00021", "awaiting_publish", 1, 1, DEC_3, DEC_3),
        (None, "no_key", 1, 0, None, None),
    ],
    "late_arrival_profile": [
        (NOV_30, 3, 0, 0, 3, 0, 0, 0),
        (DEC_1, 6, 1, 0, 5, 1, 0, 2),
        (DEC_3, 3, 0, 1, 1, 0, 1, 6),
    ],
    "funnel_gaps": [
        ("00001", 2, 0, 0, 1, 0),
        ("00004", 2, 1, 1, 0, 1),
        ("00010", 1, 1, 0, 0, 0),
        ("1", 1, 0, 0, 0, 0),
    ],
    "hard_bounce_resends": [
        ("b", NOV_30, NOV_30, 1, False),
        ("c", DEC_1, DEC_1, 0, True),
    ],
    "model_engagement_monthly": [
        ("Novix 9", "SG", DEC_1, 1, 1, 100, 80, 40, 8, 1, 0.5, 0.1),
        ("Ring", "SG", DEC_1, 2, 0, 120, 100, 40, 10, 1, 0.4, 0.1),
        ("Ring", "NZ", NOV_1, 1, 1, 0, 0, 0, 0, 0, None, None),
    ],
    "model_reach": [
        ("Novix 9", "2024-12", 1, 2, 2, 1),
        ("Novix 9", "all", 1, 2, 2, 1),
        ("Ring", "2024-11", 2, 1, 1, 0),
        ("Ring", "2024-12", 3, 3, 2, 1),
        ("Ring", "all", 3, 3, 3, 1),
    ],
    "market_channel_rollup": [
        *build_subtotal_rows(
            "SG", "EMAIL", DEC_1, 2, 3, 3, 3, 2, 1, 1, 1.0, 1.0, 2 / 3
        ),
        *build_subtotal_rows("NZ", "PUSH", NOV_1, 1, 1, 1, 0, 1, 0, 0, 1.0, 0.0, 1.0),
        (7, None, None, None, 3, 4, 4, 3, 3, 1, 1, 1.0, 0.75, 0.75),
    ],
    "model_co_promotion": [("Novix 9", "Ring", 1, 1, 3, 4 / 3)],
    "response_lag_curve": [
        ("EMAIL", "open", 0, 1, 0.5),
        ("EMAIL", "open", 2, 1, 1.0),
        ("EMAIL", "click", 2, 1, 1.0),
        ("PUSH", "click", 1, 1, 1.0),
    ],
    "customer_model_affinity": [
        ("a", 1, "Ring", 2, 1, DEC_3),
        ("a", 2, "Novix 9", 1, 1, DEC_3),
        ("b", 1, "Novix 9", 0, 1, DEC_3),
        ("b", 2, "Ring", 0, 1, DEC_3),
        ("d", 1, "Ring", 0, 1, NOV_30),
        ("e", 1, "Ring", 1, 0, None),
    ],
    "contact_fatigue": [(0, 3, 3, 2, 1, 2 / 3, 1 / 3), (1, 1, 1, 1, 1, 1.0, 1.0)],
    "engagement_cohorts": [
        (NOV_1, 0, 1, 1, 0, 0.0),
        (NOV_1, 1, 1, 1, 1, 1.0),
        (DEC_1, 0, 2, 2, 1, 0.5),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the reports in a thread pool and return futures of their rows, keyed by report name."""
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in build_example_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)

    def run_report(name):
        return catalog.get_named_queries()[name](spark, str(data_dir)).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXPECTED[name])


def test_top_campaigns_requires_30_deliveries_and_breaks_ties_by_size_then_key(
    spark, tmp_path
):
    campaign_counts = {"small": (29, 29), "wide": (60, 30), "best": (30, 16)}
    campaign_counts |= {f"tied{number}": (30, 15) for number in range(9)}
    events = [
        (str(customer_id), key, event_type)
        for key, counts in campaign_counts.items()
        for event_type, count in zip(("PUSH_DELIVERED", "PUSH_CLICK"), counts)
        for customer_id in range(count)
    ]
    detail_rows = [{"campaign_key": key, "date": DEC_1} for key in campaign_counts]
    write_table(tmp_path / "interactions.parquet", "interactions", events * 2)
    write_table(tmp_path / "campaign_detail.parquet", "campaign_detail", detail_rows)
    ranked_df = dashboards.top_campaigns(spark, str(tmp_path))
    assert collect_sorted_rows(ranked_df, "place", "campaign_key", "click_rate") == [
        (1, "best", 16 / 30),
        (2, "wide", 0.5),
        *((3 + number, f"tied{number}", 0.5) for number in range(8)),
    ]
