from datetime import date

from promolens.operators import kpis
from promolens.queries.engagement import campaign_kpis
from tests.helpers import get_final_plan, create_df, collect_sorted_rows, table

DAY = date(2024, 12, 1)
NEXT_DAY = date(2024, 12, 2)
CAMPAIGN_SCHEMA = "campaign_key STRING, channel STRING, date DATE"


def test_kpis_count_distinct_customers_and_depend_on_channel(spark):
    campaigns = [
        ("E", "EMAIL", date(2024, 8, 31)),
        ("P", "PUSH", DAY),
        ("Q", None, DAY),
        ("R", "PUSH", DAY),
        ("too old", "EMAIL", date(2024, 8, 30)),
        ("undated", "EMAIL", None),
        ("uncounted", "EMAIL", DAY),
    ]
    interactions = [
        *(
            ("u1", "E", event_type, DAY)
            for event_type in ("EMAIL_OUTBOUND", "EMAIL_OPENED")
        ),
        *(("u1", "E", "CLICK_THROUGH", day) for day in (DAY, DAY, NEXT_DAY, None)),
        *(
            ("u2", "E", event_type, DAY)
            for event_type in ("EMAIL_OUTBOUND", "EMAIL_BOUNCE_SOFT")
        ),
        ("u3", "E", "EMAIL_BOUNCE_HARD", DAY),
        (None, "E", "CLICK_THROUGH", DAY),
        *(
            ("u1", "P", f"PUSH_{x}", DAY)
            for x in ("OUTBOUND", "DELIVERED", "DISPLAYED", "CLICK")
        ),
        ("u2", "P", "PUSH_OUTBOUND", DAY),
        ("u1", "Q", "PUSH_OUTBOUND", DAY),
        ("u2", "Q", "PUSH_DELIVERED", DAY),
        (None, "R", "PUSH_OUTBOUND", DAY),
        *(
            ("u1", key, "EMAIL_OUTBOUND", DAY)
            for key in ("too old", "undated", "unknown", None)
        ),
        ("u1", "uncounted", "email_opened", DAY),
    ]
    recent_df = kpis.filter_recent_campaigns(
        create_df(spark, CAMPAIGN_SCHEMA, campaigns), date(2024, 12, 31)
    )
    assert collect_sorted_rows(
        kpis.compute_campaign_kpis(
            recent_df, table(spark, "interactions", interactions * 2)
        )
    ) == [
        ("E", 3, 2, 1, 1, 3, 2, None),
        ("P", 2, 1, 1, 1, 1, 1, "PUSH_OUTBOUND"),
        ("Q", 2, 1, 0, 0, 0, 1, "PUSH_OUTBOUND + PUSH_DELIVERED"),
        ("R", 0, 0, 0, 0, 0, 0, "PUSH_OUTBOUND"),
    ]


def test_lookback_window_ends_today_by_default(spark):
    campaigns_df = create_df(
        spark,
        CAMPAIGN_SCHEMA,
        [("new", "", date.today()), ("old", "", date(2020, 1, 1))],
    )
    assert collect_sorted_rows(
        kpis.filter_recent_campaigns(campaigns_df), "campaign_key"
    ) == [("new",)]


def test_plan_prunes_columns_pushes_down_filters_and_shuffles_by_customer_once(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_final_plan(campaign_kpis(session, sample_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert ["customer_id" in line for line in shuffles] == [False, True]
    assert "PushedFilters: [In(ia_type" in plan
    assert "loaded_at" not in plan
    assert "Expand" not in plan
