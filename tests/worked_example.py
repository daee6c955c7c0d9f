"""A synthetic dataset small enough to calculate every report's expected output by hand."""

from datetime import date, datetime, time

from promolens.schemas import COUNTER_COLUMNS, KPI_COUNT_COLUMNS
from tests.helpers import build_export_text

NOV_1 = date(2024, 11, 1)
NOV_30 = date(2024, 11, 30)
DEC_1, DEC_3, DEC_9, DEC_19, DEC_30 = (date(2024, 12, day) for day in (1, 3, 9, 19, 30))

CREATIVE_TEXTS = {
    "sg/00001.txt": "Slate, ring, Tablo X",
    "sg/00002.txt": "Tablo X and a ring",
    "sg/00003.txt": "Novix 9 Pro, tablp",
    "sg/00004.txt": "slate tablp tablp",
    "sg/00005.txt": "ring",
    "nz/00001.txt": "hello",
    "sg/00099.txt": "",
    "notes.txt": "hello",
}

# Fields: customer ID, campaign key, event type, event date, load date.
EVENTS = [
    ("a", "00010", "PUSH_DELIVERED", NOV_30, NOV_30),
    ("a", "00010", "PUSH_CLICK", DEC_1, DEC_1),
    ("a", "00001", "EMAIL_OUTBOUND", DEC_1, DEC_1),
    ("a", "00001", "EMAIL_OPENED", DEC_1, DEC_3),
    ("a", "00001", "EMAIL_OPENED", DEC_1, DEC_9),
    ("a", "00001", "CLICK_THROUGH", DEC_3, DEC_9),
    ("b", "00001", "EMAIL_BOUNCE_HARD", NOV_30, NOV_30),
    ("b", "00001", "EMAIL_OUTBOUND", DEC_1, DEC_1),
    ("b", "00001", "EMAIL_OPENED", DEC_3, DEC_1),
    ("c", "1", "EMAIL_BOUNCE_HARD", DEC_1, DEC_1),
    ("c", "00021", "SMS_OUTBOUND", DEC_3, DEC_3),
    ("d", "00004", "EMAIL_OPENED", NOV_30, NOV_30),
    ("d", "00004", "EMAIL_OUTBOUND", DEC_1, DEC_1),
    ("e", "00004", "CLICK_THROUGH", None, DEC_3),
    (None, None, "EMAIL_OPENED", None, DEC_3),
]


def number_rules(*rules):
    return [(rule_number, *rule) for rule_number, rule in enumerate(rules, 1)]


def build_report_line(campaign_id, name, sent=0, **cells):
    defaults = {
        "channel": "EMAIL",
        "market_area": "SINGAPORE",
        "executed_date": "20241220",
    }
    return {
        **defaults,
        "campaign_id": campaign_id,
        "campaign": name,
        "targeted_sent": str(sent),
        **cells,
    }


def build_campaign_row(key, **cells):
    return {"campaign_key": key, **cells}


def build_export_row(path, run_date, *titles):
    return (
        path,
        run_date,
        build_export_text(
            [build_report_line("1", "C_promo", email_title=title) for title in titles]
        ),
    )


def build_example_tables():
    """Return the rows of every input table, keyed by table name."""
    report_rows = [
        build_report_line("1", "C_NOVA9_a", 1),
        build_report_line("1", "C_NOVA9_a", 100),
        build_report_line("2", "C_TABX_ppx", 50, delivery_success="40", clicked="10"),
        build_report_line("3", "C_NOVA9_b", 200),
        build_report_line("4", "C_OTHER", 30),
        build_report_line("5", "C_OTHER", 20, executed_date="20241205"),
        build_report_line("6", "C_BRAND", channel="PUSH", market_area=None),
        build_report_line("1", "C_test"),
        build_report_line("7", "C_latest"),
        build_report_line("8", None),
        build_report_line(None, "C_lost"),
    ]
    sg_email = {"market_area": "SG", "channel": "EMAIL"}
    nz_push = {"market_area": "NZ", "channel": "PUSH"}
    refreshed_fields = {"date": DEC_1, "targeted_sent": 2, "opened_displayed": 0}
    staged_rows = [
        *[
            build_campaign_row(
                "00001", **refreshed_fields, delivery_success=4, clicked=3
            )
        ]
        * 2,
        build_campaign_row("00004", date=DEC_19, all_models="Pen"),
        build_campaign_row("00011", date=DEC_30, all_models="Pen"),
        build_campaign_row("00020", model="A"),
        build_campaign_row("00020", model="B"),
        build_campaign_row("00021", all_models=","),
    ]
    return {
        "campaign_report": [
            {**row, "src_order": n} for n, row in enumerate(report_rows, 1)
        ],
        "report_files": [
            build_export_row("b.csv", DEC_1, "Draft", "Hello"),
            build_export_row("a.csv", DEC_1, "Overruled"),
            build_export_row("c.csv", DEC_3, "Hello"),
            build_export_row("d.csv", DEC_9, "Sale"),
            build_export_row("e.csv", DEC_19),
            build_export_row("f.csv", DEC_30, "Hello"),
        ],
        "name_rules": number_rules(
            ("nova9", "Old"),
            ("NOVA9", "Novix 9"),
            ("tabx_", "Tablo X"),
            ("brand", ""),
            ("ab", "Short"),
            ("ring_", "A,B"),
        ),
        "text_rules": number_rules(
            ("novix[ -]?9 pro", "Novix 9 Pro"),
            ("tablo x", "Tablo X"),
            ("sla?te", "Tablo X"),
            ("ring", "Ring"),
            ("RING", "Ring"),
            ("(open", "Broken"),
            ("[bp]uds", "Buds"),
            (r"watch\D", "Watch"),
        ),
        "proposed_name_rules": number_rules(
            ("nova9", "Novix 9"), ("tabx_", "Tablo Y"), ("brand", "")
        ),
        "proposed_text_rules": number_rules(
            ("NOVIX[ -]?9( pro)+", "Novix 9 Pro"),
            ("tablo x", "Tablo X"),
            ("ring", "Ring"),
        ),
        "creatives": list(CREATIVE_TEXTS.items()),
        "review_sheet": [
            *[("00001", "Novix 9", "Novix 9,Pen")] * 2,
            ("00002", "Tablo X", "Ring"),
            ("00003", "A", None),
            ("00003", "B", None),
            ("00005", "", None),
            ("00010", "Pen", "Ring"),
            (None, "Ring", None),
        ],
        "staged_campaigns": [{**row, "source": "bo_report"} for row in staged_rows],
        "campaign_detail": [
            build_campaign_row(
                "00001", campaign="C_NOVA9_a", **sg_email, date=DEC_1, model="Novix 9"
            )
            | {
                "source": "bo_report",
                **dict(zip(COUNTER_COLUMNS, (100, 80, 40, 8, 1, 20))),
            },
            build_campaign_row(
                "00004", campaign="C_OTHER", **sg_email, date=DEC_30, model="Tablo X"
            )
            | {
                "source": "interactions",
                **dict(zip(COUNTER_COLUMNS, (20, 20, None, 2))),
            },
            build_campaign_row(
                "00010", campaign="C_TABX_", **nz_push, date=NOV_30, model="Ring"
            ),
            build_campaign_row("00011", source="temporary"),
            build_campaign_row("00015", source="temporary"),
        ],
        "campaign_hub": [
            build_campaign_row(
                "00001", model="Novix 9", **refreshed_fields, delivered=4
            ),
            build_campaign_row("00004", model="Ring", date=DEC_19),
            build_campaign_row("00012", clicked=5),
        ],
        "campaign_models": [
            ("00001", "Novix 9"),
            *[("00001", "Ring")] * 2,
            ("00004", "Ring"),
            ("00010", "Ring"),
            ("00010", ""),
            ("00013", "Tablo X"),
        ],
        "campaign_performance": [
            build_campaign_row(key, **dict.fromkeys(KPI_COUNT_COLUMNS, 1))
            for key in ("00001", "00014")
        ],
        "interactions": [
            (*event, datetime.combine(load_date, time(23)))
            for *event, load_date in EVENTS
        ],
    }
