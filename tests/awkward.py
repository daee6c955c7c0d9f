"""A complete synthetic dataset in which nearly every value is an edge case.

Values are sampled from small pools, so ties, duplicates, nulls and blanks occur in every
combination. The interaction log is skewed: one campaign and one customer each account for about a
third of its rows.
"""

import random
from datetime import date, datetime, timedelta

from promolens.functions.events import COUNTED_TYPES
from promolens.schemas import COUNTER_COLUMNS, KPI_COUNT_COLUMNS, REPORT_COLUMNS
from tests.helpers import build_export_text

CAMPAIGN_IDS = [*map(str, range(1, 60)), "M7", "0"]
CAMPAIGN_KEYS = [f"0000{campaign_id}" for campaign_id in CAMPAIGN_IDS]
MODELS = [
    "Novix 9",
    "Novix 9 Pro",
    "Tablo X",
    "Ring",
    "Éclair",
    "novix 9",
    " Ring",
    "",
    "𝐙",
]
MODEL_LISTS = [
    None,
    "",
    "Ring",
    "Ring,Ring",
    "Novix 9 Pro,Tablo X",
    "Tablo X,, Ring,",
    ",",
    "Odd",
]
CHANNELS = ["EMAIL"] * 6 + ["PUSH", "PUSH", "Email", None]
CAMPAIGN_NAMES = [
    "C_NOVA9_a",
    "C_nova9_ppx",
    "C_TA",
    "C",
    "C_BRAND",
    "C_tabx__yearly",
    "😀_RING_",
    "C_NONE_",
]
TEST_CAMPAIGN_NAMES = ["C_TEST", "C_latest", "C_laundry test", None]
EMAIL_TITLES = [
    None,
    "",
    " Hi |A| and |B|! ",
    "a|b\nc|d|e",
    "[QC]\u00a0Sale",
    "Q[QC] C] x",
    '55", "new"',
]
TEXT_FRAGMENTS = [
    *(
        "NOVIX 9",
        "novix-9 pro",
        "Novix",
        "tablo x",
        "slate",
        "spring",
        "rings",
        "😀",
        "\r\n",
        "\r",
    ),
    *(
        "İ",
        "ÉCLAIR",
        "éclar",
        "nnovix",
        "tablx",
        "watch๕",
        "buds",
        "gift",
        "𝐀ring",
        "care max",
    ),
]
NAME_RULES = [
    ("nova9", "Old"),
    ("tabx_", "Tablo X"),
    ("NOVA9", "Novix 9"),
    ("brand", ""),
    ("ring_", "Ring"),
    ("RING_", "A,B"),
    ("an", "Short"),
    ("", "Blank"),
]
TEXT_RULES = [
    ("novix[ -]?9 pro", "Novix 9 Pro"),
    ("NOVIX 9", "Novix 9"),
    ("tablo[ -]?x", "Tablo X"),
    ("slate", "Tablo X"),
    ("[bp]uds", "Buds"),
    (r"watch\D", "Watch"),
    ("RING", "Ring"),
    ("ring", "Band"),
    ("Éclair", "Éclair"),
    ("gift", ""),
    ("care (plus|max)", "Care"),
    ("(open", "Broken"),
    ("slate", "A,B"),
    ("x.{1,3}ring", "Tablo X"),
    ("never", "Never"),
]
PROPOSED_NAME_RULES = [
    *NAME_RULES[:2],
    ("BRAND", "Ring"),
    ("ring_", "Ring "),
    ("none_", "A,B"),
]
PROPOSED_TEXT_RULES = [
    *TEXT_RULES[:2:-1],
    (r"novix(.|\n)*pro", "Novix 9 Pro"),
    ("tablo +x", "Tablo X"),
    ("gift(s", "Broken"),
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date():
        boundary_dates = [
            date(2024, 8, 30),
            date(2024, 8, 31),
            date(2024, 12, 10),
            date(2024, 12, 11),
        ]
        return choice([None, *boundary_dates, date(2024, 10, 20)])

    def make_report_line():
        return {
            "campaign_id": choice(["{}"] * 9 + ["{}.0", "00{}", ".0", ""]).format(
                choice(CAMPAIGN_IDS)
            )
            or None,
            "campaign": choice(CAMPAIGN_NAMES * 3 + TEST_CAMPAIGN_NAMES),
            "product": choice([None, "BX_2", "x"]),
            "program_id": choice([None, "007", "7.0", "A.0.0"]),
            "campaign_end": choice([None, "20241231.0", "soon"]),
            "executed_date": choice(
                ["20241211", "20241220.0", "20241210", "20240229", None] * 4
                + ["20230229", "00000101", "2024121", "20241211\n"]
            ),
            "market_area": choice(
                ["SINGAPORE"] * 4 + ["NEW ZEALAND", "Singapore", None]
            ),
            "channel": choice(CHANNELS),
            "marketing_event": choice(
                [None, "Launch", "Launch", "OnBoarding", "On Boarding"]
            ),
            "marketing_type": choice(
                [None, "Promo", "Promo", "On Boarding", "OnBoarding"]
            ),
            "email_title": choice(EMAIL_TITLES),
            **{
                name: choice(
                    [None, "5", " 1,200 ", "-1", "+30"] * 20 + ["", "12.5", "9" * 19]
                )
                for name in COUNTER_COLUMNS
            },
        }

    def make_campaign(key, counter_values):
        return {
            "campaign_key": key,
            "campaign_id": key[4:],
            "campaign": choice(CAMPAIGN_NAMES),
            "program_id": choice([None, "", *map(str, range(25))]),
            "target_group_id": choice([None, "", *map(str, range(60))]),
            "market_area": choice(["SG", "SG", "SG", "NZ", None]),
            "channel": choice(CHANNELS),
            "marketing_event": choice([None, "Launch", "On Boarding"]),
            "email_title": choice(EMAIL_TITLES[:3]),
            "date": random_date(),
            "model": choice([None] * 6 + MODELS),
            "source": choice(
                ["bo_report", "interactions", "temporary", "Temporary", None]
            ),
            **{
                name: choice(counter_values)
                for name in (*COUNTER_COLUMNS, "delivered", "clicked_non_unique")
            },
        }

    def make_event():
        event_date = date(2024, 11, 20) + timedelta(
            choice([0, 0, 0, 0, 1, 7, 8, *range(-40, 40, 3)])
        )
        base_load_time = datetime.combine(event_date, datetime.min.time())
        return (
            choice([None, "", *["hot"] * 30, *(f"u{n}" for n in range(60))]),
            choice([None, "7", "stray", *[CAMPAIGN_KEYS[0]] * 30, *CAMPAIGN_KEYS]),
            choice([*COUNTED_TYPES, *["EMAIL_OUTBOUND"] * 4, "email_opened", None]),
            choice([event_date] * 12 + [None]),
            base_load_time + timedelta(hours=choice([-24, 0, 0, 47, 48, 143, 144])),
        )

    def make_report_file(file_no):
        columns = rng.sample([*REPORT_COLUMNS, "cost_centre"], 26)[
            : choice([26] * 6 + [24])
        ]
        records = [
            choice([make_report_line()] * 15 + ["", "  ", "NA,N/A"])
            for _ in range(choice([0, 25, 25, 25]))
        ]
        content = (
            build_export_text(records, columns, choice(["\n", "\r\n"]))
            if file_no
            else ""
        )
        return (
            f"{choice('aBé')}{file_no}.csv",
            date(2024, 12, choice([1, 15, 31])),
            content,
        )

    staged_rows = [
        {
            **make_campaign(key, [0, 5]),
            "source": "bo_report",
            "all_models": choice(MODEL_LISTS),
        }
        for key in rng.choices(CAMPAIGN_KEYS, k=45)
    ]
    creative_paths = [
        f"{folder}/{key}.txt"
        for folder in ("sg", "nz", "old/sg")
        for key in CAMPAIGN_KEYS
    ]
    hot_key_overrides = {
        "date": date(2024, 12, 11),
        "source": "bo_report",
        "channel": "EMAIL",
    }
    return {
        "campaign_report": [
            {**make_report_line(), "src_order": n}
            for n in rng.sample(range(-5, 900), 260)
        ],
        "report_files": [make_report_file(file_no) for file_no in range(14)],
        "name_rules": [(10 * n, *rule) for n, rule in enumerate(NAME_RULES)][::-1],
        "text_rules": [(10 * n, *rule) for n, rule in enumerate(TEXT_RULES)][::-1],
        "proposed_name_rules": [
            (n, *rule) for n, rule in enumerate(PROPOSED_NAME_RULES)
        ],
        "proposed_text_rules": [
            (n, *rule) for n, rule in enumerate(PROPOSED_TEXT_RULES)
        ],
        "creatives": [
            (path, " ".join(rng.choices(TEXT_FRAGMENTS, k=choice([0, 1, 2, 3, 5, 8]))))
            for path in rng.sample(creative_paths, 155)
        ],
        "review_sheet": [
            (
                choice([None, "", "7", *CAMPAIGN_KEYS]),
                choice([None, *MODELS]),
                choice(MODEL_LISTS),
            )
            for _ in range(50)
        ]
        * 2,
        "staged_campaigns": staged_rows + staged_rows[:15],
        "campaign_detail": [
            {**make_campaign(CAMPAIGN_KEYS[0], [5]), **hot_key_overrides},
            *(
                make_campaign(key, [None, 0, 5, -3])
                for key in rng.sample(CAMPAIGN_KEYS[1:], 48)
            ),
        ],
        "campaign_hub": [
            make_campaign(key, [None, 0, 10]) for key in rng.sample(CAMPAIGN_KEYS, 45)
        ],
        "campaign_models": [
            (choice(CAMPAIGN_KEYS[:45]), choice(MODELS)) for _ in range(90)
        ],
        "campaign_performance": [
            {
                "campaign_key": key,
                **{name: choice([0, 4]) for name in KPI_COUNT_COLUMNS},
            }
            for key in rng.sample([*CAMPAIGN_KEYS, "gone"], 20)
        ],
        "interactions": [make_event() for _ in range(3000)],
    }
