import random
import re
import warnings

from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.functions.patterns import literal_prefix, to_java
from promolens.insights.rules import inside_word_matches
from promolens.operators.text_matching import (
    explode_creative_tags,
    match_creatives,
    explode_rule_matches,
)
from promolens.sources import rule_sheets
from promolens.sources.rule_sheets import get_ignored_rules
from tests.helpers import get_final_plan, collect_sorted_rows, table, text_rules

PATTERN_FRAGMENTS = [
    *"aab é.?*+|^$",
    *(
        r"\d",
        r"\w",
        r"\s",
        r"\b",
        r"\.",
        "[ab]",
        "[^a]",
        "[[a]",
        "[a&&b]",
        "[]a]",
        "(a|b)",
    ),
    *("{2}", "{,1}", "{x", "(?=b)", "(?<!a)", r"(a)\1", "(?#note)", "😀"),
]


def compiled(pattern):
    with warnings.catch_warnings(action="ignore"):
        try:
            return re.compile(pattern)
        except re.error:
            return None


def creatives(spark, texts):
    return table(spark, "creatives", [(text, text) for text in texts])


def test_products_are_ordered_by_anchor_position_of_first_matching_rule(spark):
    rules = text_rules(
        spark,
        ("nova[ -]?9", "Nova 9"),
        ("tab[ -]?x", "Tab X"),
        ("slate", "Tab X"),
        ("[bp]uds", "Buds"),
        ("nova[ -]?9 pro", "Nova 9 Pro"),
        (r"watch\D", "Watch"),
        ("RING", "Ring"),
        ("(?x) h u b  # spaced out", "Hub"),
    )
    expected = {
        "Tab X and Nova 9": ["Tab X@0", "Nova 9@10"],
        "nova deals: tab x, nova 9": ["Nova 9@0", "Tab X@12"],
        "slate, nova 9, tab x": ["Nova 9@7", "Tab X@15"],
        "get tab x with buds": ["Buds@0", "Tab X@4"],
        "nova 9 pro": ["Nova 9@0", "Nova 9 Pro@0"],
        "spring sale": ["Ring@2"],
        "😀\r\nwatch๕ hub": ["Watch@2", "Hub@9"],
        "." * 200_000 + "watch5": ["Watch@200000"],
    }
    tags_df = explode_creative_tags(
        match_creatives(creatives(spark, [*expected, "hello", ""]), rules)
    )
    actual = {}
    for text, _, model, pos in collect_sorted_rows(
        tags_df, "creative_path", "model_rank", "model", "pos"
    ):
        actual.setdefault(text, []).append(f"{model}@{pos}")
    assert actual == expected


def test_random_rule_matches_agree_with_python_re(spark):
    rng = random.Random(11)
    random_patterns = {
        "".join(rng.choices(PATTERN_FRAGMENTS, k=rng.randint(0, 4))) for _ in range(400)
    }
    patterns = sorted(
        filter(
            compiled,
            {
                *random_patterns,
                "a +b",
                "ab+",
                "(a|b)+1",
                r"b(\w|\s)*a",
                "(a)?(?(1)b|1)",
            },
        )
    )
    texts = {
        "".join(rng.choices("aaabb é1.[]&{x\n😀", k=rng.randint(1, 9)))
        for _ in range(150)
    }
    rules = text_rules(
        spark, *((pattern, str(n)) for n, pattern in enumerate(patterns))
    )
    assert get_ignored_rules(rules).isEmpty()

    expected = []
    for text in texts:
        for rule_order, pattern in enumerate(patterns, 1):
            if match := compiled(pattern).search(text):
                anchor_pos = text.find(pattern.partition("[")[0])
                expected.append(
                    (text, rule_order, anchor_pos if anchor_pos >= 0 else match.start())
                )
    matches_df = explode_rule_matches(match_creatives(creatives(spark, texts), rules))
    actual = collect_sorted_rows(matches_df, "creative_path", "rule_order", "pos")
    mismatches = set(actual) ^ set(expected)
    assert not {
        (patterns[rule_order - 1], text, pos) for text, rule_order, pos in mismatches
    }
    assert len(actual) == len(expected) > 1000

    def matches_at_word_start(text, rule_order):
        word_starts = [
            pos for pos in range(len(text) + 1) if not text[:pos][-1:].isalnum()
        ]
        return any(
            compiled(patterns[rule_order - 1]).match(text, pos) for pos in word_starts
        )

    inside_word_rows = collect_sorted_rows(
        inside_word_matches(creatives(spark, texts), rules),
        "creative_path",
        "rule_order",
    )
    assert inside_word_rows == sorted(
        row[:2] for row in expected if not matches_at_word_start(*row[:2])
    )
    assert len(inside_word_rows) > 100


def test_rules_with_repeated_groups_match_very_long_texts(spark):
    long_text = "nova " + "filler word " * 17_000 + "pro"
    creatives_df = table(
        spark,
        "creatives",
        [("long", long_text), ("near", "supernova pro"), ("no", "nova")],
    )
    rules = text_rules(
        spark,
        (r"nova(\w|\s)*pro", "A"),
        ("nova", "B"),
        (r"nova(.|\n)*pro", "C"),
        ("(a|b)*)", "D"),
    )
    assert collect_sorted_rows(get_ignored_rules(rules), "rule_order", "fault") == [
        (4, "invalid_pattern")
    ]
    matched_df = match_creatives(creatives_df, rules)
    assert collect_sorted_rows(
        matched_df, "creative_path", "matches.model", "matches.pos"
    ) == [
        ("long", ["A", "B", "C"], [0, 0, 0]),
        ("near", ["A", "B", "C"], [5, 5, 5]),
        ("no", ["B"], [0]),
    ]


def test_large_rule_sheet_is_matched_in_blocks(spark):
    sheet_df = spark.range(1, 100_002).selectExpr(
        "id AS rule_order", "concat(id, '[;]') AS pattern", "string(id % 2) AS model"
    )
    assert sheet_df.count() > 5 * rule_sheets.RULES_PER_BLOCK
    matched_df = match_creatives(
        creatives(spark, ["100001; 40000;"]), rule_sheets.load_text_rules(sheet_df)
    )
    assert collect_sorted_rows(matched_df, "matches.rule_order", "tags.pos") == [
        ([1, 40_000, 100_001], [0, 8])
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(PATTERN_FRAGMENTS), max_size=5),
    st.text("ab é1.", max_size=8),
)
def test_every_match_starts_with_literal_prefix(fragments, text):
    regex = compiled("".join(fragments))
    if regex and (match := regex.search(text)):
        assert match[0].startswith(literal_prefix(to_java(regex.pattern)))


def test_product_is_not_flagged_if_any_match_is_at_word_start(spark):
    creatives_df = creatives(
        spark, ["spring sale", "spring rings", "ring", "2ring", "𝐀ring", "😀ring"]
    )
    flagged_df = inside_word_matches(creatives_df, text_rules(spark, ("ring", "Ring")))
    assert collect_sorted_rows(flagged_df, "creative_path") == [
        ("2ring",),
        ("spring sale",),
        ("𝐀ring",),
    ]


def test_empty_rule_sheet_produces_no_tags(spark):
    assert (
        collect_sorted_rows(
            explode_creative_tags(
                match_creatives(creatives(spark, ["x"]), text_rules(spark))
            )
        )
        == []
    )


def test_filter_on_tags_does_not_reevaluate_regex(spark):
    matched_df = match_creatives(
        creatives(spark, ["a"]), text_rules(spark, ("a+", "Anvil"))
    )
    plan = get_final_plan(matched_df.where("size(tags) > 0").select("tags"))
    assert plan.count("RLIKE") == 1
    assert "Join" not in plan
    assert not re.search(
        "Project .*Anvil", plan
    ), "the rules would be copied into every row"
