"""Rule sheet diagnostics: find invalid, unused, redundant and overly broad rules."""

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join
from promolens.operators.text_matching import explode_creative_tags, match_creatives
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.rule_sheets import RuleSheet

MIN_PRODUCT_LINE_LENGTH = 5

_WORD_PATTERN = r"r'\p{L}+'"


def check_rule_sheets(
    name_rules: RuleSheet, text_rules: RuleSheet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each rule of both sheets with its most severe ``finding`` and a ``usable`` flag."""
    usable_order_window = (
        "(if(fault IS NULL, rule_order, NULL)) OVER (PARTITION BY pattern)"
    )
    name_checks = f"""
        WHEN rule_order < max{usable_order_window} THEN 'overridden'
        WHEN length(pattern) != {settings.name_code_length} THEN 'wrong_length'"""
    text_checks = rf"""
        WHEN rule_order > min{usable_order_window} THEN 'repeated'
        WHEN as_typed RLIKE r'\\[A-Z]' THEN 'capital_escape'
        WHEN startswith(pattern, '[') THEN 'empty_anchor'"""

    def validate_sheet(
        sheet_name: str, sheet: RuleSheet, extra_checks: str
    ) -> DataFrame:
        finding_expr = f"""CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN pattern = '' THEN 'blank_pattern' {extra_checks}
            WHEN model = '' THEN 'blank_model'
            ELSE 'ok' END"""
        return sheet.rules.selectExpr(
            f"'{sheet_name}' AS sheet",
            "rule_order",
            "pattern",
            "model",
            f"{finding_expr} AS finding",
            "fault IS NULL AS usable",
        )

    name_findings = validate_sheet("name", name_rules, name_checks)
    return name_findings.union(validate_sheet("text", text_rules, text_checks))


def name_code_usage(tagged: DataFrame) -> DataFrame:
    """Summarize each campaign name code: its rule, if any, and its e-mails' top main product."""
    group_cols = ["name_code", "rule_order", "name_model"]
    vote_counts = aggregate(
        tagged,
        [*group_cols, "if(ppc, NULL, nullif(main_model, '')) AS vote"],
        campaigns="count(*)",
        targeted_sent="sum(targeted_sent)",
    )
    votes_expr = "if(vote IS NULL, 0, campaigns)"
    return aggregate(
        vote_counts,
        group_cols,
        campaigns="sum(campaigns)",
        targeted_sent="sum(targeted_sent)",
        votes=f"sum({votes_expr})",
        text_model=f"min_by(vote, struct(-{votes_expr}, vote))",
        text_model_votes=f"max({votes_expr})",
    )


def _count_per_rule(
    df: DataFrame, text_rules: RuleSheet, **conditions: str
) -> DataFrame:
    """For each usable rule, count its rows in ``df`` that satisfy each condition."""
    counts = aggregate(
        df,
        ["rule_order"],
        **{name: f"count_if({expr})" for name, expr in conditions.items()},
    )
    return text_rules.usable.join(counts, "rule_order", "left").selectExpr(
        "rule_order",
        "model",
        *(f"coalesce({name}, 0) AS {name}" for name in conditions),
    )


def text_rule_usage(creatives: DataFrame, text_rules: RuleSheet) -> DataFrame:
    """Count how often each rule matches, sets a tag or the main tag, and is a tag's only match."""
    matches = match_creatives(creatives, text_rules).selectExpr(
        "tags.rule_order AS deciders", "matches.model AS matched_models", "matches"
    )
    return _count_per_rule(
        matches.selectExpr("deciders", "matched_models", "inline(matches)"),
        text_rules,
        matched="true",
        anchor_missing="NOT anchor_found",
        deciding="array_contains(deciders, rule_order)",
        main="deciders[0] = rule_order",
        sole="size(array_remove(matched_models, model)) = size(matched_models) - 1",
    )


def rule_removal_impact(creatives: DataFrame, text_rules: RuleSheet) -> DataFrame:
    """Measure how deleting each rule on its own would change the texts' product lists.

    Texts are matched only once. Only a rule that determines a tag can change a list, and its
    product then falls back to the next matching rule.
    """
    outcomes_expr = """transform(tags, tag -> named_struct(
        'rule_order', tag.rule_order,
        'remaining', sort_array(concat(
            array_remove(tags, tag),
            slice(filter(matches, m -> m.model = tag.model), 2, 1))).model))"""
    matched = match_creatives(creatives, text_rules)
    return _count_per_rule(
        matched.selectExpr("tags.model AS listed", f"inline({outcomes_expr})"),
        text_rules,
        lists_changed="remaining != listed",
        model_lost="size(remaining) < size(listed)",
        main_changed="NOT get(remaining, 0) <=> listed[0]",
        left_untagged="size(remaining) = 0",
    )


def inside_word_matches(creatives: DataFrame, text_rules: RuleSheet) -> DataFrame:
    """Return tags whose product only matches mid-word, such as ``ring`` in ``spring``."""
    matched = with_columns(
        match_creatives(creatives, text_rules, word_starts=True),
        cleared="filter(matches, m -> m.starts_word).model",
    )
    tags = explode_creative_tags(matched, "cleared")
    return tags.where("NOT array_contains(cleared, model)").drop("cleared")


def misspelt_product_words(creatives: DataFrame, text_rules: RuleSheet) -> DataFrame:
    """Find words at edit distance 1 from a product line, and count their texts that lack its tag.

    A product line is the first word of a product name. A single edit preserves either its first two
    or its last two letters, so these serve as blocking keys for an equi-join, avoiding a cross join.
    """

    def first_word_expr(column: str) -> str:
        return f"regexp_extract(lower({column}), {_WORD_PATTERN}, 0)"

    def blocking_keys_expr(column: str) -> str:
        return f"explode(array('<' || left({column}, 2), '>' || right({column}, 2))) AS letters"

    product_lines = materialize(
        text_rules.usable.selectExpr(f"{first_word_expr('model')} AS product_line")
        .where(f"length(product_line) >= {MIN_PRODUCT_LINE_LENGTH}")
        .distinct(),
        "product-lines",
    )
    long_words = (
        rf"regexp_extract_all(text, r'\p{{L}}{{{MIN_PRODUCT_LINE_LENGTH - 1},}}', 0)"
    )
    words = (
        match_creatives(creatives, text_rules)
        .selectExpr(
            "*", f"transform(tags, t -> {first_word_expr('t.model')}) AS tagged_lines"
        )
        .selectExpr("creative_path", "tagged_lines", f"explode({long_words}) AS word")
        .selectExpr("*", blocking_keys_expr("word"))
    )
    fuzzy_matches = (
        lookup_join(
            words,
            product_lines.selectExpr("*", blocking_keys_expr("product_line")),
            "letters",
        )
        .where("startswith(letters, '<') OR left(word, 2) != left(product_line, 2)")
        .where("levenshtein(word, product_line) = 1")
    )
    per_text = aggregate(
        fuzzy_matches,
        ["word", "product_line", "creative_path"],
        occurrences="count(*)",
        is_tagged="bool_or(array_contains(tagged_lines, product_line))",
    )
    totals = aggregate(
        per_text,
        ["word", "product_line"],
        occurrences="sum(occurrences)",
        texts="count(*)",
        untagged_texts="count_if(NOT is_tagged)",
    )
    return totals.join(product_lines.toDF("word"), "word", "left_anti")
