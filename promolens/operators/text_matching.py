"""Find the products mentioned in e-mail texts.

Matching runs map-side: each block of rules is embedded in the plan as one literal, which avoids
both a shuffle and a cross join of texts and rules. Rules with a common prefix share one substring
prefilter (the ``gate`` field), so only the few regexes that could match a text are evaluated.
Rules that cannot safely run in Java fall back to a Python UDF, which receives only the texts that
pass their prefilters.
"""

from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr

from promolens.core.frames import with_columns, with_columns_evaluated_once
from promolens.core.scratch import materialize
from promolens.core.skew import repartition_if_small
from promolens.functions.patterns import (
    JAVA_FLAGS,
    anchor_at_word_start,
    find_first_match,
    literal_prefix,
    to_java,
)
from promolens.functions.sql import complex_literal
from promolens.functions.text import normalize_text
from promolens.sources.rule_sheets import RuleSheet

HAS_TEXT_EXPR = "text != '' AS has_text"

_PREFILTER_LENGTH = 3
_RULE_GROUPS_TYPE = """array<struct<gate: string, rules: array<struct<rule_order: bigint,
    model: string, anchor: string, prefix: string, regex: string, word_start: string>>>>"""

# Use the length of the text before the match, since regexp_instr counts an emoji as two characters.
_JAVA_OFFSET_EXPR = rf"""length(
    regexp_extract(text, concat(r'{JAVA_FLAGS}\A(?s:.*?)(?=', r.regex, ')'), 0))"""

_TAGS_EXPR = "sort_array(filter(matches, (m, i) -> array_position(matches.model, m.model) = i + 1))"


def _prefilter_rules_expr(rules: list[Row], word_starts: bool) -> str:
    """Build a SQL array of the ``rules`` whose literal prefix is in the text, in sheet order."""
    rules_by_prefix = defaultdict(list)
    for rule in rules:
        prefix = literal_prefix(to_java(rule.pattern))
        rules_by_prefix[prefix[:_PREFILTER_LENGTH]].append(
            {
                "rule_order": rule.rule_order,
                "model": rule.model,
                "anchor": rule.pattern.partition("[")[0],
                "prefix": prefix,
                "regex": rule.pattern if rule.regex is None else rule.regex,
                "word_start": (
                    anchor_at_word_start(rule.regex or "") if word_starts else None
                ),
            }
        )
    rule_groups = [
        {"gate": commonprefix([rule["prefix"] for rule in group]), "rules": group}
        for group in rules_by_prefix.values()
    ]
    passes_prefilter = "g -> text != '' AND contains(text, g.gate)"
    candidate_groups = (
        f"filter({complex_literal(rule_groups, _RULE_GROUPS_TYPE)}, {passes_prefilter})"
    )
    return f"sort_array(filter(flatten({candidate_groups}.rules), r -> contains(text, r.prefix)))"


def _match_struct_expr(offset_expr: str, starts_word_expr: str) -> str:
    """Build the match struct for rule ``r`` from its offset and word-start expressions."""
    return f"""named_struct(
        'pos', bigint(if(contains(text, r.anchor), instr(text, r.anchor) - 1, {offset_expr})),
        'rule_order', r.rule_order,
        'model', r.model,
        'anchor', r.anchor,
        'anchor_found', contains(text, r.anchor),
        'starts_word', boolean({starts_word_expr}))"""


def _java_matches_expr(rules: list[Row], word_starts: bool) -> str:
    matching_rules = f"""filter({_prefilter_rules_expr(rules, word_starts)},
        r -> r.prefix = r.regex OR regexp_like(text, concat('{JAVA_FLAGS}', r.regex)))"""
    starts_word_expr = f"regexp_like(text, concat('{JAVA_FLAGS}', r.word_start))"
    match_expr = _match_struct_expr(
        _JAVA_OFFSET_EXPR, starts_word_expr if word_starts else "NULL"
    )
    return f"transform({matching_rules}, r -> {match_expr})"


def _add_python_matches(
    texts: DataFrame, rules: list[Row], word_starts: bool
) -> DataFrame:
    def find_batch_offsets(texts: pa.Array, pattern_lists: pa.Array) -> pa.Array:
        def find_offsets(pattern: str, text: str) -> list[int | None]:
            offset = find_first_match(pattern, text)
            check_word_start = word_starts and offset is not None
            return [
                offset,
                (
                    find_first_match(pattern, text, word_start=True)
                    if check_word_start
                    else None
                ),
            ]

        pairs = zip(texts.to_pylist(), pattern_lists.to_pylist())
        results = [
            [find_offsets(pattern, text) for pattern in patterns]
            for text, patterns in pairs
        ]
        return pa.array(results, pa.list_(pa.list_(pa.int32())))

    offsets = arrow_udf(find_batch_offsets, "ARRAY<ARRAY<INT>>")(
        expr("if(size(_gated) > 0, make_valid_utf8(text), NULL)"), "_gated.regex"
    )
    with_offsets = with_columns_evaluated_once(
        texts, _gated=_prefilter_rules_expr(rules, False)
    ).withColumn("_offsets", offsets)
    match_expr = _match_struct_expr(
        "o[0]", "o[1] IS NOT NULL" if word_starts else "NULL"
    )
    matches_expr = f"array_compact(zip_with(_gated, _offsets, (r, o) -> if(o[0] IS NULL, NULL, {match_expr})))"
    return with_columns_evaluated_once(with_offsets, _by_python=matches_expr).drop(
        "_gated", "_offsets"
    )


def _match_rule_block(
    texts: DataFrame, block: list[Row], word_starts: bool
) -> DataFrame:
    """Add ``matches`` for this block of rules, merged with any ``_earlier`` matches."""
    match_arrays = [
        _java_matches_expr(
            [rule for rule in block if rule.regex is not None], word_starts
        )
    ]
    if python_rules := [rule for rule in block if rule.regex is None]:
        texts = _add_python_matches(texts, python_rules, word_starts)
    match_arrays += [
        name for name in ("_by_python", "_earlier") if name in texts.columns
    ]
    comparator = (
        "(a, b) -> int(a.rule_order > b.rule_order) - int(a.rule_order < b.rule_order)"
    )
    matches_expr = (
        f"array_sort(concat({', '.join(match_arrays)}), {comparator})"
        if match_arrays[1:]
        else match_arrays[0]
    )
    return with_columns_evaluated_once(texts, matches=matches_expr).drop(
        *match_arrays[1:]
    )


def match_creatives(
    creatives: DataFrame, text_rules: RuleSheet, word_starts: bool = False
) -> DataFrame:
    """Normalize each creative's ``text``, match it against the rules and add two array columns.

    * ``matches``: the rules that match anywhere in the text, in sheet order. ``pos`` is the first
      literal occurrence of the rule's anchor (its pattern up to the first ``[``), falling back to
      the start of the first match. With ``word_starts``, ``starts_word`` indicates whether the
      rule has a match that is not preceded by a letter or number.
    * ``tags``: the match of each product's first matching rule, sorted by position and then by
      rule order. The first element is the creative's main product.

    Long sheets take one pass per rule block, with results materialized between passes. Only
    streaming queries keep all blocks in a single plan.
    """
    matched = with_columns(repartition_if_small(creatives), text=normalize_text("text"))
    for block_index, block in enumerate(text_rules.blocks()):
        if block_index:
            matched = matched.withColumnRenamed("matches", "_earlier")
            matched = (
                matched if matched.isStreaming else materialize(matched, "matches")
            )
        matched = _match_rule_block(matched, block, word_starts)
    return with_columns_evaluated_once(matched, tags=_TAGS_EXPR)


def explode_rule_matches(matched: DataFrame) -> DataFrame:
    """Explode the result of :func:`match_creatives` to one row per creative and matching rule."""
    return matched.selectExpr("creative_path", "inline(matches)").selectExpr(
        "creative_path", "rule_order", "model", "anchor", "anchor_found", "pos"
    )


def explode_creative_tags(matched: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per creative and product, ranked from 1, keeping any ``extra_columns``."""
    exploded = matched.selectExpr(
        "creative_path", *extra_columns, "posexplode(tags) AS (tag_index, tag)"
    )
    return exploded.selectExpr(
        "creative_path",
        "tag.model",
        "tag.rule_order",
        "tag.pos",
        "tag_index + 1 AS model_rank",
        *extra_columns,
    )


def text_models(creatives: DataFrame, text_rules: RuleSheet) -> DataFrame:
    """Return ``has_text`` and the ranked ``text_models`` (null if none) per ``creative_path``."""
    return match_creatives(creatives, text_rules).selectExpr(
        "creative_path",
        HAS_TEXT_EXPR,
        "if(size(tags) > 0, tags.model, NULL) AS text_models",
    )
