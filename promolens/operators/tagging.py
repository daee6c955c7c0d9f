"""Tag campaigns with products by name code and by e-mail text, and reconcile the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from promolens.core.frames import aggregate, with_columns
from promolens.core.ranking import latest_per_key
from promolens.core.skew import lookup_join, bloom_prefilter
from promolens.functions.campaigns import CREATIVE_PATH, name_code
from promolens.functions.sql import literal_list
from promolens.operators.text_matching import text_models
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.rule_sheets import RuleSheet

MAX_LISTED_FILES = 20_000

# Campaigns without a market have a null path. Fall back to the campaign key to avoid join skew.
_PATH_OR_KEY_EXPR = f"coalesce(creative_path, {KEY})"
_FILE_NAME_EXPR = "substring_index(creative_path, '/', -1)"


def tag_by_name(
    campaigns: DataFrame, name_rules: RuleSheet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``name_code``, plus ``rule_order`` and ``name_model`` from that code's last rule."""
    latest_rules = latest_per_key(
        name_rules.usable, ["pattern"], ["rule_order"]
    ).selectExpr("pattern AS name_code", "rule_order", "model AS name_model")
    with_code = with_columns(
        campaigns.drop("rule_order", "name_model"), name_code=name_code(settings)
    )
    return lookup_join(with_code, latest_rules, "name_code", "left")


def _get_eligible_file_names(campaigns: DataFrame, eligibility_expr: str) -> DataFrame:
    paths = campaigns.where(eligibility_expr).selectExpr(
        f"concat({KEY}, '.txt') AS creative_path"
    )
    return paths.selectExpr(f"{_FILE_NAME_EXPR} AS file_name")


def filter_candidate_creatives(
    campaigns: DataFrame, creatives: DataFrame, eligibility_expr: str
) -> DataFrame:
    """Bloom-filter creatives at scan time by the file names of eligible campaigns.

    The result may include false positives.
    """
    eligible_names = _get_eligible_file_names(campaigns, eligibility_expr)
    with_file_name = with_columns(creatives, file_name=_FILE_NAME_EXPR)
    return bloom_prefilter(with_file_name, eligible_names, "file_name").drop(
        "file_name"
    )


def prune_creative_files(
    campaigns: DataFrame, text_files: DataFrame, eligibility_expr: str
) -> DataFrame:
    """Prune a scan of individual text files so that it opens only those of eligible campaigns.

    Spark prunes files only for filters on literals. With more than ``MAX_LISTED_FILES`` eligible
    campaigns, all files are read and filtering is left to :func:`filter_candidate_creatives`.
    """
    name_rows = _get_eligible_file_names(campaigns, eligibility_expr).take(
        MAX_LISTED_FILES + 1
    )
    if len(name_rows) > MAX_LISTED_FILES:
        return text_files
    in_list = literal_list(row.file_name for row in name_rows)
    return text_files.where(
        f"{_FILE_NAME_EXPR} IN ({in_list})" if name_rows else "false"
    )


def match_texts(
    campaigns: DataFrame,
    creatives: DataFrame,
    text_rules: RuleSheet,
    eligibility_expr: str,
) -> DataFrame:
    """Run :func:`text_models` on the candidate creatives, scanning the e-mail texts once.

    ``eligibility_expr`` is the SQL predicate that selects the campaigns to tag by text.
    """
    return text_models(
        filter_candidate_creatives(campaigns, creatives, eligibility_expr), text_rules
    )


def tag_by_text(
    campaigns: DataFrame, matched_texts: DataFrame, eligibility_expr: str
) -> DataFrame:
    """Add ``creative_path`` and, for eligible campaigns with a matching rule, ``text_models``."""
    with_path = with_columns(campaigns, creative_path=CREATIVE_PATH)
    models_by_path = matched_texts.selectExpr(
        "creative_path AS _path", "text_models AS _models"
    )
    joined = with_path.join(
        models_by_path, expr(f"{_PATH_OR_KEY_EXPR} = _path"), "left"
    )
    models_expr = (
        f"CASE WHEN {eligibility_expr} AND creative_path IS NOT NULL THEN _models END"
    )
    return with_columns(joined, text_models=models_expr).drop("_path", "_models")


def reconcile_tags(
    campaigns: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive ``main_model``, ``model`` and ``all_models`` from ``name_model`` and ``text_models``.

    The name takes precedence over the text, except in post-purchase campaigns. There the name
    identifies a product the customer already owns, so that product is excluded and the text
    determines what is being offered.
    """
    owns_product = "ppc AND name_model IS NOT NULL"
    offered_expr = (
        f"if({owns_product}, array_remove(text_models, name_model), text_models)"
    )
    with_model = with_columns(
        campaigns,
        _offered=offered_expr,
        main_model="get(text_models, 0)",
        model=f"if(ppc OR name_model IS NULL, get({offered_expr}, 0), name_model)",
    )
    if settings.exact_membership:
        is_offered = "array_contains(_offered, model)"
    else:
        is_offered = "contains(array_join(_offered, ','), model)"
    all_models_expr = f"""CASE
        WHEN {is_offered} THEN array_join(_offered, ',')
        WHEN model IS NOT NULL THEN concat_ws(',', model, _offered) END"""
    return with_columns(with_model, all_models=all_models_expr).drop("_offered")


def combine_tags(
    campaigns: DataFrame,
    matched_texts: DataFrame,
    name_rules: RuleSheet,
    eligibility_expr: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tag campaigns by name and from the result of :func:`match_texts`, and reconcile the two."""
    text_tagged = tag_by_text(campaigns, matched_texts, eligibility_expr)
    return reconcile_tags(tag_by_name(text_tagged, name_rules, settings), settings)


def tag_campaigns(
    campaigns: DataFrame,
    creatives: DataFrame,
    name_rules: RuleSheet,
    text_rules: RuleSheet,
    eligibility_expr: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tag cleaned campaigns by name and text and reconcile the results, keeping untagged rows."""
    matched_texts = match_texts(campaigns, creatives, text_rules, eligibility_expr)
    return combine_tags(
        campaigns, matched_texts, name_rules, eligibility_expr, settings
    )


def missing_creatives(
    campaigns: DataFrame, texts: DataFrame, eligibility_expr: str
) -> DataFrame:
    """Return eligible campaigns with no text, the ``reason`` and the path of any misplaced file.

    ``texts`` must contain ``creative_path`` and ``has_text`` for each candidate creative.
    """
    files = texts.selectExpr("creative_path AS _path", "has_text")
    paths_by_file_name = aggregate(
        texts.where("has_text"),
        [f"{_FILE_NAME_EXPR} AS _file_name"],
        found_at="min(creative_path)",
    )
    reason_expr = """CASE
        WHEN creative_path IS NULL THEN 'no_market'
        WHEN _path IS NULL THEN 'absent'
        WHEN has_text IS NOT TRUE THEN 'empty' END"""
    return (
        campaigns.where(eligibility_expr)
        .selectExpr(KEY, f"{CREATIVE_PATH} AS creative_path")
        .join(files, expr(f"{_PATH_OR_KEY_EXPR} = _path"), "left")
        .selectExpr(KEY, "creative_path", f"{reason_expr} AS reason")
        .where("reason IS NOT NULL")
        .join(paths_by_file_name, expr(f"concat({KEY}, '.txt') = _file_name"), "left")
        .drop("_file_name")
    )
