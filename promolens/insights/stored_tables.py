"""Warehouse table reports: overviews, column profiles, consistency checks and diffs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from promolens.core.frames import (
    aggregate,
    create_literal_df,
    with_columns,
    union_by_name,
)
from promolens.functions.campaigns import IS_PLACEHOLDER, LOG_SOURCE
from promolens.functions.sql import literal, literal_list, quote_identifier
from promolens.operators.merging import (
    DETAIL_UPDATE_COLUMNS,
    HUB_UPDATE_COLUMNS,
    drop_placeholders,
)
from promolens.schemas import KEY


def campaign_overview(
    detail: DataFrame,
    hub: DataFrame,
    bridge: DataFrame,
    performance: DataFrame | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Return one row per campaign found in any table, with the main columns from each table."""

    def select_with_prefix(table: DataFrame, prefix: str, *columns: str) -> DataFrame:
        return table.selectExpr(
            KEY, *(f"{name} AS {prefix}_{name}" for name in columns)
        )

    model_counts = aggregate(bridge, [KEY, "model"], copies="int(count(*))")
    sorted_models = "sort_array(collect_list(struct(model, array_repeat(model, copies) AS repeated)))"
    dfs = [
        select_with_prefix(
            detail, "detail", "date", "email_title", "model", "clicked", "source"
        ),
        select_with_prefix(hub, "hub", "date", "model", "delivered", "clicked"),
        aggregate(
            model_counts,
            [KEY],
            bridge_models=f"array_join(flatten({sorted_models}.repeated), ',')",
        ),
    ]
    if performance is not None:
        dfs.append(
            select_with_prefix(performance, "performance", "targeted_sent", "clicked")
        )
    agg_exprs = {
        name: f"max({name})" for df in dfs for name in df.columns if name != KEY
    }
    if snapshot is not None:
        dfs.append(snapshot.selectExpr(KEY, "true AS in_snapshot"))
        agg_exprs["in_snapshot"] = "count(in_snapshot) > 0"
    return aggregate(union_by_name(dfs), [KEY], **agg_exprs)


def preview_publishing(
    staged_load: DataFrame, detail: DataFrame, hub: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Dry-run publishing a staged load: return each campaign's detail, hub and bridge action."""
    detail_struct = f"struct({', '.join(DETAIL_UPDATE_COLUMNS)})"
    hub_struct = f"struct({', '.join(HUB_UPDATE_COLUMNS)})"

    def staged_values_expr(columns: tuple[str, ...]) -> str:
        fields = (
            f"campaign.{c.replace('delivered', 'delivery_success')} AS {c}"
            for c in columns
        )
        return f"max(struct({', '.join(fields)}))"

    campaigns = aggregate(
        staged_load,
        [KEY],
        staged_rows="sum(copies)",
        versions="max(versions)",
        new_detail=staged_values_expr(DETAIL_UPDATE_COLUMNS),
        new_hub=staged_values_expr(HUB_UPDATE_COLUMNS),
        has_models="bool_or(size(products) > 0)",
    )
    target_dfs = [
        detail.selectExpr(
            KEY, f"{detail_struct} AS old_detail", f"{IS_PLACEHOLDER} AS stand_in"
        ),
        hub.selectExpr(KEY, f"{hub_struct} AS old_hub"),
        bridge.selectExpr(KEY, "true AS in_bridge").distinct(),
    ]

    def action_expr(alias: str, conditions: Mapping[str, str]) -> str:
        cases = " ".join(
            f"WHEN {expr} THEN '{action}'" for action, expr in conditions.items()
        )
        return f"CASE WHEN versions > 1 THEN 'quarantine' {cases} ELSE 'none' END AS {alias}"

    return reduce(
        lambda left, right: left.join(right, KEY, "left"), target_dfs, campaigns
    ).selectExpr(
        KEY,
        "staged_rows",
        "versions",
        action_expr(
            "detail_action",
            {
                "insert": "old_detail IS NULL",
                "replace": "stand_in",
                "update": "NOT old_detail <=> new_detail",
            },
        ),
        action_expr(
            "hub_action",
            {"insert": "old_hub IS NULL", "update": "NOT old_hub <=> new_hub"},
        ),
        action_expr("bridge_action", {"insert": "in_bridge IS NULL AND has_models"}),
    )


def inconsistencies(
    detail: DataFrame, hub: DataFrame, bridge: DataFrame, performance: DataFrame
) -> DataFrame:
    """Cross-check the four tables and return one row per campaign and ``finding``."""
    combined = union_by_name(
        [
            drop_placeholders(detail).selectExpr(
                KEY,
                "model",
                "'detail' AS origin",
                "date AS detail_date",
                f"source = {literal(LOG_SOURCE)} AS from_log",
            ),
            hub.selectExpr(KEY, "model", "'hub' AS origin", "date AS hub_date"),
            bridge.selectExpr(KEY, "model", "'bridge' AS origin"),
            performance.selectExpr(KEY, "'performance' AS origin"),
        ]
    )
    tables = ("detail", "hub", "bridge", "performance")
    passthrough_aggs = {
        name: f"max({name})" for name in ("detail_date", "hub_date", "from_log")
    }
    per_model = aggregate(
        combined,
        [KEY, "model"],
        **{t: f"count_if(origin = '{t}')" for t in tables},
        **passthrough_aggs,
    )
    per_campaign = aggregate(
        per_model,
        [KEY],
        **{f"in_{table}": f"bool_or({table} > 0)" for table in tables},
        **passthrough_aggs,
        same_model="bool_or(detail > 0 AND hub > 0)",
        unbridged="bool_or(detail > 0 AND model != '' AND bridge = 0)",
        repeats="bool_or(bridge > 1)",
    )
    checks = {
        "missing_in_hub": "in_detail AND NOT in_hub",
        "missing_in_detail": "in_hub AND NOT in_detail",
        "model_differs": "in_detail AND in_hub AND NOT same_model",
        "date_differs": "in_detail AND in_hub AND NOT detail_date <=> hub_date",
        "model_not_in_bridge": "unbridged",
        "bridge_orphan": "in_bridge AND NOT in_detail",
        "bridge_repeats": "repeats",
        "performance_orphan": "in_performance AND NOT in_detail",
        "performance_missing": "from_log AND NOT in_performance",
    }
    finding_exprs = ", ".join(
        f"if({expr}, '{name}', NULL)" for name, expr in checks.items()
    )
    return per_campaign.selectExpr(
        KEY, f"explode(array_compact(array({finding_exprs}))) AS finding"
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots: return one row per added or removed campaign and per changed value."""
    columns = [name for name in new.columns if name != KEY and name in old.columns]
    values_expr = (
        f"array({', '.join(f'string({quote_identifier(name)})' for name in columns)})"
    )
    names_expr = f"array({', '.join(map(literal, columns))})"
    return (
        old.selectExpr(KEY, f"{values_expr} AS old")
        .join(new.selectExpr(KEY, f"{values_expr} AS new"), KEY, "full")
        .where("NOT old <=> new")
        .selectExpr(
            "*",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
            "ELSE 'changed' END AS change",
        )
        .selectExpr(
            "*",
            f"posexplode_outer(if(change = 'changed', {names_expr}, NULL)) AS (i, name)",
        )
        .selectExpr(
            KEY,
            "name AS column_name",
            "change",
            "old[i] AS old_value",
            "new[i] AS new_value",
        )
        .where("column_name IS NULL OR NOT old_value <=> new_value")
    )


def undone_rows(table: str, published: DataFrame, restored: DataFrame) -> DataFrame:
    """Return the campaigns whose rows in ``table`` a rollback removed, reinstated or reverted.

    Identical rows from both versions are grouped and counted first, so keys need not be unique.
    """
    combined = union_by_name(
        [
            with_columns(published, _published="true"),
            with_columns(restored, _published="false"),
        ]
    )
    columns = sorted(set(combined.columns) - {KEY, "_published"})
    row_counts = aggregate(
        combined,
        [
            KEY,
            f"array({', '.join(f'string({quote_identifier(name)})' for name in columns)}) AS cells",
        ],
        published="count_if(_published)",
        restored="count_if(NOT _published)",
    )
    campaigns = aggregate(
        row_counts,
        [KEY],
        rows_published="sum(published)",
        rows_restored="sum(restored)",
        gone="max(if(published > restored, cells, NULL))",
        back="max(if(published < restored, cells, NULL))",
    )
    action_expr = """CASE WHEN rows_restored = 0 THEN 'removed'
        WHEN rows_published = 0 THEN 'reinstated' ELSE 'reverted' END"""
    changed_cols = (
        f"filter(array({literal_list(columns)}), (name, i) -> NOT gone[i] <=> back[i])"
    )
    return with_columns(
        campaigns.where("NOT gone <=> back"), action=action_expr
    ).selectExpr(
        f"{literal(table)} AS table_name",
        KEY,
        "action",
        "rows_published",
        "rows_restored",
        f"if(action = 'reverted', array_join({changed_cols}, ','), NULL) AS changed_columns",
    )


def column_receipt(
    table: str, df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Profile each column of an imported table: its source column name and exact statistics."""
    source_names = {target: source for source, target in column_mapping.items()}
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            {
                "place": position,
                "name": name,
                "source": source_names.get(name, name),
                "type": dtype,
            }
            for position, (name, dtype) in enumerate(df.dtypes)
        ],
        "place INT, name STRING, source STRING, type STRING",
    )
    value_exprs = ", ".join(f"string({quote_identifier(name)})" for name in df.columns)
    value_counts = aggregate(
        df.selectExpr(f"posexplode(array({value_exprs})) AS (place, value)"),
        ["place", "value"],
        uses="count(*)",
    )
    column_stats = aggregate(
        value_counts,
        ["place"],
        all_rows="sum(uses)",
        nulls="sum(if(value IS NULL, uses, 0))",
        different="count(value)",
        low="min(value)",
        high="max(value)",
    )
    return column_metadata.join(column_stats, "place", "left").selectExpr(
        f"{literal(table)} AS table_name",
        "name AS column_name",
        "source AS source_column",
        "coalesce(all_rows, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "if(type = 'string', low, NULL) AS min_text",
        "if(type = 'string', high, NULL) AS max_text",
    )
