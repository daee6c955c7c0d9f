"""Idempotent merges by campaign key. Each returns the updated contents of a target table.

Except for the bridge, both sides hold one row per campaign. Wide target tables are never part of a
full outer join, so a small batch can be broadcast and the target rows are not shuffled.
Target keys are never broadcast: Spark underestimates the size of a single compressed column as
the table grows, and every merge would collect all of the keys to the driver again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.core.frames import with_columns
from promolens.core.skew import lookup_join
from promolens.functions.campaigns import IS_PLACEHOLDER, LOG_SOURCE
from promolens.functions.sql import literal, quote_identifier
from promolens.schemas import KEY, KPI_COUNT_COLUMNS, KPI_VALUE_COLUMNS

# Columns that a later report may update on an existing campaign. Both exclude the product tag.
DETAIL_UPDATE_COLUMNS = ("date", "executed_date", "campaign_end", "email_title")
HUB_UPDATE_COLUMNS = (
    "date",
    "executed_date",
    "campaign_end",
    "targeted_sent",
    "delivered",
    "opened_displayed",
    "clicked",
    "unsubscription",
)


def update_matched(
    target: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of target rows matched in ``source``, even with null values."""
    updates = source.selectExpr(KEY, f"struct({', '.join(columns)}) AS _new")
    select_exprs = [
        (
            f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
            if name in columns
            else quote_identifier(name)
        )
        for name in target.columns
    ]
    return target.join(updates, KEY, "left").selectExpr(*select_exprs)


def _filter_new_rows(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    return df.join(existing_keys.hint("merge"), KEY, "left_anti")


def upsert(target: DataFrame, source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Update ``columns`` of existing campaigns and insert new rows in full, by column name."""
    inserts = _filter_new_rows(source, target.select(KEY))
    return update_matched(target, source, columns).unionByName(
        inserts, allowMissingColumns=True
    )


def replace_campaigns(
    target: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Delete all rows of the campaigns in ``keys`` and insert ``replacements``, if any."""
    retained_rows = lookup_join(target, keys.select(KEY).distinct(), KEY, "left_anti")
    return retained_rows.unionByName(replacements, allowMissingColumns=True)


def drop_placeholders(detail: DataFrame) -> DataFrame:
    """Drop placeholder detail rows entered for campaigns that were not yet reported."""
    return detail.where(f"NOT {IS_PLACEHOLDER}")


def merge_detail(detail: DataFrame, batch_detail: DataFrame) -> DataFrame:
    """Drop placeholders, update dates and titles of existing campaigns and insert new ones."""
    return upsert(drop_placeholders(detail), batch_detail, DETAIL_UPDATE_COLUMNS)


def merge_hub(hub: DataFrame, batch_hub: DataFrame) -> DataFrame:
    """Update dates and counters of existing campaigns and insert new ones."""
    return upsert(
        hub,
        batch_hub.withColumnRenamed("delivery_success", "delivered"),
        HUB_UPDATE_COLUMNS,
    )


def merge_bridge(bridge: DataFrame, batch_bridge: DataFrame) -> DataFrame:
    """Insert the product rows of campaigns not yet in the bridge. Existing ones are unchanged."""
    return bridge.unionByName(
        _filter_new_rows(batch_bridge, bridge.select(KEY).distinct())
    )


def merge_performance(performance: DataFrame, kpis: DataFrame) -> DataFrame:
    """Upsert the metrics of recomputed campaigns and keep all other rows.

    This is the only merge that uses a full outer join: the table is narrow, and the join evaluates
    ``kpis``, which requires a scan of the log, only once.
    """
    updates = kpis.selectExpr(KEY, f"struct({', '.join(KPI_VALUE_COLUMNS)}) AS _new")
    select_exprs = [
        f"if(_new IS NULL, {name}, _new.{name}) AS {name}" for name in KPI_VALUE_COLUMNS
    ]
    return performance.join(updates, KEY, "full").selectExpr(KEY, *select_exprs)


def write_back_performance(detail: DataFrame, performance: DataFrame) -> DataFrame:
    """Overwrite reported counts with log-derived ones and set ``source`` on the updated rows."""
    log_metrics = with_columns(performance, source=literal(LOG_SOURCE))
    return update_matched(detail, log_metrics, (*KPI_COUNT_COLUMNS, "source"))
