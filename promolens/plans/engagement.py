"""Jobs that refresh the stored engagement KPIs from the interaction log."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate
from promolens.core.scratch import materialize_with_metrics
from promolens.functions.events import IS_COUNTED
from promolens.functions.sql import literal
from promolens.operators.kpis import compute_campaign_kpis, filter_recent_campaigns
from promolens.operators.merging import merge_performance, write_back_performance
from promolens.plans.warehouse import DETAIL, PERFORMANCE
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.store import Store, Version

LOG_WATERMARK_KEY = "log_counted_through"


def _write_performance(
    warehouse: Store, campaigns: DataFrame, interactions: DataFrame
) -> Version:
    kpis = compute_campaign_kpis(campaigns, interactions)
    return warehouse.write(
        PERFORMANCE, merge_performance(warehouse.read(PERFORMANCE), kpis)
    )


def refresh_performance(
    warehouse: Store,
    interactions: DataFrame,
    as_of: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Recompute the KPIs of recent campaigns and upsert them into the performance table."""
    recent_campaigns = filter_recent_campaigns(warehouse.read(DETAIL), as_of, settings)
    warehouse.commit(
        replace={
            PERFORMANCE: _write_performance(warehouse, recent_campaigns, interactions)
        }
    )


def write_dashboard_tables(
    warehouse: Store, interactions: DataFrame, as_of: date | None, settings: Settings
) -> dict[str, Version]:
    """Write refreshed versions of the performance and detail tables without committing them."""
    detail = warehouse.read(DETAIL)
    recent_campaigns = filter_recent_campaigns(detail, as_of, settings)
    performance_version = _write_performance(warehouse, recent_campaigns, interactions)
    updated_detail = write_back_performance(detail, warehouse.scan(performance_version))
    return {
        PERFORMANCE: performance_version,
        DETAIL: warehouse.write(DETAIL, updated_detail),
    }


def refresh_dashboard(
    warehouse: Store,
    interactions: DataFrame,
    as_of: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Refresh the performance table and copy its KPIs to the detail table in one atomic commit."""
    warehouse.commit(
        replace=write_dashboard_tables(warehouse, interactions, as_of, settings)
    )


def copy_performance_to_detail(warehouse: Store) -> None:
    """Copy the stored KPIs to the detail table without recomputing them from the log."""
    updated_detail = write_back_performance(
        warehouse.read(DETAIL), warehouse.read(PERFORMANCE)
    )
    warehouse.save({DETAIL: updated_detail})


def refresh_performance_incrementally(
    warehouse: Store, interactions: DataFrame
) -> DataFrame:
    """Recompute KPIs for campaigns of any age that have new events since the watermark.

    The watermark advances to the latest ``loaded_at`` in the same commit as the updated table.
    Without a watermark, the whole log is treated as new. Returns the recomputed campaigns' keys.
    """
    watermark = warehouse.notes.get(LOG_WATERMARK_KEY)
    is_new = (
        f"loaded_at > {literal(datetime.fromisoformat(watermark))}"
        if watermark
        else "true"
    )
    per_campaign = aggregate(
        interactions.where(is_new),
        [KEY],
        counted=f"bool_or({IS_COUNTED})",
        latest="max(loaded_at)",
    )
    new_activity, metrics = materialize_with_metrics(
        per_campaign, "new-events", latest="string(max(latest))"
    )
    affected_campaigns = warehouse.read(DETAIL).join(
        new_activity.where("counted"), KEY, "left_semi"
    )
    if metrics["latest"]:
        warehouse.commit(
            replace={
                PERFORMANCE: _write_performance(
                    warehouse, affected_campaigns, interactions
                )
            },
            notes={LOG_WATERMARK_KEY: metrics["latest"]},
        )
    return affected_campaigns.select(KEY)
