"""Split one report's campaigns into a batch of hub, detail and bridge rows for the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.functions.campaigns import REPORT_SOURCE, split_models
from promolens.functions.report_cells import normalize_header
from promolens.functions.sql import literal, quote_identifier
from promolens.schemas import (
    DETAIL_COLUMNS,
    HUB_EXPORT_COLUMNS,
    KEY,
    UNEXPORTED_COLUMNS,
)

# Intermediate columns added by cleaning and tagging.
HELPER_COLUMNS = (
    "src_order",
    "ppc",
    "name_code",
    "rule_order",
    "name_model",
    "creative_path",
    "text_models",
    "main_model",
    "all_models",
)


@dataclass(frozen=True)
class Batch:
    """Narrow ``hub`` and wide ``detail`` rows, one per campaign, and a ``bridge`` to products."""

    hub: DataFrame
    detail: DataFrame
    bridge: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"hub": self.hub, "detail": self.detail, "bridge": self.bridge}


def get_detail_columns(campaigns: DataFrame) -> list[str]:
    """Return the detail columns, followed by any extra columns aliased to normalized names."""
    known_columns = {*DETAIL_COLUMNS, *UNEXPORTED_COLUMNS, *HELPER_COLUMNS}
    extra_columns = [
        name
        for name in campaigns.columns
        if normalize_header(name) not in known_columns
    ]
    return [
        *DETAIL_COLUMNS,
        *(
            f"{quote_identifier(name)} AS {quote_identifier(normalize_header(name))}"
            for name in extra_columns
        ),
    ]


def split_batch(campaigns: DataFrame) -> Batch:
    """Build a batch from deduplicated campaigns that have the detail columns and ``all_models``."""
    return Batch(
        hub=campaigns.selectExpr(*HUB_EXPORT_COLUMNS),
        detail=campaigns.selectExpr(*get_detail_columns(campaigns)),
        bridge=campaigns.selectExpr(
            KEY, f"explode({split_models('all_models')}) AS model"
        ),
    )


def batch_from_tagged(tagged: DataFrame) -> Batch:
    """Build a batch from newly tagged campaigns.

    ``clicked_non_unique`` is 0 until it is computed from the interaction log.
    """
    return split_batch(
        with_columns(tagged, source=literal(REPORT_SOURCE), clicked_non_unique="0L")
    )


def get_conflict_free_rows(df: DataFrame) -> DataFrame:
    """Return one row for each campaign whose rows are all identical."""
    min_max_rows = aggregate(df, [KEY], low="min(struct(*))", high="max(struct(*))")
    return min_max_rows.where("low <=> high").select("low.*")
