"""Simulate the worst-case publish failure, where a table is written but not yet committed."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate
from promolens.functions.sql import literal_list
from promolens.plans.publishing import Publication, publish
from promolens.plans.warehouse import (
    BRIDGE,
    HUB,
    TABLE_SCHEMA_NAMES,
    get_snapshot_table_name,
)
from promolens.schemas import KEY
from promolens.sources.store import Store


class _InjectedFailure(Exception):
    """Raised to abort the first publish attempt of a recovery drill."""


class _FaultInjectingStore(Store):
    """A store that fails just before committing the new hub version."""

    def commit(self, replace=None, **kwargs) -> None:
        if HUB in (replace or {}):
            raise _InjectedFailure
        super().commit(replace, **kwargs)


def simulate_restart(
    warehouse: Store,
    publication: Publication,
    staged_df: DataFrame,
    interactions_df: DataFrame,
) -> DataFrame:
    """Fail a publish during the hub step, retry it, and count the rows visible at each stage.

    Each attempt and each reader opens its own ``Store``, so the files are their only shared state.
    """
    spark, root = warehouse.spark, warehouse.root
    readers = {"before": Store(spark, root)}
    with suppress(_InjectedFailure):
        publish(
            _FaultInjectingStore(spark, root), publication, staged_df, interactions_df
        )
    readers["at_stop"] = Store(spark, root)
    publish(Store(spark, root), publication, staged_df, interactions_df)
    readers["after"] = Store(spark, root)

    tables = {name: name for name in TABLE_SCHEMA_NAMES}
    tables["snapshot"] = get_snapshot_table_name(publication.snapshot_date)
    visible_dfs = [
        reader.read(table).selectExpr(
            f"'{name}' AS table_name",
            f"'{stage}' AS moment",
            f"{KEY if stage == 'after' else 'string(NULL)'} AS {KEY}",
            f"{'0L' if table == BRIDGE else 'clicked'} AS clicked",
        )
        for stage, reader in readers.items()
        for name, table in tables.items()
        if table in reader
    ]
    # Add a placeholder row per table so that empty tables still appear in the result.
    placeholder_df = spark.sql(
        f"SELECT explode(array({literal_list(tables)})), NULL, NULL, NULL"
    )
    return aggregate(
        reduce(DataFrame.union, [*visible_dfs, placeholder_df]),
        ["table_name"],
        **{f"rows_{stage}": f"count_if(moment = '{stage}')" for stage in readers},
        keys_after=f"count(DISTINCT {KEY})",
        clicked_after=f"""CASE WHEN table_name != '{BRIDGE}'
            THEN coalesce(sum(if(moment = 'after', clicked, NULL)), 0) END""",
    )
