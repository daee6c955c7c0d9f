"""The warehouse: a store with the detail, bridge, hub and performance tables and hub snapshots."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promolens.errors import InputError, SnapshotExistsError
from promolens.functions.sql import literal
from promolens.schemas import get_table_schema
from promolens.session import run_concurrently
from promolens.sources.files import FileSystem
from promolens.sources.store import Store, Version
from promolens.sources.tables import is_table_name, read_validated

DETAIL = "detail"
BRIDGE = "bridge"
HUB = "hub"
PERFORMANCE = "performance"

# Maps each warehouse table to the input table that defines its schema.
TABLE_SCHEMA_NAMES = {
    DETAIL: "campaign_detail",
    BRIDGE: "campaign_models",
    HUB: "campaign_hub",
    PERFORMANCE: "campaign_performance",
}

# An existing interaction log and review sheet can also be imported.
IMPORTABLE_TABLES = {
    **TABLE_SCHEMA_NAMES,
    "interactions": "interactions",
    "review_sheet": "review_sheet",
}

SNAPSHOTS = "snapshots"
_SNAPSHOT_PREFIX = f"{SNAPSHOTS}/"


def create_warehouse(
    spark: SparkSession,
    root: str,
    sources: Mapping[str, str] | None = None,
    column_mappings: Mapping[str, Mapping[str, str]] | None = None,
) -> Store:
    """Create a warehouse at ``root``, validating every input before anything is written.

    ``sources`` maps any of ``IMPORTABLE_TABLES`` to the path or table name of its initial data.
    ``column_mappings`` gives, per table, a mapping from source column names to the standard ones.
    Parquet files with standard column names are referenced in place and never modified. Other
    sources are copied as is, without cleaning. Any of the four main tables without a source starts
    empty.
    """
    warehouse = Store(spark, root)
    if warehouse.commit_no:
        raise InputError(f"{root} already holds a warehouse")
    sources, column_mappings = sources or {}, column_mappings or {}
    unknown_tables = (sources.keys() - IMPORTABLE_TABLES.keys()) | (
        column_mappings.keys() - sources.keys()
    )
    if unknown_tables:
        raise InputError(
            f"there is no table {', '.join(sorted(unknown_tables))} to take over"
        )

    def read_source(table: str) -> DataFrame:
        return read_validated(
            spark, sources[table], IMPORTABLE_TABLES[table], column_mappings.get(table)
        )

    source_dfs = dict(
        zip(
            sources,
            run_concurrently(spark, *(partial(read_source, t) for t in sources)),
        )
    )
    dfs_to_copy = {
        t: source_dfs[t]
        for t in source_dfs
        if column_mappings.get(t) or is_table_name(spark, sources[t])
    }
    versions = warehouse.write_all(dfs_to_copy)
    for table in source_dfs.keys() - dfs_to_copy.keys():
        location = FileSystem(spark, sources[table]).qualified(sources[table])
        versions[table] = Version((location,), source_dfs[table].schema)
    for table in TABLE_SCHEMA_NAMES.keys() - source_dfs.keys():
        versions[table] = Version(
            (), StructType.fromDDL(get_table_schema(TABLE_SCHEMA_NAMES[table]))
        )
    warehouse.commit(replace=versions)
    return warehouse


def register_views(warehouse: Store, prefix: str = "") -> None:
    """Register ``detail``, ``hub``, ``bridge``, ``performance`` and ``snapshots`` as temp views.

    Each view name starts with ``prefix``. The views read committed files, so no data is copied and
    partial writes are never visible. They are refreshed on every commit made by this process. Call
    this function again to pick up commits from other processes.
    """
    spark, root = warehouse.spark, warehouse.root

    def refresh_views() -> None:
        latest_store = Store(spark, root)
        views = {table: latest_store.read(table) for table in TABLE_SCHEMA_NAMES}
        for name, df in {**views, SNAPSHOTS: read_snapshots(latest_store)}.items():
            df.createOrReplaceTempView(prefix + name)

    refresh_views()
    warehouse.follow((spark, prefix), refresh_views)


def get_snapshot_table_name(snapshot_date: date) -> str:
    """Return the table name of the hub snapshot for ``snapshot_date``."""
    return f"{_SNAPSHOT_PREFIX}{snapshot_date.isoformat()}"


def check_snapshot_overwrite(
    warehouse: Store, snapshot_date: date, overwrite: bool
) -> None:
    """Raise ``SnapshotExistsError`` if the snapshot already exists and ``overwrite`` is false."""
    if get_snapshot_table_name(snapshot_date) in warehouse and not overwrite:
        raise SnapshotExistsError(
            f"a snapshot for {snapshot_date} exists; confirm to replace it"
        )


def take_snapshot(
    warehouse: Store, snapshot_date: date, overwrite: bool = False
) -> None:
    """Write a full copy of the hub for ``snapshot_date``, leaving other snapshots unchanged."""
    check_snapshot_overwrite(warehouse, snapshot_date, overwrite)
    warehouse.save({get_snapshot_table_name(snapshot_date): warehouse.read(HUB)})


def list_snapshot_dates(warehouse: Store) -> list[date]:
    """Return the dates that have a snapshot, oldest first."""
    tables = [
        table for table in warehouse.versions if table.startswith(_SNAPSHOT_PREFIX)
    ]
    return sorted(
        date.fromisoformat(table.removeprefix(_SNAPSHOT_PREFIX)) for table in tables
    )


def read_snapshots(warehouse: Store) -> DataFrame:
    """Return the union of all snapshots, with ``snapshot_date`` as the first column."""
    history_df = (
        warehouse.read(HUB).selectExpr("date(NULL) AS snapshot_date", "*").limit(0)
    )
    for snapshot_date in list_snapshot_dates(warehouse):
        snapshot_df = warehouse.read(get_snapshot_table_name(snapshot_date))
        dated_df = snapshot_df.selectExpr(
            f"{literal(snapshot_date)} AS snapshot_date", "*"
        )
        history_df = history_df.unionByName(dated_df, allowMissingColumns=True)
    return history_df
