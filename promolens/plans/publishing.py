"""Publish a batch to the warehouse in steps that can be selected, reordered and resumed.

Each step's commit atomically swaps in the new table version, clears the merged staging table and
checkpoints the step as completed. If a run is interrupted, readers never see a partially written
table, and a restart resumes from the checkpoint.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame

from promolens.errors import InputError
from promolens.operators import merging, staging
from promolens.operators.batches import Batch
from promolens.plans.engagement import write_dashboard_tables
from promolens.plans.warehouse import (
    BRIDGE,
    DETAIL,
    HUB,
    TABLE_SCHEMA_NAMES,
    check_snapshot_overwrite,
    get_snapshot_table_name,
)
from promolens.session import run_concurrently
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.store import Store, Version

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine/staged_campaigns"
_ACTIVE_RUN_KEY = "open_publishing_run"
_LATEST_PUBLICATION_KEY = "latest_publication"


class Step(IntEnum):
    """Publishing steps, numbered in their default execution order."""

    DETAIL = 1
    BRIDGE = 2
    HUB = 3
    SNAPSHOT = 4
    ENGAGEMENT = 5


MERGE_FUNCTIONS = {
    DETAIL: merging.merge_detail,
    BRIDGE: merging.merge_bridge,
    HUB: merging.merge_hub,
}
_MERGE_STEP_TABLES = {Step.DETAIL: DETAIL, Step.BRIDGE: BRIDGE, Step.HUB: HUB}

# Two steps depend on each other if and only if they operate on the same table.
_STEP_TABLES = {**_MERGE_STEP_TABLES, Step.SNAPSHOT: HUB, Step.ENGAGEMENT: DETAIL}


@dataclass(frozen=True)
class Publication:
    """Parameters for a publishing run.

    A publication with the same snapshot date, steps and ``label`` as an unfinished run resumes
    that run with its already staged batch. Use a new label to publish different rows instead.
    """

    snapshot_date: date
    steps: tuple[int, ...] = tuple(Step)
    replace_snapshot: bool = False
    as_of: date | None = None
    label: str = ""

    @property
    def ordered_steps(self) -> list[Step]:
        """The selected steps, deduplicated and in the order given."""
        unknown_steps = [step for step in self.steps if step not in Step]
        if unknown_steps:
            raise InputError(
                f"there is no publishing step {unknown_steps[0]}; choose from 1 to 5"
            )
        return [Step(step) for step in dict.fromkeys(self.steps)]

    @property
    def run_id(self) -> str:
        steps = "".join(str(step.value) for step in self.ordered_steps)
        return f"{self.snapshot_date}/{steps}/{self.label}"


def staging_table(table: str) -> str:
    """Return the name of the staging table for ``table``."""
    return f"staging/{table}"


def load_staging(
    warehouse: Store,
    batch: Batch | DataFrame,
    tables: Sequence[str] = tuple(MERGE_FUNCTIONS),
    notes: dict | None = None,
) -> None:
    """Append a batch to the staging tables of ``tables``, which all reference the same files.

    ``batch`` may also be a DataFrame of detail rows with ``all_models`` that contains duplicates.
    Rows are deduplicated within and across loads. Campaigns with conflicting rows are quarantined
    when the staging table is merged.
    """
    load_version = warehouse.write(
        staging_table(tables[0]), staging.build_staging_load(batch)
    )
    warehouse.commit(
        append={staging_table(table): load_version for table in tables}, notes=notes
    )


def read_staged_load(warehouse: Store, table: str) -> DataFrame:
    """Read all loads staged for ``table`` and combine them into one."""
    return staging.combine_loads(warehouse.read_parts(staging_table(table)))


def get_completed_steps(
    warehouse: Store, publication: Publication
) -> list[Step] | None:
    """Return the steps completed by an interrupted run of ``publication``, or None if no run."""
    active_run = warehouse.notes.get(_ACTIVE_RUN_KEY)
    if active_run and active_run["id"] == publication.run_id:
        return [Step(step) for step in active_run["finished"]]
    return None


def validate_publication(
    warehouse: Store, publication: Publication, has_log: bool
) -> None:
    """Check the run's preconditions so that it fails fast, before anything is written."""
    warehouse.require(*TABLE_SCHEMA_NAMES)
    remaining_steps = set(publication.ordered_steps) - set(
        get_completed_steps(warehouse, publication) or ()
    )
    if Step.SNAPSHOT in remaining_steps:
        check_snapshot_overwrite(
            warehouse, publication.snapshot_date, publication.replace_snapshot
        )
    if Step.ENGAGEMENT in remaining_steps and not has_log:
        raise InputError("the engagement step needs the interaction log")


def publish(
    warehouse: Store,
    publication: Publication,
    batch: Batch | DataFrame | None = None,
    interactions: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[Step, str]:
    """Run or resume ``publication`` and return each step's status: ``done`` or ``done earlier``."""
    validate_publication(warehouse, publication, has_log=interactions is not None)
    steps = publication.ordered_steps

    previously_completed = get_completed_steps(warehouse, publication)
    base_commit_no = (
        warehouse.commit_no
        if previously_completed is None
        else warehouse.notes[_LATEST_PUBLICATION_KEY]["before"]
    )

    def build_checkpoint(completed_steps: list[Step]) -> dict:
        active_run = {"id": publication.run_id, "finished": completed_steps}
        latest_publication = {
            "snapshot": get_snapshot_table_name(publication.snapshot_date),
            "before": base_commit_no,
            "after": warehouse.commit_no + 1,
        }
        return {
            _ACTIVE_RUN_KEY: active_run if len(completed_steps) < len(steps) else None,
            _LATEST_PUBLICATION_KEY: latest_publication,
        }

    target_tables = [
        _MERGE_STEP_TABLES[step] for step in steps if step in _MERGE_STEP_TABLES
    ]
    if previously_completed is not None:
        logger.warning(
            "Resuming run %s with the batch that it has staged", publication.run_id
        )
    elif target_tables:
        if batch is None:
            raise InputError("the merge steps need a batch")
        load_staging(warehouse, batch, target_tables, build_checkpoint([]))

    statuses = dict.fromkeys(previously_completed or (), "done earlier")
    write_step = partial(_write_step, warehouse, publication, interactions, settings)
    for group in _group_independent_steps(steps[len(statuses) :]):
        quarantine_versions, *step_versions = run_concurrently(
            warehouse.spark,
            partial(_write_quarantine, warehouse, group),
            *(partial(write_step, step) for step in group),
        )
        for step, versions in zip(group, step_versions, strict=True):
            staging_to_drop = (
                [staging_table(_MERGE_STEP_TABLES[step])]
                if step in _MERGE_STEP_TABLES
                else []
            )
            notes = build_checkpoint([*statuses, step])
            warehouse.commit(
                replace=versions | quarantine_versions,
                drop=staging_to_drop,
                notes=notes,
            )
            statuses[step] = "done"
            logger.info(
                "Published step %d (%s) to %s", step, step.name.lower(), warehouse.root
            )
    return statuses


def rollback_publication(warehouse: Store, discard_later_changes: bool = False) -> bool:
    """Roll back the latest publication, complete or not. Returns False if there is none.

    A single metadata-only commit restores the four warehouse tables, the staging tables, the
    quarantine and the publication's snapshot to their previous versions. Later changes to any of
    them, such as a refresh, would also be lost, so that case requires ``discard_later_changes``.
    """
    latest_publication = warehouse.notes.get(_LATEST_PUBLICATION_KEY)
    if not latest_publication:
        return False
    tables = (
        *TABLE_SCHEMA_NAMES,
        *map(staging_table, MERGE_FUNCTIONS),
        QUARANTINE_TABLE,
        latest_publication["snapshot"],
    )
    before, after = (
        warehouse.as_of(latest_publication[key]) for key in ("before", "after")
    )
    changed_tables = [t for t in tables if warehouse.folders(t) != after.folders(t)]
    if changed_tables and not discard_later_changes:
        raise InputError(
            f"{', '.join(changed_tables)} changed after publishing; confirm to discard that"
        )
    warehouse.commit(
        replace={table: before.versions[table] for table in tables if table in before},
        drop=[table for table in tables if table not in before],
        notes=dict.fromkeys(warehouse.notes)
        | before.notes
        | {_LATEST_PUBLICATION_KEY: None, _ACTIVE_RUN_KEY: None},
    )
    return True


def _write_quarantine(warehouse: Store, steps: list[Step]) -> dict[str, Version]:
    """Write the merge steps' conflicting rows to quarantine, replacing older rows by key."""
    tables = [_MERGE_STEP_TABLES[step] for step in steps if step in _MERGE_STEP_TABLES]
    table_by_folders = {
        warehouse.folders(staging_table(table)): table for table in tables
    }
    quarantined = (
        warehouse.read(QUARANTINE_TABLE) if QUARANTINE_TABLE in warehouse else None
    )
    for table in table_by_folders.values():
        conflicts = staging.get_conflicting_rows(read_staged_load(warehouse, table))
        quarantined = (
            conflicts
            if quarantined is None
            else merging.replace_campaigns(quarantined, conflicts, conflicts)
        )
    return warehouse.write_all({QUARANTINE_TABLE: quarantined} if tables else {})


def _group_independent_steps(steps: list[Step]) -> list[list[Step]]:
    """Group consecutive steps whose tables can be written concurrently."""
    groups = [[]]
    for step in steps:
        if any(_STEP_TABLES[step] == _STEP_TABLES[other] for other in groups[-1]):
            groups.append([])
        groups[-1].append(step)
    return groups


def _write_step(
    warehouse: Store,
    publication: Publication,
    interactions: DataFrame | None,
    settings: Settings,
    step: Step,
) -> dict[str, Version]:
    if step is Step.ENGAGEMENT:
        return write_dashboard_tables(
            warehouse, interactions, publication.as_of, settings
        )
    if step is Step.SNAPSHOT:
        return warehouse.write_all(
            {get_snapshot_table_name(publication.snapshot_date): warehouse.read(HUB)}
        )
    table = _MERGE_STEP_TABLES[step]
    staged = staging.get_conflict_free_batch(
        read_staged_load(warehouse, table)
    ).tables()[table]
    return warehouse.write_all(
        {table: MERGE_FUNCTIONS[table](warehouse.read(table), staged)}
    )
