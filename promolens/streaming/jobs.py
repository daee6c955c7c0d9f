"""Shared streaming infrastructure: exactly-once table writes and replay detection.

No job sets a watermark, because events that arrive weeks late must still count. State is therefore
unbounded, and is kept on disk rather than on the heap: in a seen-keys table or in RocksDB.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from promolens.core.frames import aggregate, with_columns, join_null_safe
from promolens.core.ranking import latest_per_key
from promolens.core.scratch import materialize
from promolens.core.skew import bloom_prefilter, repartition_by_keys
from promolens.errors import InputError
from promolens.session import run_concurrently
from promolens.sources.store import Store, Version
from promolens.streaming.sightings import SeenKeysTable

PARTS_PER_TIER = 8

_START_LOCK = threading.Lock()
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition has its own off-heap write buffers, which default to 64 MB.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

# Keep splits small: new keys are read back for aggregation, and a task holds all its split's groups.
_SEEN_KEYS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def flag_first_occurrences(
    stream: DataFrame, identity: Sequence[str], **conditions: str
) -> DataFrame:
    """Flag, per batch and ``identity``, each condition that is met for the first time.

    Unlike ``dropDuplicates``, an aggregation keeps one state row for any number of conditions.
    Each batch has its own ``current_timestamp()``, which is stable across replays. A condition
    is new if the current batch's timestamp is the only one recorded for it.
    """
    timestamp_exprs = {
        name: f"if({condition}, batch_time, NULL)"
        for name, condition in conditions.items()
    }
    single_batch_times = aggregate(
        with_columns(
            repartition_by_keys(stream, identity), batch_time="current_timestamp()"
        ),
        identity,
        **{
            name: f"if(min({ts}) = max({ts}), min({ts}), NULL)"
            for name, ts in timestamp_exprs.items()
        },
    )
    flags = {name: f"{name} <=> current_timestamp()" for name in conditions}
    return with_columns(single_batch_times, **flags).where(" OR ".join(conditions))


@dataclass(frozen=True)
class LiveTable:
    """A stored table that each batch appends to, without rewriting existing data.

    With a ``key``, rows are upserts merged on read: for each key, readers get the row with the
    highest ``precedence``, with ties going to the latest batch. ``finish`` is a final transform
    applied at read time.

    Parts use tiered compaction: every ``PARTS_PER_TIER`` parts of one tier are merged into one
    part of the next. After n batches, both the number of parts and the number of times a row has
    been rewritten are O(log n).
    """

    name: str
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    finish: Callable[[DataFrame, Store], DataFrame] = lambda rows, store: rows

    def read(self, store: Store) -> DataFrame:
        """Read the current rows."""
        return self.finish(self._current(store, store.read(self.name)), store)

    def totals(self, store: Store, increments: DataFrame) -> DataFrame:
        """Return a batch's counts plus the stored counts for the same keys.

        Stored rows are prefiltered to the batch's keys during the scan, before any shuffle.
        """
        if self.name not in store:
            return increments
        increments = materialize(increments, "increments")
        count_cols = [name for name in increments.columns if name not in self.key]
        key_expr = f"struct({', '.join(self.key)})"
        keyed_dfs = (
            with_columns(rows, _key=key_expr)
            for rows in (store.read(self.name), increments)
        )
        candidate_rows = bloom_prefilter(*keyed_dfs, "_key")
        stored_counts = self._current(store, candidate_rows).selectExpr(
            *self.key, f"struct({', '.join(count_cols)}) AS stored"
        )
        return join_null_safe(increments, stored_counts, self.key, "left").selectExpr(
            *self.key,
            *(f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in count_cols),
        )

    def commit(
        self,
        store: Store,
        rows: DataFrame,
        batch_id: int,
        set_aside: Mapping[str, DataFrame] | None = None,
        written: Mapping[str, Version] | None = None,
    ) -> None:
        """Commit a batch's rows, at most one per key, together with its batch ID.

        ``set_aside`` maps table names to side outputs that are appended in the same commit.
        ``written`` holds already staged versions, which that commit also publishes.
        """
        appends = [
            (self, rows),
            *((LiveTable(n), r) for n, r in (set_aside or {}).items()),
        ]
        writes = [
            partial(table._extended, store, new_rows, batch_id)
            for table, new_rows in appends
        ]
        versions = zip(
            (table.name for table, _ in appends), run_concurrently(store.spark, *writes)
        )
        replacements = {**dict(versions), **(written or {})}
        store.commit(replace=replacements, notes={self._progress_note: batch_id})

    def has_batch(self, store: Store, batch_id: int) -> bool:
        """Return whether the batch is already committed. Spark only ever replays the last batch."""
        last_batch_id = store.notes.get(self._progress_note, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise InputError(
                f"{store.root}: table {self.name} does not match its checkpoint"
            )
        return batch_id == last_batch_id

    @property
    def _progress_note(self) -> str:
        return f"last_batch/{self.name}"

    def _extended(self, store: Store, rows: DataFrame, batch_id: int) -> Version:
        """Stage a new version with ``rows`` appended, compacting every tier that they fill."""
        rows = with_columns(rows, _batch=f"{batch_id}L")
        parts = store.folders(self.name)
        num_retained = len(parts)
        num_batches = batch_id + 1
        while num_batches % PARTS_PER_TIER == 0:
            num_retained = max(num_retained - PARTS_PER_TIER + 1, 0)
            num_batches = num_batches // PARTS_PER_TIER
        if parts[num_retained:]:
            rows = store.scan(Version(parts[num_retained:], rows.schema)).unionByName(
                rows
            )
            rows = self._winners(rows) if self.key else rows
        written = store.write(self.name, rows)
        return Version(parts[:num_retained] + written.folders, written.schema)

    def _current(self, store: Store, rows: DataFrame) -> DataFrame:
        needs_dedup = self.key and len(store.folders(self.name)) > 1
        return (self._winners(rows) if needs_dedup else rows).drop("_batch")

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [*self.precedence, "_batch"])


@dataclass
class StreamJob:
    """The streaming queries of one job, with their checkpoints and output under ``root``.

    Without a trigger ``interval`` such as ``"5 minutes"``, they process the available data and
    stop. Restarting the job on the same root resumes from its checkpoints.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def maintain(
        self,
        table: LiveTable,
        stream: DataFrame,
        transform: Callable[[DataFrame, Store], DataFrame] = lambda batch, store: batch,
    ) -> None:
        """Start a query that applies ``transform`` to each batch and commits it exactly once."""
        self.sort_into(
            table, stream, lambda batch, store: (transform(batch, store), {})
        )

    def sort_into(
        self,
        table: LiveTable,
        stream: DataFrame,
        split_batch: Callable[
            [DataFrame, Store], tuple[DataFrame, Mapping[str, DataFrame]]
        ],
    ) -> None:
        """Like :meth:`maintain`, but ``split_batch`` also returns side outputs by table name."""

        def commit(batch: DataFrame, store: Store, batch_id: int) -> None:
            rows, set_aside = split_batch(batch, store)
            table.commit(store, rows, batch_id, set_aside)

        self._start_batches(table, stream, commit)

    def count_once(
        self,
        table: LiveTable,
        stream: DataFrame,
        sightings: SeenKeysTable,
        transform: Callable[[DataFrame, Store], DataFrame],
    ) -> None:
        """Like :meth:`maintain`, but first deduplicate each batch against ``sightings``.

        Both tables are updated in one commit, so a key is never marked seen without being counted.
        """

        def commit(batch: DataFrame, store: Store, batch_id: int) -> None:
            if table.name in store:
                store.require(sightings.name)
            first_occurrences = sightings.first_in(batch, store)
            seen_version = LiveTable(sightings.name)._extended(
                store, first_occurrences, batch_id
            )
            latest_part = store.scan(
                Version(seen_version.folders[-1:], seen_version.schema)
            )
            new_rows = latest_part.where(f"_batch = {batch_id}").drop("_batch")
            table.commit(
                store,
                transform(new_rows, store),
                batch_id,
                written={sightings.name: seen_version},
            )

        self._start_batches(table, stream, commit, _SEEN_KEYS_CONF)

    def _start_batches(
        self,
        table: LiveTable,
        stream: DataFrame,
        commit: Callable[[DataFrame, Store, int], None],
        settings: Mapping[str, str] = _STATE_STORE_CONF,
    ) -> None:
        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            store = Store(batch.sparkSession, self.root)
            if table.has_batch(store, batch_id):
                # The rows are already committed, but the batch must still run to save its state.
                batch.write.format("noop").mode("append").save()
            else:
                commit(batch, store, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
        self._start(writer, table.name, settings)

    def quarantine(self, name: str, stream: DataFrame) -> None:
        """Start a query that appends invalid records to a quarantine table exactly once."""
        writer = stream.writeStream.format("parquet").option(
            "path", self._quarantine_path(name)
        )
        self._start(writer, name)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()

    def read(self, table: LiveTable) -> DataFrame:
        """Read the table as of the last committed batch."""
        return table.read(Store(self.spark, self.root))

    def read_quarantine(self, name: str) -> DataFrame:
        """Read the records quarantined under ``name``."""
        store = Store(self.spark, self.root)
        if name in store:
            return LiveTable(name).read(store)
        return self.spark.read.parquet(self._quarantine_path(name))

    def _quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def _start(
        self,
        writer: DataStreamWriter,
        name: str,
        settings: Mapping[str, str] = _STATE_STORE_CONF,
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        with _apply_stream_conf(self.spark, settings):
            self.queries.append(writer.trigger(**trigger).start())


@contextmanager
def _apply_stream_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a stream copies at startup."""
    defaults = dict(settings)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and each is a separate RocksDB instance.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
