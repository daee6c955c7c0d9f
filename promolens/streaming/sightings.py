"""Table-backed deduplication of replayed events, for jobs that must track the full event history.

Spark's state store does a lookup and a write per key, in off-heap memory that Spark neither tracks
nor spills. A Parquet table is written in bulk and uses no memory between micro-batches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.scratch import materialize
from promolens.core.skew import bloom_prefilter, repartition_by_keys
from promolens.functions.sql import literal_list
from promolens.sources.store import Store

# Maximum size of the IN list used for data skipping. Larger batches fall back to a full scan.
MAX_LISTED_VALUES = 1000


@dataclass(frozen=True)
class SeenKeysTable:
    """State table ``name`` that records each ``identity`` key seen and the ``conditions`` it met.

    ``clustered_by`` is a key column that usually has low cardinality within a batch, such as the
    date. Stored files that contain none of the batch's values are skipped.
    """

    name: str
    identity: Sequence[str]
    clustered_by: str
    conditions: Mapping[str, str] = field(default_factory=dict)

    def first_in(self, batch_df: DataFrame, store: Store) -> DataFrame:
        """Return the deduplicated keys in ``batch_df`` that are not yet in the table.

        With conditions, return the keys that meet any condition for the first time, with a flag
        set for each newly met condition.
        """
        flag_cols = list(self.conditions) or ["_met"]
        flag_exprs = {
            name: f"({predicate}) IS TRUE"
            for name, predicate in self.conditions.items()
        }
        keys_df = with_columns(
            with_columns(batch_df, **flag_exprs).select(*self.identity, *flag_exprs),
            _stored="false",
        )
        if self.name in store:
            keys_df = materialize(keys_df, "batch")
            keys_df = union_by_name(
                [keys_df, with_columns(self._earlier(store, keys_df), _stored="true")]
            )
        first_seen_df = aggregate(
            with_columns(repartition_by_keys(keys_df, self.identity), _met="true"),
            self.identity,
            **{
                flag: f"bool_or({flag}) AND NOT bool_or({flag} AND _stored)"
                for flag in flag_cols
            },
        )
        return first_seen_df.where(" OR ".join(flag_cols)).drop("_met")

    def _earlier(self, store: Store, batch_df: DataFrame) -> DataFrame:
        """Read the stored rows for the batch's keys. The scan's Bloom filter allows false positives."""
        stored_df, cluster_col = store.read(self.name), self.clustered_by
        values = {
            value
            for (value,) in batch_df.select(cluster_col)
            .distinct()
            .take(MAX_LISTED_VALUES + 1)
        }
        if len(values) <= MAX_LISTED_VALUES:
            in_filter = f"{cluster_col} IN ({literal_list(values - {None}) or 'NULL'})"
            stored_df = stored_df.where(
                f"{in_filter} OR {cluster_col} IS NULL" if None in values else in_filter
            )
        composite_key = f"struct({', '.join(self.identity)})"
        keyed_dfs = (
            with_columns(df, _key=composite_key) for df in (stored_df, batch_df)
        )
        candidates_df = bloom_prefilter(*keyed_dfs, "_key").select(
            *self.identity, *self.conditions
        )
        return materialize(candidates_df, "earlier-sightings")
