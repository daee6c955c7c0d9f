from types import SimpleNamespace

import pytest

from promolens.core import scratch
from promolens.errors import ConcurrentWriteError, InputError
from promolens.sources.store import Store
from tests.helpers import collect_sorted_rows


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        store.save({"a": spark.range(5), "b": failing_df})
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read("a")) == [(0,)]


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save({"a": spark.range(2)})
    snapshot_df = store.read("a")
    store.save({"a": snapshot_df.selectExpr("id + 10 AS id")})
    assert collect_sorted_rows(store.read("a")) == [(10,), (11,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_append_supports_schema_evolution(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_df in (spark.range(1), spark.range(1, 2).selectExpr("'x' AS note", "id")):
        store.commit(append={"a": store.write("a", batch_df)})
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read("a")) == [
        (0, None),
        (1, "x"),
    ]
    with pytest.raises(InputError, match="has no table b"):
        store.read("b")


def test_store_opens_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    for version in range(1, 11):
        Store(spark, str(tmp_path)).commit(notes={"number": version})
        assert Store(spark, str(tmp_path)).notes == {"number": version}
    with pytest.raises(ConcurrentWriteError):
        stale_store.commit(notes={"number": 0})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
