"""Check that each named query with a reference SQL statement returns exactly the same rows.

On the edge-case ("awkward") dataset, queries use the same code paths as at scale: automatic
broadcast joins are disabled, skewed keys are salted, and key filters produce false positives.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from promolens.core import skew
from promolens.queries import catalog
from tests.helpers import DuckDBQueryRunner, to_multiset, executed_plans

QUERIES_WITH_SQL = [
    name for name in catalog.get_named_queries() if name in catalog.statements()
]
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def outcomes(request):
    """Run the selected queries concurrently and return their futures, a SQL runner and plans."""
    spark_fixture = "spark" if request.param == "sample" else "spark_without_broadcast"
    spark, data_dir = map(
        request.getfixturevalue, (spark_fixture, f"{request.param}_dir")
    )

    def run_query(name):
        result_df = catalog.get_named_queries()[name](spark, data_dir)
        return result_df.dtypes, to_multiset(result_df.collect())

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_statement
        and item.callspec.params["outcomes"] == request.param
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, executed_plans(spark) as plans:
        if request.param == "awkward":
            monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
            monkeypatch.setattr(skew, "TINY_INPUT_BYTES", 0)
            monkeypatch.setattr(skew, "FILTER_KEYS_PER_WORD", 24)
        with ThreadPoolExecutor(6) as pool:
            futures = {name: pool.submit(run_query, name) for name in selected_queries}
    return futures, DuckDBQueryRunner(data_dir), plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_statement(outcomes, name):
    futures, sql_runner, _ = outcomes
    expected = sql_runner.result(name)
    actual_dtypes, actual_rows = futures[name].result()
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert actual_rows == to_multiset(expected.fetchall())
    assert actual_rows, "a comparison of no rows shows nothing"


def test_plans_avoid_cross_joins_and_single_partition_shuffles(outcomes):
    """Check every executed plan. Only a global aggregate may shuffle to a single partition."""
    for plan in outcomes[2]:
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython|Pandas", plan)
        assert set(re.findall(r"ArrowEvalPython \[(\w+)", plan)) <= {
            "_spellings",
            "search",
        }
        exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
        assert all(
            re.search(r"Aggregate\(keys?=\[\]", node) for node in exchange_inputs
        ), plan
