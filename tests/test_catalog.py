import re
from pathlib import Path

from promolens.queries import catalog


def test_docs_list_exactly_the_named_queries():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)` \|", markdown)) == sorted(
        catalog.get_named_queries()
    )


def test_every_sql_statement_is_used_by_a_query():
    sql_query_names = catalog.get_named_queries().keys() & catalog.statements().keys()
    assert sql_query_names.union(
        *map(catalog.statements_behind, sql_query_names)
    ) == set(catalog.statements())
