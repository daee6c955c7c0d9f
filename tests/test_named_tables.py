"""Test catalog table inputs, custom column mappings and SQL views over the warehouse."""

from datetime import date

import pytest

from promolens.errors import InputError
from promolens.plans.publishing import Publication, publish, rollback_publication
from promolens.plans.warehouse import BRIDGE, create_warehouse, register_views
from promolens.sources.sheets import read_review_sheet
from promolens.sources.store import Store
from tests.helpers import create_df, collect_sorted_rows, table, write_text

DAY = date(2024, 12, 31)
CUSTOM_COLUMN_MAPPING = {"Id": "campaign_key", "Product": "model"}


@pytest.fixture
def session(spark):
    session = spark.newSession()
    product_rows = [("007", " A", 1), ("007", " A", 1), ("008", "", None)]
    create_df(
        session, "Id STRING, Product STRING, note INT", product_rows
    ).createTempView("old_products")
    return session


def test_views_track_publish_and_rollback_and_share_files_across_sessions(
    session, tmp_path
):
    root = str(tmp_path / "warehouse")
    register_views(create_warehouse(session, root))
    assert collect_sorted_rows(session.sql("SELECT * FROM hub")) == []

    staged_df = table(
        session, "staged_campaigns", [{"campaign_key": "1", "clicked": 7}]
    )
    publish(Store(session, root), Publication(DAY, (3, 4)), staged_df)
    join_query = (
        "SELECT hub.clicked, snapshot_date FROM hub JOIN snapshots USING (campaign_key)"
    )
    assert collect_sorted_rows(session.sql(join_query)) == [(7, DAY)]

    files_before = set(tmp_path.rglob("*"))
    other_session = session.newSession()
    register_views(Store(other_session, root), prefix="crm_")
    assert collect_sorted_rows(other_session.sql("SELECT clicked FROM crm_hub")) == [
        (7,)
    ]
    assert set(tmp_path.rglob("*")) == files_before

    rollback_publication(Store(session, root))
    assert collect_sorted_rows(other_session.sql("SELECT clicked FROM crm_hub")) == []


def test_catalog_table_is_imported_with_mapped_columns_and_unchanged_rows(
    session, tmp_path
):
    warehouse = create_warehouse(
        session,
        str(tmp_path),
        {BRIDGE: "old_products"},
        {BRIDGE: CUSTOM_COLUMN_MAPPING},
    )
    assert warehouse.read(BRIDGE).columns == ["campaign_key", "model", "note"]
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == collect_sorted_rows(
        session.table("old_products")
    )


@pytest.mark.parametrize(
    ("mapping", "complaint"),
    [
        ({"Id": "campaign_key"}, "lacks required columns: model"),
        ({**CUSTOM_COLUMN_MAPPING, "Gone": "other"}, "lacks required columns: Gone"),
        ({**CUSTOM_COLUMN_MAPPING, "note": "Model"}, "would be named model"),
    ],
)
def test_invalid_column_mapping_fails_before_any_write(
    session, tmp_path, mapping, complaint
):
    source_tables = {"review_sheet": "old_products", BRIDGE: "old_products"}
    column_mappings = {
        "review_sheet": {**CUSTOM_COLUMN_MAPPING, "note": "all_models"},
        BRIDGE: mapping,
    }
    with pytest.raises(InputError, match=complaint):
        create_warehouse(session, str(tmp_path), source_tables, column_mappings)
    assert not any(tmp_path.iterdir())


def test_review_sheet_supports_custom_headers(spark, tmp_path):
    path = write_text(
        tmp_path / "sheet.csv", "Id,Product,All_Models\n00007,Ring,Ring\n"
    )
    assert collect_sorted_rows(
        read_review_sheet(spark, path, CUSTOM_COLUMN_MAPPING)
    ) == [("00007", "Ring", "Ring")]
