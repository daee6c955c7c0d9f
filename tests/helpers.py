"""Helpers for building test tables and comparing results."""

import csv
import io
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promolens.queries import catalog
from promolens.schemas import REPORT_COLUMNS, TABLE_COLUMNS, get_table_schema
from promolens.sources.rule_sheets import load_name_rules, load_text_rules


def _to_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts. Missing values default to null."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def table(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, get_table_schema(table_name), rows)


def write_table(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(get_table_schema(table_name), rows), path)
    return str(path)


def report(spark, *lines):
    """Create a campaign report in which each line overrides valid, distinct default values."""
    rows = [
        {
            "src_order": line_no,
            "campaign_id": str(line_no),
            "campaign": "C_promo",
            **line,
        }
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, "campaign_report", rows)


def name_rules(spark, *rules):
    rows = [(rule_no, *rule) for rule_no, rule in enumerate(rules, 1)]
    return load_name_rules(table(spark, "name_rules", rows))


def text_rules(spark, *rules):
    rows = [(rule_no, *rule) for rule_no, rule in enumerate(rules, 1)]
    return load_text_rules(table(spark, "text_rules", rows))


def build_export_text(records, columns=REPORT_COLUMNS, line_terminator="\n"):
    """Build a raw CSV report export from dicts. String records are written verbatim."""
    header_overrides = {
        "opened_displayed": "Opened/Displayed",
        "campaign_name_2": "Campaign Name(2)",
    }
    buffer = io.StringIO()
    buffer.write(
        line_terminator.join(["\ufeffResults", "", 'Scope,"all', ",,,", "", ""])
    )
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(
        header_overrides.get(name, name.replace("_", " ").title()) for name in columns
    )
    for record in records:
        if isinstance(record, str):
            buffer.write(record + line_terminator)
        else:
            writer.writerow(record.get(name) for name in columns)
    return buffer.getvalue()


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_physical_plan(df):
    """Return the DataFrame's current physical plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def executed_plans(spark):
    """Yield a list, filled on exit with the final plan of every action in the block, including writes."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(300_000)
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    initial_count = list_executions().size()
    plans = []
    yield plans
    new_executions = list_executions().drop(initial_count).iterator()
    while new_executions.hasNext():
        plans.append(
            new_executions.next()
            .physicalPlanDescription()
            .split("== Initial Plan ==")[0]
        )


class DuckDBQueryRunner:
    """Runs each query's reference SQL in DuckDB against a data directory and caches the results."""

    def __init__(self, data_dir):
        self.connection = duckdb.connect()
        for table_name in TABLE_COLUMNS:
            self.connection.read_parquet(
                f"{data_dir}/{table_name}.parquet"
            ).create_view(table_name)

    def result(self, query_name):
        for statement_name in [*catalog.statements_behind(query_name), query_name]:
            statement = catalog.statements()[statement_name]
            self.connection.sql(
                f"CREATE TABLE IF NOT EXISTS {statement_name} AS {statement}"
            )
        return self.connection.table(query_name)
