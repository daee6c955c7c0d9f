"""Helpers for running vectorized functions over DataFrame text in size-limited row slices."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promolens.llm.rows import TEXT
from promolens.llm.words import SLICE_BYTES, iter_row_slices
from promolens.session import ship_library

BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Sequence[Sequence]
"""Return type of task functions: one list, NumPy array or Arrow array per output column."""


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and limit the Arrow batch size unless already configured.

    Spark's default limit allows document batches of tens of megabytes. Each task holds several
    copies of a batch off-heap, and executors do not release that memory.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    prepare_workers(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _table_to_batch(table: pa.Table) -> pa.RecordBatch:
    arrays = [column.combine_chunks() for column in table.columns]
    return pa.RecordBatch.from_arrays(arrays, names=table.column_names)


def apply_text_udf(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct column that applies ``func`` to the text of ``df`` and any ``extra_columns``.

    The UDF is wrapped in a single-row ``explode`` so that filtering on the result does not
    evaluate it again.
    """
    arrow_schema = _arrow_schema(df, schema)

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_row_slices(arrays[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return explode(
        F.array(
            arrow_udf(apply_to_arrays, f"STRUCT<{schema}>")(expr(TEXT), *extra_columns)
        )
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map ``func`` over row slices of ``df``, which must have a ``text`` column."""
    arrow_schema = _arrow_schema(df, schema)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(apply_to_batches, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the groups of ``df``. The caller must limit the size of each group."""
    arrow_schema = _arrow_schema(df, schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(func(_table_to_batch(group)), arrow_schema)]
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)
