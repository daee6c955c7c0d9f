"""Split a table of patterns or lookup keys into blocks that are small enough to broadcast."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row


def iter_bounded_blocks(
    df: DataFrame, cost_expr: str, max_cost: int
) -> Iterator[list[Row]]:
    """Yield all rows in blocks whose sum of the SQL ``cost_expr`` is at most ``max_cost``.

    A row that exceeds the limit by itself gets its own block. Rows are fetched one partition at a
    time in the order of ``df``, so the full table is never collected to the driver.
    """
    block, block_cost = [], 0
    for row, row_cost in df.selectExpr("struct(*)", cost_expr).toLocalIterator():
        if block and block_cost + row_cost > max_cost:
            yield block
            block, block_cost = [], 0
        block.append(row)
        block_cost += row_cost
    if block:
        yield block
