"""Read CSV report exports from a folder in splits, so that files of any size are supported.

Quoted fields can contain newlines, so a split cannot tell on its own whether it starts inside one.
Each split therefore tracks the quote state for both cases. A second pass over one summary row per
split then resolves the actual starting state and the number of preceding records.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from promolens.core.frames import (
    aggregate,
    create_literal_df,
    with_columns,
    union_by_name,
)
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join
from promolens.functions.sql import literal
from promolens.sources.files import (
    NO_CHECKSUM_OPTIONS,
    FileSystem,
    relative_file_path_expr,
)
from promolens.sources.report_csv import (
    PREAMBLE_LINES,
    QUOTED_RUNS_PATTERN,
    ReportFiles,
)

CSV_FILE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[cC][sS][vV]",
    **NO_CHECKSUM_OPTIONS,
}

# A file's run date is the name of its top-level folder, such as 2024-12-31.
RUN_DATE_EXPR = r"try_cast(regexp_extract(file_path, r'\A(\d{4}-\d\d-\d\d)/') AS DATE)"

_ENDS_INSIDE_QUOTES_PATTERN = literal(
    rf'\A(?:{QUOTED_RUNS_PATTERN}(?!")[^,]*+,)*+{QUOTED_RUNS_PATTERN}"'
)
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)[_.]")
_SPLIT_KEY = ("file_path", "split_start")


def read_report_folder(spark: SparkSession, location: str) -> ReportFiles:
    """Read a single CSV file, or all CSV files under a folder recursively.

    Every file appears in the result. Empty files are reported as ``no_header``. Spark skips names
    starting with ``_`` or ``.``, such as in-progress files, so those are reported as ``hidden_name``.
    """
    lines = materialize(_read_lines(spark, location), "report-text")
    header_expr = (
        f"max(if(split_start = 0 AND line_no = {PREAMBLE_LINES + 1}, line, NULL))"
    )
    file_headers = aggregate(lines, ["file_path"], header_line=header_expr)
    unread_files = _list_csv_files(spark, location).join(
        file_headers, "file_path", "left_anti"
    )
    files = with_columns(
        union_by_name([file_headers, unread_files]), run_date=RUN_DATE_EXPR
    )
    records = _merge_lines_into_records(lines.where("in_body"))

    def join_records(readable_files: DataFrame) -> DataFrame:
        return lookup_join(records, readable_files, "file_path", hot_keys_from=lines)

    return ReportFiles(files, join_records)


def _list_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """List all CSV files, with the ``skipped`` reason to report if a file yields no lines."""
    csv_files = [
        {
            "file_path": path,
            "skipped": (
                "hidden_name" if size and _HIDDEN_PATH_PATTERN.search(path) else None
            ),
        }
        for path, size in FileSystem(spark, location).walk(location)
        if path.lower().endswith(".csv")
    ]
    return create_literal_df(spark, csv_files, "file_path STRING, skipped STRING")


def _propagate_quote_state(
    transitions: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Propagate the quote state through the ordered rows of each window partition.

    ``from_outside`` and ``from_inside`` say whether a row ends inside quotes, given the state it
    starts in. The added ``if_outside`` and ``if_inside`` say whether it starts inside quotes, given
    the state its partition starts in. Each row preserves, toggles or resets the state.
    """
    preceding_window = f"""OVER (PARTITION BY {", ".join(partition_cols)} ORDER BY {order_col}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_parity = with_columns(
        transitions,
        flipped=f"(count_if(from_outside > from_inside) {preceding_window}) & 1 = 1",
    )
    last_reset_expr = (
        "last(if(from_outside = from_inside, from_outside != flipped, NULL), true)"
    )
    return with_columns(
        with_columns(with_parity, fixed=f"{last_reset_expr} {preceding_window}"),
        if_outside="coalesce(fixed, false) != flipped",
        if_inside="coalesce(fixed, true) != flipped",
    ).drop("flipped", "fixed")


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    lines = (
        spark.read.options(**CSV_FILE_OPTIONS)
        .text(location, lineSep="\n")
        .selectExpr(
            f"{relative_file_path_expr(spark, location)} AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS line_id",
            "value AS line",
        )
    )
    split_window = f"OVER (PARTITION BY {', '.join(_SPLIT_KEY)} ORDER BY line_id)"
    in_body = f"(split_start > 0 OR line_no > {PREAMBLE_LINES + 1})"
    transitions = with_columns(
        with_columns(lines, line_no=f"row_number() {split_window}"),
        in_body=in_body,
        blank=r"line RLIKE r'\A *\r?\z'",
        from_outside=f"{in_body} AND line RLIKE {_ENDS_INSIDE_QUOTES_PATTERN}",
        from_inside=f"""{in_body} AND concat('"', line) RLIKE {_ENDS_INSIDE_QUOTES_PATTERN}""",
    )
    return _propagate_quote_state(transitions, _SPLIT_KEY, "line_id").drop("line_id")


def _merge_lines_into_records(lines: DataFrame) -> DataFrame:
    splits = aggregate(
        lines,
        _SPLIT_KEY,
        from_outside="max_by(if(if_outside, from_inside, from_outside), line_no)",
        from_inside="max_by(if(if_inside, from_inside, from_outside), line_no)",
        records_from_outside="count_if(NOT (if_outside OR blank))",
        records_from_inside="count_if(NOT (if_inside OR blank))",
    )
    record_count_expr = "if(if_outside, records_from_inside, records_from_outside)"
    split_states = _propagate_quote_state(
        splits, ["file_path"], "split_start"
    ).selectExpr(
        *_SPLIT_KEY,
        "if_outside AS starts_inside",
        f"sum({record_count_expr}) OVER (PARTITION BY file_path ORDER BY split_start) - {record_count_expr} AS earlier",
    )
    resolved_lines = with_columns(
        lines.join(split_states, list(_SPLIT_KEY)),
        continues="if(starts_inside, if_inside, if_outside)",
    )
    running_window = f"OVER (PARTITION BY {', '.join(_SPLIT_KEY)} ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    numbered_lines = with_columns(
        resolved_lines.where("continues OR NOT blank"),
        record_no=f"earlier + count_if(NOT continues) {running_window}",
    )
    sorted_lines_expr = "sort_array(collect_list(struct(split_start, line_no, line)))"
    record_expr = rf"concat_ws('\n', {sorted_lines_expr}.line)"
    return aggregate(numbered_lines, ["file_path", "record_no"], record=record_expr)
