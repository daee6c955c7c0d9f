"""Parser for raw report CSV files, each consisting of a preamble, its own header and records.

Spark's CSV source cannot skip a preamble, handle a different header in each file, or expose a
record's position in its file, which determines the line kept when deduplicating a campaign. The
text is therefore parsed with built-in SQL functions instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from promolens.core.frames import with_columns_evaluated_once
from promolens.core.scratch import materialize
from promolens.functions.report_cells import normalize_header_expr, null_if_missing
from promolens.functions.sql import literal, literal_list, quote_identifier
from promolens.schemas import REPORT_COLUMNS

PREAMBLE_LINES = 5
FILE_COLUMNS = ("file_path", "run_date")

# An escaped quote ("") matches as two adjacent quoted runs. Quotes in unquoted cells are literal.
QUOTED_RUNS_PATTERN = '(?:"[^"]*+")*+'
_CELL_PATTERN = rf"{QUOTED_RUNS_PATTERN}[^,\n]*+"
_CELL_AND_COMMA_PATTERN = f"({_CELL_PATTERN}),"
_RECORD_PATTERN = rf"(?! *+\r?(?:\n|\z))({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)\n?"

_RECORDS_EXPR = f"regexp_extract_all(body, {literal(_RECORD_PATTERN)}, 1)"
_REQUIRED_COLUMNS_EXPR = f"array({literal_list(REPORT_COLUMNS)})"
_MISSING_COLUMNS_EXPR = f"array_except({_REQUIRED_COLUMNS_EXPR}, header)"
_EXTRA_COLUMNS_EXPR = (
    f"array_remove(array_except(header, {_REQUIRED_COLUMNS_EXPR}), '')"
)
_STATUS_EXPR = f"""coalesce(skipped, CASE size({_MISSING_COLUMNS_EXPR})
    WHEN 0 THEN 'ok' WHEN {len(REPORT_COLUMNS)} THEN 'no_header' ELSE 'missing_columns' END)"""


def _split_cells_expr(record_expr: str) -> str:
    terminated_expr = rf"concat(regexp_replace({record_expr}, r'\r\z', ''), ',')"
    raw_cells_expr = (
        f"regexp_extract_all({terminated_expr}, {literal(_CELL_AND_COMMA_PATTERN)}, 1)"
    )
    unquoted_expr = """replace(substr(raw, 2, length(raw) - 2), '""', '"')"""
    return f"""transform({raw_cells_expr}, raw -> if(startswith(raw, '"'), {unquoted_expr}, raw))"""


def _column_list_expr(names_expr: str) -> str:
    joined_expr = f"nullif(array_join(sort_array({names_expr}), ','), '')"
    return f"if(status IN ('ok', 'missing_columns'), {joined_expr}, NULL)"


_HEADER_CHECK_EXPRS = (
    "status",
    f"{_column_list_expr(_MISSING_COLUMNS_EXPR)} AS missing_columns",
    f"{_column_list_expr(_EXTRA_COLUMNS_EXPR)} AS extra_columns",
)


@dataclass(frozen=True)
class ReportFiles:
    """A set of report files, independent of where their contents are stored.

    ``files`` has one row per file with ``file_path``, ``run_date``, ``header_line`` and
    ``skipped`` (the reason, if the file was never opened). ``with_records`` expands those rows to
    one row per record, adding ``record`` and ``record_no``.
    """

    files: DataFrame
    with_records: Callable[[DataFrame], DataFrame]

    def where(self, condition: str) -> "ReportFiles":
        """Filter the files by a SQL condition."""
        return replace(self, files=self.files.where(condition))

    def headers(self) -> DataFrame:
        """Return the files with their parsed ``header`` and its validation ``status``."""
        header_cells_expr = _split_cells_expr("coalesce(header_line, '')")
        headers_df = with_columns_evaluated_once(
            self.files,
            header=f"transform({header_cells_expr}, h -> {normalize_header_expr('h')})",
        )
        return headers_df.selectExpr("*", f"{_STATUS_EXPR} AS status")

    def unreadable(self) -> DataFrame:
        """Return the files that cannot be loaded, with the reason for each."""
        return (
            self.headers()
            .where("status != 'ok'")
            .selectExpr(*FILE_COLUMNS, *_HEADER_CHECK_EXPRS)
        )

    def unknown_columns(self) -> list[str]:
        """Return the header columns of readable files that are not in the report schema."""
        readable_df = self.headers().where("status = 'ok'")
        extra_columns_df = readable_df.selectExpr(
            f"explode({_EXTRA_COLUMNS_EXPR})"
        ).distinct()
        extra_columns = {name for (name,) in extra_columns_df.collect()}
        return sorted(extra_columns - {*FILE_COLUMNS, "record_no", "src_order"})

    def lines(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return one row of string cells per record.

        ``src_order`` is a struct of the file path and record number.
        """
        return self._lines(self.headers().where("status = 'ok'"), extra_columns)

    def _lines(
        self,
        headers_df: DataFrame,
        extra_columns: Sequence[str],
        *passthrough_exprs: str,
    ) -> DataFrame:
        columns = (*REPORT_COLUMNS, *extra_columns)
        column_indices_expr = f"transform(array({literal_list(columns)}), c -> int(array_position(header, c)) - 1)"
        records_df = self.with_records(
            headers_df.selectExpr("*", f"{column_indices_expr} AS places")
        )
        cells_expr = f"transform({_split_cells_expr('record')}, cell -> {null_if_missing('cell')})"
        return with_columns_evaluated_once(records_df, cells=cells_expr).selectExpr(
            *FILE_COLUMNS,
            "record_no",
            "struct(file_path, record_no) AS src_order",
            *(
                f"get(cells, places[{i}]) AS {quote_identifier(name)}"
                for i, name in enumerate(columns)
            ),
            *passthrough_exprs,
        )


def parse_report_contents(files_df: DataFrame) -> ReportFiles:
    """Parse reports from a batch or streaming DataFrame with one whole file per ``content`` value.

    Only record splitting is done per file. The records are then repartitioned so that a single
    large file does not skew the remaining work.
    """

    def explode_records(headers_df: DataFrame) -> DataFrame:
        # Emit one empty placeholder record for an unreadable file so the explode keeps its row.
        records_expr = f"if(status = 'ok', {_RECORDS_EXPR}, array(''))"
        records_df = headers_df.selectExpr(
            "*", f"posexplode({records_expr}) AS (index, record)"
        )
        numbered_df = records_df.selectExpr("*", "bigint(index + 1) AS record_no")
        return numbered_df.repartition("file_path", "record_no")

    split_files_df = with_columns_evaluated_once(
        files_df, parts=rf"split(content, '\n', {PREAMBLE_LINES + 2})"
    ).selectExpr(
        *FILE_COLUMNS,
        f"get(parts, {PREAMBLE_LINES}) AS header_line",
        f"coalesce(get(parts, {PREAMBLE_LINES + 1}), '') AS body",
        "string(NULL) AS skipped",
    )
    return ReportFiles(split_files_df, explode_records)


def parse_single_pass(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines and unreadable files from :func:`parse_report_contents` in a single scan."""
    report_files = parse_report_contents(files_df)
    parsed_df = materialize(
        report_files._lines(report_files.headers(), (), *_HEADER_CHECK_EXPRS),
        "report-lines",
    )
    header_check_columns = parsed_df.columns[-len(_HEADER_CHECK_EXPRS) :]
    unreadable_df = parsed_df.where("status != 'ok'").select(
        *FILE_COLUMNS, *header_check_columns
    )
    return parsed_df.where("status = 'ok'").drop(*header_check_columns), unreadable_df


def validate_report_contents(files_df: DataFrame) -> DataFrame:
    """Return each file's header status, missing and extra columns, and record count."""
    record_count_expr = (
        f"bigint(if(status = 'ok', size({_RECORDS_EXPR}), 0)) AS records"
    )
    return (
        parse_report_contents(files_df)
        .headers()
        .selectExpr(*FILE_COLUMNS, *_HEADER_CHECK_EXPRS, record_count_expr)
    )
