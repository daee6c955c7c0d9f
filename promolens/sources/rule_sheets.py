"""Load the two manually maintained sheets that map patterns to products: name and text rules.

Sheets are validated as DataFrames without being collected, so they can be of any size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, monotonically_increasing_id

from promolens.core.blocks import iter_bounded_blocks
from promolens.core.frames import with_columns, union_by_name
from promolens.errors import InputError
from promolens.functions.patterns import (
    JAVA_FLAGS,
    in_python,
    has_repeated_group,
    to_java,
)
from promolens.functions.sql import literal
from promolens.schemas import RULE_COLUMNS, require_columns
from promolens.session import ship_library, run_concurrently
from promolens.sources.sheets import read_sheet
from promolens.sources.tables import is_table, read_location

logger = logging.getLogger(__name__)

# Maximum number of rules sent to the tasks at once. Larger sheets are matched block by block.
RULES_PER_BLOCK = 20_000

_RULE_FIELDS = ("rule_order", "as_typed", "pattern", "model", "fault")
_COMMA_ERROR_EXPR = "if(contains(model, ','), 'comma_in_model', NULL)"


@dataclass(frozen=True)
class RuleSheet:
    """The validated ``rules`` of a sheet whose ``kind`` is ``name`` or ``text``.

    ``pattern`` is the lowercased ``as_typed`` value, and ``fault`` is the validation error, if any.
    Text rules also have a Java ``regex``, which is null if the pattern is evaluated in Python.
    """

    kind: str
    rules: DataFrame

    @property
    def usable(self) -> DataFrame:
        return self.rules.where("fault IS NULL")

    def checked(self) -> "RuleSheet":
        """Return this sheet, raising if any ``rule_order`` is null or duplicated.

        Text rules are prefetched concurrently with the check.
        """
        error_counts = self.rules.selectExpr(
            "count(*) - count(DISTINCT rule_order)", "count(fault)"
        )
        actions = (
            [error_counts.first, self.blocks]
            if self.kind == "text"
            else [error_counts.first]
        )
        (ambiguous_order_count, invalid_count), *_ = run_concurrently(
            self.rules.sparkSession, *actions
        )
        if ambiguous_order_count:
            raise InputError(f"every {self.kind} rule needs a rule_order of its own")
        if invalid_count:
            logger.warning("Ignoring %d unusable %s rules", invalid_count, self.kind)
        return self

    def blocks(self) -> Iterator[list[Row]]:
        """Iterate over valid rules in blocks of up to ``RULES_PER_BLOCK``.

        An empty sheet yields one empty block.
        """
        if len(self._head) <= RULES_PER_BLOCK:
            return iter([self._head])
        num_partitions = self.rules.count() // RULES_PER_BLOCK + 1
        return iter_bounded_blocks(
            self.usable.repartition(num_partitions), "1", RULES_PER_BLOCK
        )

    @cached_property
    def _head(self) -> list[Row]:
        return self.usable.take(RULES_PER_BLOCK + 1)


def get_ignored_rules(*sheets: RuleSheet) -> DataFrame:
    """Return the invalid rules with their ``fault`` and source ``sheet``."""
    return union_by_name(
        [
            sheet.rules.where("fault IS NOT NULL").selectExpr(
                *_RULE_FIELDS, f"{literal(sheet.kind)} AS sheet"
            )
            for sheet in sheets
        ]
    )


def read_rule_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Read a sheet from a table or CSV. A CSV without ``rule_order`` is numbered in file order."""
    if is_table(spark, location):
        return read_location(spark, location)
    sheet = read_sheet(spark, location)
    if "rule_order" in sheet.columns:
        return sheet
    if len(sheet.inputFiles()) > 1:
        raise InputError(
            f"{location} spans several files, so it needs a rule_order column"
        )
    return sheet.withColumn("rule_order", monotonically_increasing_id() + 1)


def judge_name_rules(sheet: DataFrame) -> RuleSheet:
    """Lazily validate rules whose patterns are product codes."""
    return RuleSheet(
        "name",
        with_columns(_select_rule_columns(sheet, "name"), fault=_COMMA_ERROR_EXPR),
    )


def judge_text_rules(sheet: DataFrame) -> RuleSheet:
    """Lazily validate rules whose patterns are regular expressions."""
    ship_library(sheet.sparkSession)
    translation_col = arrow_udf(_spellings, "STRUCT<java: STRING, python: BOOLEAN>")(
        "pattern"
    )
    translated_rules = _select_rule_columns(sheet, "text").select(
        "*", inline(array(translation_col))
    )
    compile_expr = (
        f"try_reflect('java.util.regex.Pattern', 'compile', '{JAVA_FLAGS}' || java)"
    )
    validated_rules = with_columns(
        with_columns(
            translated_rules,
            regex=f"if(java IS NOT NULL AND {compile_expr} IS NOT NULL, java, NULL)",
        ),
        fault=f"coalesce({_COMMA_ERROR_EXPR}, if(python OR regex IS NOT NULL, NULL, 'invalid_pattern'))",
    )
    return RuleSheet("text", validated_rules.select(*_RULE_FIELDS, "regex"))


def load_name_rules(sheet: DataFrame) -> RuleSheet:
    """Like :func:`judge_name_rules`, but raise if any ``rule_order`` is null or duplicated."""
    return judge_name_rules(sheet).checked()


def load_text_rules(sheet: DataFrame) -> RuleSheet:
    """Like :func:`judge_text_rules`, but raise if any ``rule_order`` is null or duplicated."""
    return judge_text_rules(sheet).checked()


def _select_rule_columns(sheet: DataFrame, kind: str) -> DataFrame:
    return require_columns(sheet, RULE_COLUMNS, f"the {kind} rule sheet").selectExpr(
        "try_cast(rule_order AS BIGINT) AS rule_order",
        "coalesce(pattern, '') AS as_typed",
        "lower(coalesce(pattern, '')) AS pattern",
        "coalesce(model, '') AS model",
    )


def _spellings(patterns: pa.Array) -> pa.Array:
    """Return each pattern's Java regex (null if unsafe in Java) and whether Python can run it."""
    source_patterns = patterns.to_pylist()
    java_regexes = [
        None if has_repeated_group(regex) else regex
        for regex in map(to_java, source_patterns)
    ]
    valid_in_python = [in_python(pattern) is not None for pattern in source_patterns]
    columns = [
        pa.array(java_regexes, pa.string()),
        pa.array(valid_in_python, pa.bool_()),
    ]
    return pa.StructArray.from_arrays(columns, ["java", "python"])
