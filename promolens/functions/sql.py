"""Helpers for safely embedding Python values and column names in Spark SQL strings."""

import json
from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | date | datetime) -> str:
    """Format ``value`` as a SQL literal. A datetime becomes a ``TIMESTAMP_NTZ``."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal_list(values: Iterable[str]) -> str:
    """Format values as comma-separated literals for an ``IN`` list or an array."""
    return ", ".join(map(literal, values))


def complex_literal(value: list | dict, data_type: str) -> str:
    """Encode nested lists and dicts as one literal, which Spark parses once at planning time."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Build a predicate that checks whether ``text`` contains any of ``substrings``."""
    conditions = [f"contains({text}, {literal(substring)})" for substring in substrings]
    return f"({' OR '.join(conditions) or 'false'})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or null if the denominator is not positive."""
    return f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} END"
