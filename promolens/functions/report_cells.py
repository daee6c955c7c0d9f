"""SQL expressions for validating and parsing individual cells of the campaign report."""

from collections.abc import Mapping

from promolens.functions.sql import literal, literal_list

# Tokens that report exports use for missing values.
MISSING_VALUE_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# E-mail title replacements, applied in order: the mail-merge placeholder, then two QC tag variants.
TITLE_REPLACEMENTS = (
    (r"\|[^\n]*\|", "First Name"),
    (r"(?U)\[QC\]\s*", ""),
    (r"(?U)QC\]\s*", ""),
)

# Replacements that convert a lowercased header to a column name.
HEADER_REPLACEMENTS = ((" ", "_"), ("/", "_"), ("(2)", "_2"))


def normalize_header_expr(header: str) -> str:
    """The column name for a heading such as ``Opened/Displayed`` or ``Campaign Name(2)``."""
    name = f"lower({header})"
    for old, new in HEADER_REPLACEMENTS:
        name = f"replace({name}, {literal(old)}, {literal(new)})"
    return name


def normalize_header(header: str) -> str:
    """Python equivalent of :func:`normalize_header_expr` for headers known before query time."""
    name = header.lower()
    for old, new in HEADER_REPLACEMENTS:
        name = name.replace(old, new)
    return name


def null_if_missing(cell: str) -> str:
    """Replace missing-value tokens with null."""
    return f"if({cell} IN ({literal_list(MISSING_VALUE_TOKENS)}), NULL, {cell})"


def to_market_code(market: str, codes: Mapping[str, str]) -> str:
    """Map a country name to its code by exact match, leaving other values unchanged."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(code)}" for name, code in codes.items()
    )
    return f"CASE {market} {cases} ELSE {market} END" if codes else market


def strip_float_suffix(cell: str) -> str:
    """Strip the ``.0`` suffix that spreadsheets append to integers."""
    return f"if(endswith({cell}, '.0'), left({cell}, length({cell}) - 2), {cell})"


def normalize_id(cell: str) -> str:
    """Strip the float suffix from an ID, and its leading zeros if it is numeric."""
    return rf"regexp_replace({strip_float_suffix(cell)}, r'\A0+(?=[0-9]+\z)', '')"


def parse_compact_date(cell: str) -> str:
    """Parse a ``YYYYMMDD`` cell as a date, returning null if it is invalid."""
    iso_date = (
        f"concat_ws('-', left({cell}, 4), substr({cell}, 5, 2), substr({cell}, 7, 2))"
    )
    is_well_formed = rf"{cell} RLIKE r'\A(?!0000)[0-9]{{8}}(\.0)?\z'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({iso_date} AS DATE) END"


def is_valid_counter(cell: str) -> str:
    """Check that the cell is an integer that fits a BIGINT, ignoring thousands separators."""
    return rf"(replace({cell}, ',', '') RLIKE r'\A *[+-]?[0-9]{{1,18}} *\z')"


def parse_counter(cell: str) -> str:
    """Parse a counter such as ``12,345`` as a BIGINT. Missing values default to 0."""
    return f"coalesce(try_cast(replace({cell}, ',', '') AS BIGINT), 0)"


def clean_title(title: str) -> str:
    """Replace mail-merge placeholders and strip QC tags in an e-mail title."""
    for pattern, replacement in TITLE_REPLACEMENTS:
        title = f"regexp_replace({title}, {literal(pattern)}, {literal(replacement)})"
    return title
