"""SQL expressions for e-mail texts and their file paths."""

_CREATIVE_PATH_PATTERN = r"r'\A([A-Za-z0-9]+)/([A-Za-z0-9]+)\.txt\z'"


def normalize_text(text: str, delete_cr: bool = False) -> str:
    """Lowercase the text and convert line endings to LF. ``delete_cr`` drops lone CRs instead."""
    if delete_cr:
        return rf"lower(replace({text}, '\r', ''))"
    return rf"lower(replace(replace({text}, '\r\n', '\n'), '\r', '\n'))"


def extract_path_folder(path: str) -> str:
    """Extract ``FOLDER`` from a ``FOLDER/KEY.txt`` path, or null for any other format."""
    return f"nullif(regexp_extract({path}, {_CREATIVE_PATH_PATTERN}, 1), '')"


def extract_path_key(path: str) -> str:
    """Extract ``KEY`` from a ``FOLDER/KEY.txt`` path, or null for any other format."""
    return f"nullif(regexp_extract({path}, {_CREATIVE_PATH_PATTERN}, 2), '')"


def word_ngrams(text: str, n: int) -> str:
    """Extract overlapping word n-grams in order. Words must be joined by one space or hyphen."""
    word_char = r"[\p{L}\p{M}\p{N}]"
    pattern = rf"(?<!{word_char})(?=({word_char}++(?:[ -]{word_char}++){{{n - 1}}})){word_char}++"
    return f"regexp_extract_all({text}, r'{pattern}', 1)"
