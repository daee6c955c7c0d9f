"""Translate rule sheet regular expressions to the Java regex dialect that Spark uses.

Java matches repeated groups recursively, so a long text can overflow the stack and crash the
executor. Rules with repeated groups, and rules that only Python can parse, run in Python instead.
"""

import re
import unicodedata
import warnings
from functools import lru_cache

import regex as perl_style

# Enable Unicode character classes and treat only LF as a line terminator.
JAVA_FLAGS = "(?Ud)"

_REGEX_TOKEN = re.compile(
    r"""
      (?P<same>      \\[xp]\{[^}]*\} | \\. | \{\d+,?\d*\} )
    | (?P<opening>   \[\^?+ ) (?P<members> \]?+ (?: \\. | [^\]\\] )* ) \]
    | (?P<comment>   \(\?\#[^)]*\) )
    | \{ (?P<up_to>  ,\d*\} )?
    """,
    re.VERBOSE | re.DOTALL,
)
_CLASS_OPERATOR = re.compile(r"(\\.)|([\[\]&])", re.DOTALL)
_LEADING_LITERAL = re.compile(r"(?:[^\\.^$*+?()\[{|](?![*?{]))*")
_VERBOSE_FLAG = re.compile(r"\(\?[a-z]*x[a-z]*\)")
_REPEATED_GROUP = re.compile(r"\)(?:\s|#.*)*[*+{]")

# Java lookbehind only steps by code point if the pattern contains a character above U+FFFF.
_WORD_CHARACTER = "[\\p{L}\\p{N}\N{MATHEMATICAL BOLD SMALL A}]"


def _to_java_syntax(construct: re.Match) -> str:
    if construct["same"]:
        return construct["same"]
    if construct["opening"]:
        members = _CLASS_OPERATOR.sub(
            lambda m: m[1] or "\\" + m[2], construct["members"]
        )
        return f"{construct['opening']}{members}]"
    if construct["comment"]:
        return ""
    return "{0" + construct["up_to"] if construct["up_to"] else r"\{"


def to_java(pattern: str) -> str:
    """Translate regex syntax that Java interprets differently from Python and Perl.

    Handles ``{,n}``, literal braces, ``[`` and ``&`` inside a character class, and comments.
    The result is safe to embed in a group.
    """
    translated = _REGEX_TOKEN.sub(_to_java_syntax, pattern)
    return translated + "(?x)\n" if _VERBOSE_FLAG.search(translated) else translated


def literal_prefix(regex: str) -> str:
    """Return the literal prefix of every match, or ``''`` if it is not trivial to determine."""
    return "" if "|" in regex else _LEADING_LITERAL.match(regex.removeprefix(r"\b"))[0]


def anchor_at_word_start(regex: str) -> str:
    """Restrict the Java ``regex`` to matches that are not preceded by a letter or number.

    The lookbehind goes after the literal prefix so that Java can still use its fast prefix search.
    """
    prefix = literal_prefix(regex) if not regex.startswith(r"\b") else ""
    if regex.startswith("+", len(prefix)):
        prefix = prefix[:-1]
    return f"{prefix}(?<!{_WORD_CHARACTER}{prefix})(?:{regex[len(prefix) :]})"


def has_repeated_group(regex: str) -> bool:
    """Return whether Java may recurse on each repetition. Ambiguous patterns return True."""
    return bool(_REPEATED_GROUP.search(regex))


@lru_cache(maxsize=4096)
def in_python(pattern: str) -> re.Pattern | perl_style.Pattern | None:
    """Compile the pattern, or return None. Falls back to Perl syntax if it is unsafe in Java."""
    for engine in (re, perl_style) if has_repeated_group(to_java(pattern)) else (re,):
        try:
            with warnings.catch_warnings(action="ignore"):
                return engine.compile(pattern)
        except (engine.error, OverflowError, RecursionError, ValueError):
            continue
    return None


def find_first_match(pattern: str, text: str, word_start: bool = False) -> int | None:
    """Return the offset of the first match of ``pattern`` using Python's engine, or None.

    With ``word_start``, matches preceded by a letter or number are skipped.
    """
    position = 0
    while position <= len(text) and (
        match := in_python(pattern).search(text, position)
    ):
        start = match.start()
        if not (
            word_start and start and unicodedata.category(text[start - 1])[0] in "LN"
        ):
            return start
        position = start + 1
    return None
