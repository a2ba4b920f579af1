"""Matching, cleaning and converting text. Patterns are Java regular expressions."""

import re
from collections.abc import Iterable

from carepanel.functions.sql import literal

_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def matches(text: str, pattern: str) -> str:
    """Check whether the pattern matches anywhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def build_keyword_pattern(keywords: Iterable[str], ignore_case: bool = False) -> str:
    """Build a regex that matches any of the keywords literally."""
    return f"(?{'i' if ignore_case else ''}:{'|'.join(map(re.escape, keywords))})"


def contains_any(text: str, keywords: Iterable[str], ignore_case: bool = False) -> str:
    """Check whether the text contains any of the keywords."""
    return matches(text, build_keyword_pattern(keywords, ignore_case))


def contains_none(text: str, keywords: Iterable[str], ignore_case: bool = False) -> str:
    """Whether the text contains none of the words; true for null text."""
    return f"({contains_any(text, keywords, ignore_case)} IS NOT TRUE)"


def ends_with_any(text: str, suffixes: Iterable[str], ignore_case: bool = False) -> str:
    """Check whether the text ends with any of the suffixes."""
    return matches(text, build_keyword_pattern(suffixes, ignore_case) + r"\z")


def extract_first_match(text: str, pattern: str, group: int = 0) -> str:
    """Extract the first match of the pattern or one of its capture groups, or null if there is none."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def replace_matches(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every match of the pattern in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return replace_matches(text, r"(?U)^\s++|(?<!\s)\s++\z")


def squished(text: str) -> str:
    """Trim the text and collapse each run of whitespace, including line breaks, into one space."""
    return "trim(" + replace_matches(text, r"(?U)\s+", " ") + ")"


def digits(text: str, length: int | None = None) -> str:
    """Parse an all-digit string as an int, requiring exactly ``length`` digits if given. Other input yields null."""
    pattern = rf"^[0-9]{{{length or '1,'}}}\z"
    return f"if({matches(text, pattern)}, try_cast({text} AS INT), NULL)"


def parse_bigint(text: str) -> str:
    """Parse the text as a bigint, returning null for decimals and any other non-integer input."""
    return f"if({matches(text, _INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def parse_double(text: str) -> str:
    """Parse the text as a double, returning null for non-numeric input, including ``NaN`` and ``Infinity``."""
    return f"if({matches(text, _DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def extract_last_segment(path: str) -> str:
    """Extract the last segment of a path or URL without decoding it."""
    return f"substring_index({path}, '/', -1)"


def extension(file_name: str) -> str:
    """Extract the file extension after the last dot, or null if there is none."""
    return extract_first_match(file_name, r"\.([^.]*)\z", 1)
