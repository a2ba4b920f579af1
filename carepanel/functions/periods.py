"""Expressions for parsing the month, quarter and year formats used in publications.

The financial year runs from April to March and is identified by its starting calendar year.
"""

from carepanel.functions.sql import mapped
from carepanel.functions.text import build_keyword_pattern, extract_first_match, matches

# English month names, independent of the system locale.
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# Sentinel for an unparseable financial year, so the affected rows stay visible in the output.
INVALID_YEAR = -999


def _parse_month(text: str, names: tuple[str, ...], ignore_case: bool) -> str:
    if ignore_case:
        text, names = f"lower({text})", tuple(name.lower() for name in names)
    return mapped(text, {name: number for number, name in enumerate(names, 1)})


def parse_month_name(text: str, ignore_case: bool = False) -> str:
    """Convert a full month name to its number, e.g. ``April`` to 4."""
    return _parse_month(text, MONTH_NAMES, ignore_case)


def parse_month_abbreviation(text: str, ignore_case: bool = False) -> str:
    """Convert an abbreviated month name to its number, e.g. ``Apr`` to 4."""
    return _parse_month(text, MONTH_ABBREVIATIONS, ignore_case)


def extract_first_year(text: str) -> str:
    """Extract the first four consecutive digits of a name or title as an integer year."""
    return f"int({extract_first_match(text, '[0-9]{4}')})"


def month_start(text: str) -> str:
    """Parse a string such as ``April 2018`` into the first day of that month."""
    month = parse_month_name(f"substring_index({text}, ' ', 1)")
    is_valid_format = matches(
        text, rf"^{build_keyword_pattern(MONTH_NAMES)} [0-9]{{4}}\z"
    )
    return f"if({is_valid_format}, make_date(int(right({text}, 4)), {month}, 1), NULL)"


def parse_date_or_month(text: str) -> str:
    """Parse a date formatted as ``2018-04-01`` or ``April 2018``."""
    is_iso = matches(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return f"if({is_iso}, try_cast({text} AS DATE), {month_start(text)})"


def financial_quarter(month: str = "month") -> str:
    """Map a month to its financial quarter, from 1 (April to June) to 4 (January to March), or null if invalid."""
    return mapped(
        month, {number: (number - 4) % 12 // 3 + 1 for number in range(1, 13)}
    )


def financial_year(year: str, before_april: str) -> str:
    """The financial year of a period, given its calendar year and whether it ends before April."""
    return f"if({before_april}, {year} - 1, {year})"


def parse_financial_year_start(text: str) -> str:
    """Parse the start year, e.g. 2018 from ``2018-19``, returning ``INVALID_YEAR`` for any other format."""
    is_valid_format = matches(text, r"^[0-9]{4}-[0-9]{2}\z")
    return f"if({is_valid_format}, int(left({text}, 4)), {INVALID_YEAR})"
