"""Sums, means and ratios with explicit null handling.

Activity counts use a lenient sum: a provider that didn't report contributes zero. Populations
and spend use a strict sum, because a partial total could be mistaken for a complete one.
"""

from collections.abc import Sequence


def safe_divide(numerator: str = "numerator", denominator: str = "denominator") -> str:
    """Divide two expressions, returning null if either is null or the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def plain_sum(value: str) -> str:
    """Sum a group's non-null values, returning null if there are none."""
    return f"sum({value})"


def lenient_sum(value: str) -> str:
    """Sum a group's values, treating nulls as 0 so the result is never null."""
    return f"coalesce(sum({value}), 0)"


def strict_sum(value: str, where: str | None = None) -> str:
    """Sum a group's values over the rows matching ``where``, returning null if any of them is null."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"if(bool_or(isnull({value})){filter_clause}, NULL, sum({value}){filter_clause})"


def strict_mean(value: str) -> str:
    """Average a group's values, returning null if any of them is null."""
    return f"if(bool_or(isnull({value})), NULL, avg({value}))"


def row_sum(columns: Sequence[str]) -> str:
    """Sum columns row-wise, returning null if any of them is null.

    The additions form a balanced tree, which keeps the expression shallow for very wide tables.
    """
    if len(columns) == 1:
        return columns[0]
    middle = len(columns) // 2
    return f"({row_sum(columns[:middle])} + {row_sum(columns[middle:])})"


def differs_beyond_tolerance(left: str, right: str, tolerance: float = 1e-9) -> str:
    """Check whether exactly one side is null or the values differ by more than a relative tolerance."""
    exceeds_tolerance = (
        f"abs({left} - {right}) > {tolerance!r} * greatest(abs({left}), abs({right}))"
    )
    return f"coalesce({exceeds_tolerance}, isnull({left}) != isnull({right}))"
