"""Roll up ratio facts from days to months, quarters and years.

The numerator and denominator are aggregated separately and ``value`` is recomputed, so a rolled-up
rate is never a mean of rates. Facts are grouped by whichever of the ``org``, ``org_name`` and
``metric`` columns are present.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from carepanel.functions.measures import lenient_sum, safe_divide, strict_mean
from carepanel.functions.periods import financial_quarter, financial_year
from carepanel.operators.relational import aggregate_by, with_columns

SERIES_KEYS = ("org", "org_name", "metric")
YEAR_TYPES = ("financial", "calendar")
METHODS = {"mean": "avg({})".format, "strict mean": strict_mean, "sum": lenient_sum}


def _validate_choice(name: str, value: str, allowed: Collection[str]) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {tuple(allowed)}, not {value!r}.")


def _roll_up(facts: DataFrame, period_keys: Sequence[str], method: str) -> DataFrame:
    _validate_choice("method", method, METHODS)
    keys = [*period_keys, *(key for key in SERIES_KEYS if key in facts.columns)]
    agg_function = METHODS[method]
    aggregated = aggregate_by(
        facts,
        [*keys, "frequency"],
        numerator=agg_function("numerator"),
        denominator=agg_function("denominator"),
    )
    return aggregated.selectExpr(
        *keys, "numerator", "denominator", f"{safe_divide()} AS value", "frequency"
    )


def _to_annual(
    facts: DataFrame, method: str, year_type: str | Sequence[str], is_before_april: str
) -> DataFrame:
    year_exprs = {
        "financial": financial_year("year", is_before_april),
        "calendar": "year",
    }
    year_types = (
        [year_type] if isinstance(year_type, str) else list(dict.fromkeys(year_type))
    )
    for name in year_types:
        _validate_choice("year_type", name, YEAR_TYPES)
    period_structs = ", ".join(
        f"struct({year_exprs[name]} AS year, 'annual {name}' AS frequency)"
        for name in year_types
    )
    with_period = facts.drop("frequency").selectExpr(
        "* EXCEPT (year)", f"inline(array({period_structs}))"
    )
    return _roll_up(with_period, ["year"], method)


def daily_to_monthly(facts: DataFrame, method: str = "strict mean") -> DataFrame:
    """Roll up facts with a ``date`` column to calendar months."""
    with_period = with_columns(
        facts, year="year(date)", month="month(date)", frequency="'monthly'"
    )
    return _roll_up(with_period, ["year", "month"], method)


def monthly_to_quarterly(
    facts: DataFrame, method: str, year_type: str = "calendar"
) -> DataFrame:
    """Roll up monthly facts to financial quarters.

    January to March is quarter 4. It keeps its calendar year unless ``year_type`` is
    ``financial``, in which case it is assigned to the previous year.
    """
    _validate_choice("year_type", year_type, YEAR_TYPES)
    year_expr = (
        financial_year("year", "month BETWEEN 1 AND 3")
        if year_type == "financial"
        else "year"
    )
    with_period = with_columns(
        facts, year=year_expr, quarter=financial_quarter(), frequency="'quarterly'"
    )
    return _roll_up(with_period, ["year", "quarter"], method)


def monthly_to_annual(
    facts: DataFrame, method: str, year_type: str | Sequence[str] = "financial"
) -> DataFrame:
    """Roll up monthly facts to financial or calendar years. Multiple year types are computed in one pass."""
    return _to_annual(facts, method, year_type, "month BETWEEN 1 AND 3")


def quarterly_to_annual(
    facts: DataFrame,
    method: str,
    year_type: str | Sequence[str] = "financial",
    january_quarter: int = 1,
) -> DataFrame:
    """Roll up quarterly facts, dated by calendar year, to financial or calendar years.

    ``january_quarter`` is the input's quarter number for January to March: 1 for calendar
    quarters, 4 for the output of ``monthly_to_quarterly``.
    """
    return _to_annual(facts, method, year_type, f"quarter = {january_quarter}")
