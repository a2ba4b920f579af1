"""Allocate measures from organisations or former areas, identified by ``org``, to areas.

Facts are pre-aggregated to one row per organisation and key, so an organisation that dominates
the input does not skew the join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from carepanel.functions.measures import lenient_sum, strict_sum
from carepanel.operators.relational import null_safe_join, aggregate_by, with_columns

RATIO_MEASURES = ("numerator", "denominator")
UNMATCHED_POLICIES = ("null_area", "keep_org", "drop")


def split_to_areas(
    facts: DataFrame,
    bridge: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = RATIO_MEASURES,
    *,
    total: Callable[[str], str] = lenient_sum,
    unmatched: str = "null_area",
) -> DataFrame:
    """Split each organisation's measures across its areas, then sum by ``keys`` and area.

    ``bridge`` has one row per ``org_code`` and ``area``, with the ``divisor`` for that share. By default,
    an organisation with no area is allocated in full to the null area, which preserves totals. Set
    ``unmatched`` to ``keep_org`` to keep it under its own code, or to ``drop`` to exclude
    organisations that are missing from the bridge.
    """
    if unmatched not in UNMATCHED_POLICIES:
        raise ValueError(
            f"unmatched must be one of {UNMATCHED_POLICIES}, not {unmatched!r}."
        )
    org_totals = aggregate_by(
        facts, [*keys, "org"], **{name: total(name) for name in measures}
    )
    area_lookup = bridge.selectExpr("org_code AS org", "area", "divisor")
    joined = null_safe_join(
        org_totals, area_lookup, ["org"], "inner" if unmatched == "drop" else "left"
    )
    remapped = with_columns(
        joined, org="coalesce(area, org)" if unmatched == "keep_org" else "area"
    )
    return aggregate_by(
        remapped,
        [*keys, "org"],
        **{name: total(f"{name} / coalesce(divisor, 1)") for name in measures},
    )


def copy_to_areas(
    facts: DataFrame,
    bridge: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = RATIO_MEASURES,
    *,
    total: Callable[[str], str] = lenient_sum,
) -> DataFrame:
    """Allocate each organisation's measures in full to each of its areas, then sum by ``keys`` and area.

    Organisations that serve several areas are counted in each, which inflates grand totals. Those with
    no area are allocated to the null area. If the bridge has a ``links`` count, an area gets one copy per link.
    """
    org_totals = aggregate_by(
        facts, [*keys, "org"], **{name: total(name) for name in measures}
    )
    copies_expr = "links" if "links" in bridge.columns else "1"
    joined = null_safe_join(
        org_totals,
        bridge.selectExpr("org_code AS org", "area", f"{copies_expr} AS copies"),
        ["org"],
    )
    remapped = with_columns(joined, org="area")
    return aggregate_by(
        remapped,
        [*keys, "org"],
        **{name: total(f"{name} * coalesce(copies, 1)") for name in measures},
    )


def compute_population_shares(units: DataFrame) -> DataFrame:
    """Compute the share of each ``old_area``'s ``population`` in each ``area``, per ``year``.

    All shares for an old area and year are null if any of its units has a null population. Because
    apportionment is linear, facts can be joined to this small aggregate instead of to every unit.
    """
    overlaps = aggregate_by(
        units,
        ["year", "old_area", "area"],
        units="count(*)",
        population=strict_sum("population"),
    )
    # Each window partition has one row per area, regardless of the number of units in the old area.
    old_area_window = "OVER (PARTITION BY year, old_area)"
    total_population = f"if(bool_or(isnull(population)) {old_area_window}, NULL, sum(population) {old_area_window})"
    return with_columns(overlaps, share=f"try_divide(population, {total_population})")


def apportion(
    facts: DataFrame,
    shares: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = RATIO_MEASURES,
) -> DataFrame:
    """Apportion facts to areas using ``compute_population_shares`` output, joined on ``org`` and ``weight_year``.

    Facts with no matching shares are dropped, and a sum is null if any of its terms is null.
    """
    weights = shares.selectExpr(
        "year AS weight_year", "old_area AS org", "area", "share"
    )
    org_totals = aggregate_by(
        facts,
        [*keys, "weight_year", "org"],
        **{name: strict_sum(name) for name in measures},
    )
    remapped = with_columns(
        null_safe_join(org_totals, weights, ["weight_year", "org"], "inner"), org="area"
    )
    return aggregate_by(
        remapped,
        [*keys, "org"],
        **{name: strict_sum(f"{name} * share") for name in measures},
    )
