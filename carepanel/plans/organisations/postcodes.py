"""Map organisations to areas by postcode, as a fallback when no relationship gives an area."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import (
    earliest,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.operators.skew import join_salted
from carepanel.plans.organisations.directory import read_directory
from carepanel.sources.tables import RawTables

_NORMALISED_POSTCODE = "upper(replace(postcode, ' '))"
_MATCH_ORDER = ("compared", "matched_postcode")


def _build_prefix_lookup(postcodes: DataFrame) -> DataFrame:
    """Map every ``prefix`` of a live postcode to the first matching postcode in sort order.

    A postcode equal to the prefix always sorts first, so the lookup also serves exact matches.
    Postcodes that differ only in their last character are deduplicated before exploding, since
    only the first of them can be selected for a shorter prefix.
    """
    normalised = postcodes.selectExpr(
        f"{_NORMALISED_POSTCODE} AS compared",
        "postcode AS matched_postcode",
        "lsoa_code AS unit",
    )
    stems = with_columns(
        normalised.filter("length(compared) > 1"),
        stem="left(compared, length(compared) - 1)",
    )
    partial_prefixes = earliest(stems, ["stem"], _MATCH_ORDER).selectExpr(
        "* EXCEPT (stem)",
        "explode(transform(sequence(1, length(stem)), size -> left(stem, size))) AS prefix",
    )
    full_postcodes = with_columns(
        normalised.filter("compared != ''"), prefix="compared"
    )
    return earliest(
        union_by_name([full_postcodes, partial_prefixes]), ["prefix"], _MATCH_ORDER
    )


def locate_by_postcode(
    directory: DataFrame, postcodes: DataFrame, unit_areas: DataFrame
) -> DataFrame:
    """Look up each organisation's unit and area by postcode.

    A retired postcode falls back to a prefix match without its last character. Many organisations
    may share a postcode or have none, so both joins salt their skewed keys.
    """
    candidates = directory.selectExpr(
        "org_code", f"{_NORMALISED_POSTCODE} AS own"
    ).selectExpr(
        "org_code",
        "stack(2, 'exact', own, 'prefix', left(own, length(own) - 1)) AS (match_type, prefix)",
    )
    is_match = "if(match_type = 'exact', compared = prefix, compared IS NOT NULL)"
    best_matches = aggregate_by(
        join_salted(candidates, _build_prefix_lookup(postcodes), ["prefix"]),
        ["org_code"],
        best=f"min_by(struct(match_type, matched_postcode, unit), match_type != 'exact') FILTER (WHERE {is_match})",
    ).selectExpr(
        "org_code",
        "coalesce(best.match_type, 'none') AS match_type",
        "best.matched_postcode",
        "best.unit",
    )
    return join_salted(
        best_matches,
        unit_areas.selectExpr("lsoa11cd AS unit", "icb22cdh AS area"),
        ["unit"],
    )


def org_area_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area of each organisation's postcode, along with the match type."""
    raw = RawTables(spark, data_dir)
    return locate_by_postcode(
        read_directory(raw["org_records"]), raw["postcodes"], raw["unit_areas"]
    )
