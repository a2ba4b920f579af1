"""Waiting time distributions: waiting list size, percentiles and proportion of long waits."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import safe_divide
from carepanel.functions.periods import MONTH_ABBREVIATIONS, parse_month_abbreviation
from carepanel.functions.text import build_keyword_pattern, matches
from carepanel.operators.allocation import split_to_areas
from carepanel.operators.relational import with_columns_evaluated_once, with_columns
from carepanel.plans.organisations.bridge import load_bridge
from carepanel.sources.tables import WEEKLY_BANDS, RawTables

BANDS = (*WEEKLY_BANDS, "gt_104_weeks")
LONG_WAIT_WEEKS = (18, 52)
PERCENTILES = {"median_weeks": 0.5, "p92_weeks": 0.92}

# Provider allocations are fractional, so floating-point error can leave a cumulative sum just below its percentile.
_TOLERANCE = 1e-12


def key_by_calendar_month(extract: DataFrame) -> DataFrame:
    """Filter to the totals across treatment functions that have a valid month, and add ``year``, ``month`` and ``org``."""
    has_valid_month = matches(
        "monthyr", rf"^{build_keyword_pattern(MONTH_ABBREVIATIONS)}[0-9]{{2}}\z"
    )
    return with_columns(
        extract.filter(f"treatment_function_name = 'Total' AND {has_valid_month}"),
        year="2000 + try_cast(right(monthyr, 2) AS INT)",
        month=parse_month_abbreviation("left(monthyr, 3)"),
        org="provider_org_code",
    )


def compute_wait_distributions(extract: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute pathway counts, long-wait proportions and percentiles per month, area and pathway type.

    Percentiles are interpolated within their weekly band; in the open-ended last band, its lower bound is used.
    Null and negative counts are treated as zero. Each histogram stays in a single row and is never exploded.
    """
    provider_counts = with_columns(
        key_by_calendar_month(extract),
        **{band: f"greatest({band}, 0)" for band in BANDS},
    )
    area_counts = split_to_areas(
        provider_counts, bridge, ["year", "month", "pathway_type"], BANDS
    )

    def tail_sum_expr(start_week: int) -> str:
        return f"aggregate(slice(counts, {start_week + 1}, {len(BANDS)}), 0D, (total, waiting) -> total + waiting)"

    def percentile_expr(quantile: float) -> str:
        band_count = "get(counts, band.week)"
        next_state = (
            f"struct(band.week + 1 AS week, band.earlier + {band_count} AS earlier)"
        )
        merge_expr = f"if(band.earlier + {band_count} >= {quantile - _TOLERANCE}D * pathways, band, {next_state})"
        week_fraction = f"if(band.week = {len(WEEKLY_BANDS)}, 0, {safe_divide(f'{quantile}D * pathways - band.earlier', band_count)})"
        initial_state = "struct(0 AS week, 0D AS earlier)"
        return f"if(pathways > 0, aggregate(counts, {initial_state}, (band, _) -> {merge_expr}, band -> band.week + {week_fraction}), NULL)"

    key_columns = ["year", "month", "org", "pathway_type"]
    histograms = with_columns_evaluated_once(
        area_counts.selectExpr(*key_columns, f"array({', '.join(BANDS)}) AS counts"),
        pathways=tail_sum_expr(0),
    )
    return histograms.selectExpr(
        *key_columns,
        "pathways",
        *(
            f"{safe_divide(tail_sum_expr(week), 'pathways')} AS over_{week}_weeks"
            for week in LONG_WAIT_WEEKS
        ),
        *(
            f"{percentile_expr(quantile)} AS {name}"
            for name, quantile in PERCENTILES.items()
        ),
    )


def waiting_time_percentiles(
    spark: SparkSession, data_dir: str, bridge_dir: str | None = None
) -> DataFrame:
    """Return list size, median and 92nd-percentile wait, and long-wait proportions per pathway type, area and month."""
    raw_tables = RawTables(spark, data_dir)
    return compute_wait_distributions(
        raw_tables["pathway_bands"], load_bridge(raw_tables, bridge_dir)
    )
