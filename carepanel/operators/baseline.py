"""Index quarterly series to a baseline quarter."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carepanel.functions.measures import safe_divide
from carepanel.operators.relational import with_columns


def index_to_baseline(
    series: DataFrame, indices: Mapping[str, str], year: int, quarter: int
) -> DataFrame:
    """Add index columns that divide a measure by its baseline-quarter value for the same ``org``.

    ``indices`` maps each output column to its measure. ``series`` has one row per org and quarter, so
    window partitions are bounded by the number of quarters. An index is null if the baseline is
    missing, null or 0.
    """

    def baseline_expr(measure: str) -> str:
        return f"max(if(year = {year} AND quarter = {quarter}, {measure}, NULL)) OVER (PARTITION BY org)"

    return with_columns(
        series,
        **{
            name: safe_divide(measure, baseline_expr(measure))
            for name, measure in indices.items()
        },
    )
