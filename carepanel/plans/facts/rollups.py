"""Quarterly and annual roll-ups of the tidy indicators. Annual jobs return both year types by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.rollup import (
    YEAR_TYPES,
    monthly_to_annual,
    monthly_to_quarterly,
    quarterly_to_annual,
)
from carepanel.sources.tables import RawTables

YearType = str | Sequence[str]


def _read_facts(spark: SparkSession, data_dir: str, frequency: str) -> DataFrame:
    return RawTables(spark, data_dir)["ratio_facts"].filter(
        f"frequency = '{frequency}'"
    )


def monthly_to_quarterly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly facts by financial quarter. Suitable for stock measures such as waiting lists."""
    return monthly_to_quarterly(_read_facts(spark, data_dir, "monthly"), "mean")


def monthly_to_quarterly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly facts by financial quarter. Suitable for flow measures such as attendances."""
    return monthly_to_quarterly(_read_facts(spark, data_dir, "monthly"), "sum")


def monthly_to_annual_mean(
    spark: SparkSession, data_dir: str, year_type: YearType = YEAR_TYPES
) -> DataFrame:
    """Average monthly facts by financial and calendar year."""
    return monthly_to_annual(_read_facts(spark, data_dir, "monthly"), "mean", year_type)


def monthly_to_annual_sum(
    spark: SparkSession, data_dir: str, year_type: YearType = YEAR_TYPES
) -> DataFrame:
    """Sum monthly facts by financial and calendar year."""
    return monthly_to_annual(_read_facts(spark, data_dir, "monthly"), "sum", year_type)


def quarterly_to_annual_mean(
    spark: SparkSession, data_dir: str, year_type: YearType = YEAR_TYPES
) -> DataFrame:
    """Average quarterly facts by financial and calendar year."""
    return quarterly_to_annual(
        _read_facts(spark, data_dir, "quarterly"), "mean", year_type
    )


def quarterly_to_annual_sum(
    spark: SparkSession, data_dir: str, year_type: YearType = YEAR_TYPES
) -> DataFrame:
    """Sum quarterly facts by financial and calendar year."""
    return quarterly_to_annual(
        _read_facts(spark, data_dir, "quarterly"), "sum", year_type
    )
