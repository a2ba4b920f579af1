from datetime import date

import pytest

from carepanel.operators.baseline import index_to_baseline
from carepanel.operators.rollup import (
    daily_to_monthly,
    monthly_to_annual,
    monthly_to_quarterly,
    quarterly_to_annual,
)
from tests.support import assert_rows_equal


@pytest.fixture
def monthly(spark):
    """Monthly facts without the ``org_name`` and ``metric`` columns."""
    return spark.createDataFrame(
        [
            (2020, 1, "A", 1.0, 10.0),
            (2020, 2, "A", None, 30.0),
            (2020, 4, "A", 5.0, 0.0),
            (2020, 13, "A", None, None),
        ],
        "year int, month int, org string, numerator double, denominator double",
    )


def test_quarterly_mean_ignores_nulls_and_sum_treats_them_as_zero(monthly):
    expected_means = [
        (2020, 4, "A", 1, 20, 0.05),
        (2020, 1, "A", 5, 0, None),
        (2020, None, "A", None, None, None),
    ]
    expected_sums = [
        (2020, 4, "A", 1, 40, 0.025),
        (2020, 1, "A", 5, 0, None),
        (2020, None, "A", 0, 0, None),
    ]
    assert_rows_equal(
        monthly_to_quarterly(monthly, "mean"),
        [(*row, "quarterly") for row in expected_means],
    )
    assert_rows_equal(
        monthly_to_quarterly(monthly, "sum"),
        [(*row, "quarterly") for row in expected_sums],
    )


def test_financial_year_type_assigns_q4_to_previous_year(monthly):
    quarterly_df = monthly_to_quarterly(monthly, "sum", year_type="financial").select(
        "year", "quarter"
    )
    assert_rows_equal(quarterly_df, [(2019, 4), (2020, 1), (2020, None)])


@pytest.mark.parametrize("year_type", ["financial", "calendar"])
def test_annual_rollup_from_quarters_matches_rollup_from_months(monthly, year_type):
    annual_df = quarterly_to_annual(
        monthly_to_quarterly(monthly, "sum"), "sum", year_type, january_quarter=4
    )
    assert_rows_equal(annual_df, monthly_to_annual(monthly, "sum", year_type).collect())


@pytest.mark.parametrize(
    "roll_up", [monthly_to_quarterly, monthly_to_annual, quarterly_to_annual]
)
def test_rejects_invalid_year_type(monthly, roll_up):
    with pytest.raises(ValueError, match="year_type"):
        roll_up(monthly, "sum", "fiscal")


def test_monthly_mean_is_null_if_any_daily_value_is_null(spark):
    daily_df = spark.createDataFrame(
        [(date(2022, 4, 1), 1.0, 2.0), (date(2022, 4, 2), None, 4.0)],
        "date date, numerator double, denominator double",
    )
    assert_rows_equal(daily_to_monthly(daily_df), [(2022, 4, None, 3, None, "monthly")])


def test_index_is_null_when_baseline_is_zero_or_missing(spark):
    rows = [
        (2019, 2, None, 4.0),
        (2020, 1, None, 6.0),
        (2019, 2, "zero", 0.0),
        (2020, 1, "new", 1.0),
    ]
    df = spark.createDataFrame(rows, "year int, quarter int, org string, total double")
    indexed_df = index_to_baseline(df, {"index": "total"}, 2019, 2)
    assert_rows_equal(
        indexed_df, [(*row, index) for row, index in zip(rows, [1, 1.5, None, None])]
    )
