import pytest

from carepanel.functions.measures import strict_sum
from carepanel.operators.allocation import (
    copy_to_areas,
    compute_population_shares,
    split_to_areas,
)
from tests.support import assert_rows_equal

FACTS_SCHEMA = (
    "year int, org string, numerator double, denominator double, value double"
)


@pytest.fixture
def bridge(spark):
    rows = [
        ("shared", "Q1", 2),
        ("shared", "Q2", 2),
        ("local", "Q1", 1),
        ("nowhere", None, 1),
    ]
    return spark.createDataFrame(rows, "org_code string, area string, divisor int")


@pytest.fixture
def beds(spark):
    rows = [
        ("shared", 6.0),
        ("shared", 4.0),
        ("local", 1.0),
        ("local", None),
        ("nowhere", 20.0),
        ("new", 300.0),
    ]
    return spark.createDataFrame([*rows, (None, 4000.0)], "org string, beds double")


@pytest.fixture
def codes(spark):
    rows = [("E1", "Q1"), ("E5", "Q1"), ("E5", "Q2"), ("Q9", "never")]
    return spark.createDataFrame(rows, "stat_code string, health_code string")


@pytest.fixture
def shares(spark):
    rows = [
        *((2018, "E1", "Q1", 10.0), (2018, "E1", "Q1", 20.0), (2018, "E1", "Q2", 10.0)),
        *((2019, "E1", "Q1", 10.0), (2019, "E1", None, None)),
    ]
    return compute_population_shares(
        spark.createDataFrame(
            rows, "year int, old_area string, area string, population double"
        )
    )


@pytest.mark.parametrize(
    ("unmatched", "rest"),
    [
        ("null_area", [(None, 4320)]),
        ("keep_org", [("nowhere", 20), ("new", 300), (None, 4000)]),
        ("drop", [(None, 20)]),
    ],
)
def test_split_to_areas_splits_equally_and_applies_unmatched_policy(
    beds, bridge, unmatched, rest
):
    assert_rows_equal(
        split_to_areas(beds, bridge, [], ["beds"], unmatched=unmatched),
        [("Q1", 6), ("Q2", 5), *rest],
    )


def test_copy_to_areas_counts_shared_organisations_in_each_area(beds, bridge):
    assert_rows_equal(
        copy_to_areas(beds, bridge, [], ["beds"]),
        [("Q1", 11), ("Q2", 10), (None, 4320)],
    )
    assert_rows_equal(
        copy_to_areas(beds, bridge, [], ["beds"], total=strict_sum),
        [("Q1", None), ("Q2", 10), (None, 4320)],
    )
