import pytest
from carepanel.operators.relational import null_safe_join, aggregate_by
from carepanel.operators.skew import LOOKUP_JOIN_TYPES, find_skewed_keys, join_salted
from carepanel.plans.organisations.bridge import build_bridge, weigh_links
from carepanel.plans.organisations.postcodes import locate_by_postcode
from carepanel.plans.panels.reporting import find_gaps
from carepanel.workspace import materialise
from tests.support import assert_rows_equal, session_settings

SHUFFLE_ONLY_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def largest_partition_share(df):
    counts = [
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def facts(spark):
    """Skewed facts: a third of the rows share one key, a sixth have a null key, and the rest span 1,500 keys."""
    org_expr = "CASE WHEN id % 3 = 0 THEN 'E0' WHEN id % 6 != 1 THEN 'E' || id % 3000 END AS org"
    return spark.range(18_000).selectExpr(
        org_expr, "2023 AS year", "double(id) AS numerator", "1D AS denominator"
    )


@pytest.fixture
def codes(spark):
    return spark.range(1200).selectExpr(
        "'E' || id % 1000 AS stat_code", "'Q' || id AS health_code"
    )


def test_salts_only_keys_exceeding_one_partition_share(spark, facts):
    with session_settings(spark, SHUFFLE_ONLY_SETTINGS):
        salt_counts = dict(
            find_skewed_keys(
                aggregate_by(facts, ["org"], n_rows="count(*)"), ["org"]
            ).collect()
        )
    assert salt_counts.keys() == {"E0", None}
    assert salt_counts["E0"] > salt_counts[None] > 16


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_join_matches_unsalted_join(spark, facts, codes, how):
    lookup_df = codes.selectExpr("nullif(stat_code, 'E2') AS org", "health_code")
    expected = null_safe_join(facts, lookup_df, ["org"], how).collect()
    with session_settings(spark, SHUFFLE_ONLY_SETTINGS):
        assert_rows_equal(join_salted(facts, lookup_df, ["org"], how), expected)


def test_duplicate_rows_are_spread_across_partitions_independently_of_input_order(
    spark, codes
):
    skewed_df = spark.range(0, 18_000, numPartitions=40).selectExpr(
        "'E' || if(id % 3 = 0, 0, id) AS org"
    )
    lookup_df = codes.withColumnRenamed("stat_code", "org")
    with session_settings(spark, SHUFFLE_ONLY_SETTINGS):
        joined_df = join_salted(skewed_df, lookup_df, ["org"])
        reordered_df = join_salted(
            skewed_df.sortWithinPartitions("org", ascending=False), lookup_df, ["org"]
        )
        assert largest_partition_share(joined_df) < 0.15
        assert_rows_equal(
            *(
                df.selectExpr("*", "spark_partition_id()").collect()
                for df in (joined_df, reordered_df)
            )
        )


def test_organisation_joins_handle_skew_from_null_postcodes_and_shared_successor(spark):
    directory_df = spark.range(3000).selectExpr(
        "'R' || id AS org_code",
        "if(id % 2 = 0, NULL, 'AB ' || id || 'Z') AS postcode",
        "'RO1' AS primary_role",
        "if(id % 3 = 1, array('R0'), array()) AS successors",
        "if(id % 5 = 0, array('Q0'), array()) AS active_parents",
    )
    postcodes_df = spark.range(3000).selectExpr(
        "'AB' || id || 'Z' AS postcode", "'E' || id AS lsoa_code"
    )
    lsoa_df = spark.range(3000).selectExpr(
        "'E' || id AS lsoa11cd", "'Q' || id % 4 AS icb22cdh"
    )
    areas_df = spark.range(4).selectExpr("'Q' || id AS area")
    located_df = materialise(locate_by_postcode(directory_df, postcodes_df, lsoa_df))
    expected = {
        build: build(directory_df, areas_df, located_df).collect()
        for build in (build_bridge, weigh_links)
    }
    with session_settings(
        spark, SHUFFLE_ONLY_SETTINGS | {"spark.sql.shuffle.partitions": "8"}
    ):
        salted_df = locate_by_postcode(directory_df, postcodes_df, lsoa_df)
        assert largest_partition_share(salted_df) < 0.3
        assert_rows_equal(salted_df, located_df.collect())
        for build, expected_rows in expected.items():
            assert_rows_equal(build(directory_df, areas_df, located_df), expected_rows)


def test_find_gaps_salts_skewed_period(spark):
    reports_df = spark.range(3000).selectExpr(
        "'beds' AS source", "id % 2000 AS org", "id div 2000 AS period"
    )
    with session_settings(
        spark, SHUFFLE_ONLY_SETTINGS | {"spark.sql.shuffle.partitions": "8"}
    ):
        gaps_df = find_gaps(reports_df)
        assert "_salt" in gaps_df._jdf.queryExecution().executedPlan().toString()
        assert_rows_equal(
            gaps_df, [("beds", org, 0, None, 1) for org in range(1000, 2000)]
        )


def test_small_lookup_is_joined_without_shuffle(facts, codes):
    joined_df = join_salted(
        facts, materialise(codes.withColumnRenamed("stat_code", "org")), ["org"]
    )
    assert (
        "hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_salted_join_accepts_empty_input_with_map_column_and_rejects_full_join(
    spark, facts, codes
):
    lookup_df = codes.withColumnRenamed("stat_code", "org")
    empty_df = facts.filter("numerator < 0").selectExpr("*", "map(1, 2) AS notes")
    with session_settings(spark, SHUFFLE_ONLY_SETTINGS):
        assert join_salted(empty_df, lookup_df, ["org"]).isEmpty()
    with pytest.raises(ValueError, match="how"):
        join_salted(facts, lookup_df, ["org"], "full")
