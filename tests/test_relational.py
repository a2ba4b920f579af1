from carepanel.operators import relational
from carepanel.operators.relational import (
    ROWS_PER_BLOCK,
    earliest,
    join_salted_by_block,
    null_safe_join,
    latest_per_key,
    bloom_prefilter,
    block_bitmap_expr,
    bloom_rejected_rows,
    left_join_all,
    aggregate_by,
)
from tests.support import assert_rows_equal


def test_deduplication_keeps_whole_row_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 1, "old"),
            ("a", 2, 3, None),
            ("a", 2, 2, "tied"),
            (None, 1, 4, "alone"),
        ],
        "key string, at int, id int, note string",
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["at", "id"]),
        [("a", 2, 3, None), (None, 1, 4, "alone")],
    )
    assert_rows_equal(
        earliest(df, ["key"], ["at", "id"]), [("a", 1, 1, "old"), (None, 1, 4, "alone")]
    )


def test_null_join_key_matches_null_but_not_empty_string(spark):
    base_df = spark.createDataFrame(
        [("a", 1), ("", 2), (None, 3)], "key string, first int"
    )
    second_df = spark.createDataFrame([(None, 30), ("z", 40)], "key string, second int")
    third_df = spark.createDataFrame([("a", 100), ("", None)], "key string, third int")
    expected = [("a", 1, None, 100), ("", 2, None, None), (None, 3, 30, None)]
    assert_rows_equal(
        null_safe_join(null_safe_join(base_df, second_df, ["key"]), third_df, ["key"]),
        expected,
    )
    assert_rows_equal(left_join_all(base_df, [second_df, third_df], ["key"]), expected)
    assert_rows_equal(
        null_safe_join(base_df, second_df, ["key"], "left_anti"), [("a", 1), ("", 2)]
    )


def test_salted_join_matches_unsalted_join(spark):
    row_numbers = [-5, 0, 1, ROWS_PER_BLOCK - 1, ROWS_PER_BLOCK, 70_000]
    df = spark.createDataFrame(
        [(file_id, row_no) for file_id in (1, 2) for row_no in row_numbers],
        "file_id int, row_no int",
    )
    groups_df = spark.createDataFrame(
        [(1, 70_000, "kept"), (3, 1, "no rows")],
        "file_id int, last_row int, note string",
    )
    joined_df = join_salted_by_block(df, groups_df, ["file_id"], "row_no").drop("block")
    assert_rows_equal(joined_df, [(1, row_no, "kept") for row_no in row_numbers])


def test_salted_join_does_not_replicate_across_gap_before_outlier_row(spark):
    row_numbers = [1, 300, 1_048_575]
    df = spark.createDataFrame(
        [(1, row_no) for row_no in row_numbers], "file_id int, row_no int"
    )
    groups_df = aggregate_by(
        df, ["file_id"], last_row="max(row_no)", occupied=block_bitmap_expr("row_no")
    )
    assert_rows_equal(
        join_salted_by_block(df, groups_df, ["file_id"], "row_no").drop("block"),
        [(1, row_no) for row_no in row_numbers],
    )
    one_row_per_block_df = spark.range(4096).selectExpr(
        "1 AS file_id", f"id * {ROWS_PER_BLOCK} AS row_no"
    )
    assert (
        join_salted_by_block(
            one_row_per_block_df, groups_df, ["file_id"], "row_no"
        ).count()
        == 6
    )


def test_bloom_prefilter_has_no_false_negatives_and_stays_selective_when_undersized(
    spark, monkeypatch
):
    df = spark.range(20_000).toDF("file_id")
    files_df = spark.range(300).toDF("file_id")
    assert bloom_prefilter(df, files_df).count() == 300
    monkeypatch.setattr(relational, "FILTER_WORDS", 64)
    filtered_df = bloom_prefilter(df, files_df)
    assert (
        filtered_df.filter("file_id < 300").count() == 300
        and filtered_df.count() < 1000
    )


def test_bloom_prefilter_and_rejected_rows_are_complementary(spark, monkeypatch):
    monkeypatch.setattr(relational, "FILTER_WORDS", 64)
    df = spark.range(2000).selectExpr("nullif(id, 999) AS file_id")
    files_df = spark.range(300).toDF("file_id")
    assert_rows_equal(
        bloom_prefilter(df, files_df).union(bloom_rejected_rows(df, files_df)),
        df.collect(),
    )
    assert bloom_rejected_rows(df, files_df).filter("file_id < 300").isEmpty()
