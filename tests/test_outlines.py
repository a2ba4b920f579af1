from carepanel.operators import headings, relational
from tests.support import assert_rows_equal


def test_large_table_outline_is_sorted_in_size_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    position_exprs = (
        "id div 100 AS file_id",
        "int(id % 100 div 4) AS row_no",
        "int(id % 4) AS col_no",
    )
    source_df = spark.range(40_000).selectExpr(
        *position_exprs, "'Data' AS sheet", "1 AS sheet_no", "string(id) AS content"
    )
    source_df.coalesce(1).write.parquet(f"{tmp_path}/cells")
    cells_df, [part_file] = spark.read.parquet(f"{tmp_path}/cells"), tmp_path.glob(
        "cells/part-*"
    )
    num_partitions = 2 * relational.default_partition_count(spark)
    monkeypatch.setattr(
        relational, "STORED_BYTES_PER_TASK", part_file.stat().st_size // num_partitions
    )

    outline_df = headings.extract_outline(cells_df, [headings.up("measure")])
    assert len(outline_df.inputFiles()) >= num_partitions
    assert_rows_equal(
        outline_df, cells_df.filter("row_no < 2").select(outline_df.columns).collect()
    )
