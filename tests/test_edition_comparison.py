import re

from carepanel.operators import relational
from carepanel.plans.landing.returns import period_changes
from carepanel.sources.tables import RawTables
from tests.support import assert_rows_equal


def test_partition_count_scales_with_edition_file_size(spark, tmp_path, monkeypatch):
    raw_tables = RawTables(spark, str(tmp_path))
    for load_id, id_range in {"first": (0, 5000), "second": (2, 5003)}.items():
        column_exprs = (
            "'2018-APR' AS date_text",
            "md5(string(id)) AS org_code",
            "1D AS fte_days_available",
        )
        load_df = spark.range(*id_range).selectExpr(
            *column_exprs, f"'{load_id}' AS load_id", "'a.csv' AS path"
        )
        load_df.write.parquet(
            f"{raw_tables.loads_location('absence_history')}/{load_id}"
        )
    editions_df = spark.sql("""
        SELECT *, 'absence_history' AS source, 'a.csv' AS path, 1 AS files_in_load, true AS is_replaced
        FROM VALUES ('first', -1), ('second', 1) AS editions(load_id, sign)""")
    monkeypatch.setattr(relational, "STORED_BYTES_PER_TASK", 10_000)

    changes_df = period_changes(raw_tables, "absence_history", editions_df)
    assert_rows_equal(
        changes_df, [("absence_history", "a.csv", "2018-APR", 5001, 5001.0, 3, 2)]
    )
    plan = changes_df._jdf.queryExecution().executedPlan().toString()
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) > 25


def test_partition_count_scales_with_uncompressed_edition_size(
    spark, tmp_path, monkeypatch
):
    raw_tables = RawTables(spark, str(tmp_path))
    for load_id, id_range in {"first": (0, 2000), "second": (2, 2003)}.items():
        column_exprs = (
            "'Apr18' AS monthyr",
            "string(id) AS provider_org_code",
            "1D AS total",
        )
        load_df = spark.range(*id_range).selectExpr(
            *column_exprs, f"'{load_id}' AS load_id", "'a.csv' AS path"
        )
        load_df.write.parquet(f"{raw_tables.loads_location('pathway_bands')}/{load_id}")
    editions_df = spark.sql("""
        SELECT *, 'pathway_bands' AS source, 'a.csv' AS path, 1 AS files_in_load, true AS is_replaced
        FROM VALUES ('first', -1), ('second', 1) AS editions(load_id, sign)""")
    monkeypatch.setattr(relational, "UNPACKED_BYTES_PER_TASK", 100_000)

    changes_df = period_changes(raw_tables, "pathway_bands", editions_df)
    assert_rows_equal(
        changes_df, [("pathway_bands", "a.csv", "Apr18", 2001, 2001.0, 3, 2)]
    )
    plan = changes_df._jdf.queryExecution().optimizedPlan().toString()
    # The null band columns take almost no space on disk, but over 3 MB in memory.
    assert int(re.search(r"RepartitionByExpression .*\], (\d+)", plan)[1]) > 30
