"""Test the query plan properties that keep jobs fast and resilient to large, skewed input and executor loss."""

import re

import pytest

from carepanel import workspace
from carepanel.operators.headings import left, strip_headings, up, up_left
from carepanel.operators.relational import null_safe_join, aggregate_by
from carepanel.operators.sheets import unpivot_table
from carepanel.plans.capacity.beds import bed_occupancy_quarterly
from carepanel.plans.capacity.workforce import locate_tables, workforce_per_population
from carepanel.plans.organisations.directory import org_directory
from carepanel.plans.waits.pathways import completed_pathways_vs_baseline
from carepanel.plans.waits.referrals import referral_waits_quarterly
from tests.support import session_settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def executed_plan(rows):
    with session_settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        rows.collect()
        return rows._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_large_sheet_is_distributed_across_partitions(spark):
    cells_df = spark.range(400_000).selectExpr(
        "1L AS file_id",
        "'Data' AS sheet",
        "1 AS sheet_no",
        "int(id div 4) AS row_no",
        "int(id % 4) AS col_no",
        "'x' AS content",
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        labelled_df = strip_headings(
            cells_df, [up_left("year"), left("org"), up("measure")]
        )
        partition_ids_df = labelled_df.selectExpr("spark_partition_id() AS task", "org")
        partition_sizes = aggregate_by(
            partition_ids_df, ["task"], cells="count(org)"
        ).collect()
    assert sum(row.cells for row in partition_sizes) == 3 * 99_998
    assert max(row.cells for row in partition_sizes) < 0.1 * 3 * 99_998


def test_skew_join_optimization_applies_between_aggregations(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "hash(id) AS figure"
    )
    lookup_df = aggregate_by(spark.range(1000).toDF("key"), ["key"], entries="count(*)")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = executed_plan(
            aggregate_by(
                null_safe_join(skewed_df, lookup_df, ["key"]),
                ["key"],
                total="sum(figure * entries)",
            )
        )
    assert "skew=true" in plan


@pytest.mark.parametrize(
    "job",
    [bed_occupancy_quarterly, referral_waits_quarterly],
    ids=lambda job: job.__name__,
)
def test_sheet_jobs_avoid_python_udfs_and_push_down_filters(spark, tiny_dir, job):
    plan = executed_plan(job(spark, tiny_dir))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    scans = [line for line in plan.splitlines() if "sheet_cells.parquet" in line]
    assert scans and all(
        re.search(r"PushedFilters: \[.*\(sheet(_no)?,", scan) for scan in scans
    )
    assert "body:binary" not in plan


@pytest.mark.parametrize(
    "job",
    [bed_occupancy_quarterly, referral_waits_quarterly],
    ids=lambda job: job.__name__,
)
def test_sheet_jobs_scan_cells_twice_and_filter_before_shuffle(
    spark, tiny_dir, job, monkeypatch
):
    intermediate_dfs = []
    original_write = workspace._write_scratch
    monkeypatch.setattr(
        workspace,
        "_write_scratch",
        lambda rows: intermediate_dfs.append(rows) or original_write(rows),
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result_df = job(spark, tiny_dir)
        cell_scan_dfs = [
            df
            for df in [*intermediate_dfs, result_df]
            if any("sheet_cells" in path for path in df.inputFiles())
        ]
        plans = list(map(executed_plan, cell_scan_dfs))
    assert [plan.count("sheet_cells.parquet") for plan in plans] == [1, 1]
    outline_stage, labelling_stage = (
        plan.partition("sheet_cells.parquet")[0].rpartition("Exchange ")[2]
        for plan in plans
    )
    assert "WindowGroupLimit" in outline_stage and "xxhash64(file_id" in outline_stage
    assert (
        re.search(r"BroadcastHashJoin \[col_no.*LeftSemi", labelling_stage)
        and "xxhash64(file_id" in labelling_stage
    )


@pytest.mark.parametrize(
    "job",
    [bed_occupancy_quarterly, referral_waits_quarterly],
    ids=lambda job: job.__name__,
)
def test_small_layouts_are_broadcast_instead_of_cells(spark, tiny_dir, job):
    plan = executed_plan(job(spark, tiny_dir))
    assert set(
        re.findall(r"BroadcastHashJoin \[file_id.*block.*Inner, (\w+)", plan)
    ) == {"BuildRight"}


def test_unpivot_shuffles_cells_once(spark, tiny_dir):
    cells_df = spark.read.parquet(f"{tiny_dir}/sheet_cells.parquet")
    sheets_df = spark.createDataFrame(
        [(1, "A", 9, 1)], "file_id bigint, sheet string, last_row int, key_col int"
    )
    columns_df = sheets_df.selectExpr(
        "file_id", "sheet", "2 AS col_no", "2 AS first_row", "'x' AS heading"
    )
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        plan = (
            unpivot_table(cells_df, sheets_df, columns_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.partition("sheet_cells.parquet")[0].count("Exchange") == 1


def test_completed_pathways_job_prunes_weekly_columns(spark, tiny_dir):
    assert "_weeks" not in executed_plan(
        completed_pathways_vs_baseline(spark, tiny_dir)
    )
