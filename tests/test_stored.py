import pytest

from carepanel import workspace
from carepanel.sources import stored
from carepanel.sources.stored import StoredTable
from tests.support import assert_rows_equal, get_file_mtimes

SCHEMA = "key string, figure int"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), ["key"])
    table.replace(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA))
    return table


def test_merge_upserts_and_deletes_without_rewriting_existing_files(
    spark, table, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    table.merge(
        spark.createDataFrame([("b", -1), ("c", 4), (None, None)], SCHEMA),
        deleted="figure < 0",
    )
    assert_rows_equal(
        StoredTable(spark, table.location, ["key"]).read(),
        [("a", 1), ("c", 4), (None, None)],
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, table.location).read()


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_expr = "int(if(id = 3, raise_error('stop'), id)) AS figure"
    failing_df = spark.range(4, numPartitions=4).selectExpr("'x' AS key", failing_expr)
    for write in (table.replace, table.merge):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), (None, 3)])
    assert_rows_equal(
        table.replace(spark.createDataFrame([("z", 9)], SCHEMA)), [("z", 9)]
    )


def test_read_ignores_uncommitted_files(spark, table):
    writer = spark.createDataFrame([("half", 0)], SCHEMA).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{table.location}/00000001-full-0")
    assert table.read().count() == 3


def test_accumulate_is_idempotent_per_batch_number(spark, table):
    def sum_by_key(df):
        return (
            df.groupBy("key")
            .sum("figure")
            .selectExpr("key", "int(`sum(figure)`) AS figure")
        )

    for _ in range(2):
        table.accumulate(
            spark.createDataFrame([("a", 10), ("c", 5)], SCHEMA), sum_by_key, number=7
        )
    assert_rows_equal(table.read(), [("a", 11), ("b", 2), ("c", 5), (None, 3)])


def test_change_sets_are_compacted_into_full_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    for value in (10, -1, 12, 13):
        table.merge(
            spark.createDataFrame([("a", value), (str(value), 0)], SCHEMA),
            deleted="figure < 0",
        )
    assert [version.kind for version in table.versions()] == ["full", "changes"]
    assert_rows_equal(
        table.read(),
        [("a", 13), ("b", 2), (None, 3), ("10", 0), ("-1", 0), ("12", 0), ("13", 0)],
    )


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema=SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_materialise_writes_under_shared_root(spark):
    materialised_df = workspace.materialise(spark.range(10))
    assert materialised_df.count() == 10
    assert all(
        workspace.shared_root(spark).removeprefix("file:") in file
        for file in materialised_df.inputFiles()
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(spark)


def test_latest_manifest_lists_current_data_for_external_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(9))
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    data_paths = [
        str(tmp_path / name)
        for name in max(tmp_path.glob("_versions/*.txt")).read_text().split()
    ]
    assert_rows_equal(spark.read.parquet(*data_paths), [(0,), (1,), (2,)])
