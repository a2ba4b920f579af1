from pyspark.sql import DataFrameWriter

from carepanel.sources.csv_tables import CsvTable
from tests.support import assert_rows_equal, stopped_at

SCHEMA = "publisher string, note string, file_id bigint"


def test_tasks_write_and_list_files_and_failed_append_commits_nothing(
    spark, tmp_path, monkeypatch
):
    expected = [("a/b", ' "x",\r\n', 1), ("a/b", None, None), ("é", "y", 2**62)]
    df = spark.createDataFrame(expected, SCHEMA)
    table = CsvTable(spark, str(tmp_path), SCHEMA, ["publisher"])
    monkeypatch.delattr(DataFrameWriter, "save")
    with stopped_at(type(df), "collect", afterwards=True):
        table.append(df)
    assert not table.exists()

    table.append(df)
    stored_df = table.read()
    assert_rows_equal(stored_df, expected)
    assert not any(name.endswith(".csv") for name in stored_df.inputFiles())
    [success_marker] = tmp_path.glob("*/_SUCCESS")
    csv_by_partition = {
        file.parent.name: file.read_text() for file in success_marker.parent.glob("*/*")
    }
    assert csv_by_partition.keys() == {"by_publisher=a%2Fb", "by_publisher=é"}
    assert (
        csv_by_partition["by_publisher=é"] == f"publisher,note,file_id\né,y,{2**62}\n"
    )
