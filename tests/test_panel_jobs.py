import pytest

from carepanel.cli import main
from carepanel.plans.panels.quarterly import (
    PANEL_KEY,
    PANEL_TABLE,
    quarterly_area_panel,
)
from carepanel.plans.panels.refresh import panel_refresh, refresh_table
from carepanel.sources.stored import StoredTable
from carepanel.statements import render_statement
from tests.support import assert_matches_sql, assert_rows_equal, connect, stopped_at


def test_panel_job_writes_panel_and_excluded_files_tables(spark, small_dir, tmp_path):
    quarterly_area_panel(spark, small_dir, str(tmp_path))
    quarterly_area_panel(spark, small_dir, str(tmp_path), bridge_dir=str(tmp_path))
    connection = connect(small_dir)
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/{PANEL_TABLE}").read(),
        render_statement(PANEL_TABLE),
        connection,
    )
    expected_sql = render_statement("panel_files_set_aside")
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/files_set_aside").read(),
        expected_sql,
        connection,
    )


def test_interrupted_refresh_completes_on_rerun(spark, tiny_dir, tmp_path):
    with stopped_at(StoredTable, "merge"):
        panel_refresh(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        panel_refresh(spark, tiny_dir, str(tmp_path)),
        render_statement("panel_refresh"),
        connect(tiny_dir),
    )
    assert_rows_equal(
        panel_refresh(spark, tiny_dir, str(tmp_path)).select("change").distinct(),
        [("unchanged",)],
    )
    stored_df = StoredTable(spark, f"{tmp_path}/{PANEL_TABLE}", PANEL_KEY).read()
    assert_matches_sql(stored_df, render_statement(PANEL_TABLE), connect(tiny_dir))


def test_refresh_applies_inserts_updates_and_deletes(spark, tmp_path):
    def make_panel(*rows):
        schema = "year int, quarter int, org string, a double, b double"
        return spark.createDataFrame([(2020, 1, *row) for row in rows], schema)

    table = StoredTable(spark, str(tmp_path), PANEL_KEY)
    table.replace(
        make_panel(("gone", 1.0, 1.0), ("same", 1.0, None), (None, 1.0, None))
    )
    new_df = make_panel(
        ("new", None, None), ("same", 1.0 + 1e-12, None), (None, 2.0, 0.0)
    )
    expected_changes = [
        ("gone", "deleted", None),
        ("new", "inserted", None),
        ("same", "unchanged", 0),
        (None, "updated", 2),
    ]
    assert_rows_equal(
        refresh_table(table, new_df).drop("year", "quarter"), expected_changes
    )
    assert_rows_equal(table.read(), new_df.collect())


@pytest.mark.parametrize("arguments", [["no_such_job"], ["import_landing_folder"]])
def test_cli_rejects_invalid_job_arguments(arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--data-dir", "unused"])
