"""Test the load ledger with deleted, renamed and mistakenly republished files. All data is synthetic."""

import pytest

from carepanel.plans.landing import returns
from carepanel.plans.landing.ledger import (
    csv_folder_status,
    csv_load_history,
    csv_load_undo,
)
from carepanel.plans.landing.returns import (
    load_published_files,
    republished_csv_refresh,
)
from carepanel.sources.editions import LEDGER_TABLE
from carepanel.sources.tables import RawTables
from carepanel.streaming.pathways import stream_pathway_baseline
from tests.support import assert_rows_equal, get_file_mtimes, stopped_at, write_files


def make_absence_csv(*days):
    return "Date,FTE Days Available\n" + "".join(f"May,{value}\n" for value in days)


def read_stored_days(raw, table="absence_monthly"):
    return sorted(row.fte_days_available for row in raw.current(table).collect())


def get_load_id(raw, path):
    return raw.editions().filter(f"path = '{path}'").first().load_id


@pytest.fixture
def raw(spark, tmp_path):
    return RawTables(spark, str(tmp_path / "raw"))


@pytest.fixture
def publish(tmp_path_factory):
    """Return a factory that writes monthly absence CSVs and any extra files to a new landing directory."""

    def make_landing_dir(extra_files=None, **monthly_csvs):
        files = {
            f"absence_monthly/{name}.csv": text for name, text in monthly_csvs.items()
        }
        return write_files(
            tmp_path_factory.mktemp("published"), files | (extra_files or {})
        )

    return make_landing_dir


def test_folder_status_classifies_files_without_writing(spark, raw, publish, tmp_path):
    load_published_files(
        raw,
        publish(
            same=make_absence_csv(1),
            revised=make_absence_csv(2),
            old=make_absence_csv(3),
        ),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    landing_dir = publish(
        {"notes.txt": "", "_more.txt": ""},
        same=make_absence_csv(1),
        revised=make_absence_csv(20),
        _new=make_absence_csv(3),
    )
    assert_rows_equal(
        csv_folder_status(spark, raw.data_dir, landing_dir).select(
            "path", "status", "copy_of"
        ),
        [
            ("absence_monthly/same.csv", "unchanged", None),
            ("absence_monthly/revised.csv", "changed", None),
            ("absence_monthly/old.csv", "gone", None),
            ("absence_monthly/_new.csv", "new", "absence_monthly/old.csv"),
            ("notes.txt", "no_table", None),
            ("_more.txt", "no_table", None),
        ],
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_renamed_file_is_counted_once_and_table_without_files_is_unchanged(
    spark, raw, publish
):
    load_published_files(
        raw,
        publish(
            {"absence_history.csv": make_absence_csv(9)},
            a=make_absence_csv(1),
            old=make_absence_csv(2, 2),
        ),
    )
    renamed_file_dir = publish(a=make_absence_csv(1), new=make_absence_csv(2, 2))
    with stopped_at(returns, "deliver"):
        load_published_files(raw, renamed_file_dir, withdraw_missing=True)
    assert read_stored_days(raw) == [1, 2, 2]
    changes_df = republished_csv_refresh(
        spark, raw.data_dir, renamed_file_dir, withdraw_missing=True
    )
    assert_rows_equal(
        changes_df.select("file_name", "records", "added", "withdrawn"),
        [
            ("absence_history.csv", 1, 0, 0),
            ("a.csv", 1, 0, 0),
            ("old.csv", 0, 0, 2),
            ("new.csv", 2, 2, 0),
        ],
    )
    assert read_stored_days(raw) == [1, 2, 2]


def test_missing_file_is_withdrawn_only_on_request_and_can_be_reloaded(
    spark, raw, publish
):
    full_dir = publish(a=make_absence_csv(1), b=make_absence_csv(2))
    partial_dir = publish(a=make_absence_csv(1))
    steps = [
        (full_dir, False, [1, 2]),
        (partial_dir, False, [1, 2]),
        (partial_dir, True, [1]),
        (partial_dir, True, [1]),
        (full_dir, True, [1, 2]),
    ]
    for landing_dir, withdraw_missing, expected in steps:
        load_published_files(raw, landing_dir, withdraw_missing=withdraw_missing)
        assert read_stored_days(raw) == expected
    history_df = csv_load_history(spark, raw.data_dir).filter("endswith(path, 'b.csv')")
    expected = [
        (1, "added", False, None),
        (2, "withdrawn", False, None),
        (3, "added", True, 1),
    ]
    assert_rows_equal(
        history_df.select("entry_no", "change", "is_current", "records"), expected
    )


def test_undo_rolls_back_one_load_and_its_files_are_not_reloaded(spark, raw, publish):
    load_published_files(raw, publish(a=make_absence_csv(1), b=make_absence_csv(2)))
    good_load_id = get_load_id(raw, "absence_monthly/a.csv")
    bad_landing_dir = publish(a="<html>\nNot found\n", c=make_absence_csv(3))
    load_published_files(raw, bad_landing_dir)
    bad_load_id = (
        csv_load_history(spark, raw.data_dir)
        .filter("records = 0 AND set_aside = 1")
        .first()
        .load_id
    )

    changes_df = csv_load_undo(spark, raw.data_dir, bad_load_id).select(
        "file_name", "records", "added", "withdrawn"
    )
    assert_rows_equal(
        changes_df, [("a.csv", 1, 1, 0), ("b.csv", 1, 0, 0), ("c.csv", 0, 0, 1)]
    )
    csv_load_undo(spark, raw.data_dir, bad_load_id)
    load_published_files(raw, bad_landing_dir, verify=True)
    assert read_stored_days(raw) == [1, 2]
    csv_load_undo(spark, raw.data_dir, good_load_id)
    assert read_stored_days(raw) == []


def test_undo_raises_if_load_is_unknown_or_previous_version_is_deleted(spark, raw):
    entries = [
        (
            "absence_monthly",
            "absence_monthly.csv",
            entry_no,
            1,
            None,
            load_id,
            load_id,
            1,
            True,
            replaces,
        )
        for entry_no, load_id, replaces in [
            (1, "cleared", None),
            (2, "current", "cleared"),
        ]
    ]
    returns.append_to_ledger(
        raw, spark.createDataFrame(entries, raw.schema(LEDGER_TABLE))
    )
    with pytest.raises(ValueError, match="no load"):
        csv_load_undo(spark, raw.data_dir, "it's unknown")
    with pytest.raises(FileNotFoundError, match="cleared"):
        csv_load_undo(spark, raw.data_dir, "current")
    assert raw.current(LEDGER_TABLE).count() == 2


def test_stream_does_not_double_count_version_replaced_and_restored_before_it_runs(
    spark, raw, publish, tmp_path
):
    header = "monthyr,pathway_type,treatment_function_name,total\n"
    pathway_type = "Completed Pathways For Admitted Patients"
    for total in (20, 999):
        load_published_files(
            raw,
            publish(
                {"pathway_bands.csv": f"{header}May18,{pathway_type},Total,{total}\n"}
            ),
        )
    csv_load_undo(spark, raw.data_dir, get_load_id(raw, "pathway_bands.csv"))
    assert_rows_equal(
        stream_pathway_baseline(spark, raw.data_dir, f"{tmp_path}/out"),
        [(2018, 1, None, 20, 1)],
    )
