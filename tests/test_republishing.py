"""Test loading files that are republished under the same name. All data is synthetic."""

import os

import pytest

from carepanel.plans.capacity.absence import absence_monthly_tidy
from carepanel.plans.landing import returns
from carepanel.plans.landing.returns import (
    csv_load_problems,
    load_published_files,
    republished_csv_refresh,
)
from carepanel.sources.tables import RawTables
from carepanel.streaming.absence import stream_absence_by_area
from carepanel.streaming.pathways import stream_pathway_baseline
from tests.publications import FETCHED_AT, record
from tests.support import assert_rows_equal, get_file_mtimes, write_files, write_tables

HEADER = "Date,Org Code,FTE Days Available\n"


def read_stored_rows(spark, data_dir, table="absence_monthly"):
    return RawTables(spark, data_dir)[table].select("org_code", "fte_days_available")


def test_changed_file_replaces_only_its_own_rows(spark, tmp_path, caplog):
    initial_files = {
        "absence_history.csv": HEADER
        + '2018-APR,A,1\n2018-APR,A,1\n2018-APR,A,1\n2018-MAY,A,"1,234"\n2018-JUN,A,5\n',
        "absence_monthly/_04.csv": HEADER + "30/04/2022,A,1\n",
        "absence_monthly/05.csv": HEADER + "31/05/2022,A,2\nsurplus,,,\n",
        "absence-monthly/misplaced.csv": HEADER,
    }
    landing_dir = write_files(tmp_path / "published", initial_files)
    data_dir = str(tmp_path / "raw")
    load_published_files(RawTables(spark, data_dir), landing_dir)
    assert "absence-monthly/misplaced.csv" in caplog.text
    assert_rows_equal(
        csv_load_problems(spark, data_dir).drop("source"),
        [
            ("absence_history.csv", 5, "fte_days_available", "1,234", "not a number"),
            ("absence_monthly/05.csv", 3, None, "surplus,,,", "4 fields instead of 3"),
        ],
    )

    updated_files = {
        "absence_history.csv": HEADER + "2018-MAY,A,1234\n2018-APR,A,1.0\n,B,7\n",
        "absence_monthly/05.csv": HEADER + "31/05/2022,A,2\n31/05/2022,B,NA\n",
        "absence_monthly/06.csv": HEADER + "30/06/2022,A,3\n",
    }
    write_files(tmp_path / "published", initial_files | updated_files)
    assert_rows_equal(
        republished_csv_refresh(spark, data_dir, landing_dir).drop("source"),
        [
            ("absence_history.csv", "2018-APR", 1, 1, 0, 2),
            ("absence_history.csv", "2018-MAY", 1, 1234, 1, 1),
            ("absence_history.csv", "2018-JUN", 0, 0, 0, 1),
            ("absence_history.csv", None, 1, 7, 1, 0),
            ("_04.csv", "30/04/2022", 1, 1, 0, 0),
            ("05.csv", "31/05/2022", 2, 2, 1, 0),
            ("06.csv", "30/06/2022", 1, 3, 1, 0),
        ],
    )
    skipped_files_df = RawTables(spark, data_dir).editions().filter("NOT is_new")
    assert_rows_equal(skipped_files_df.select("path"), [("absence_monthly/_04.csv",)])
    assert_rows_equal(
        absence_monthly_tidy(spark, data_dir).selectExpr(
            "count(*)", "sum(denominator)"
        ),
        [(7, 1248)],
    )
    assert csv_load_problems(spark, data_dir).isEmpty()

    mtimes_before = get_file_mtimes(tmp_path / "raw")
    load_published_files(RawTables(spark, data_dir), landing_dir)
    assert get_file_mtimes(tmp_path / "raw") == mtimes_before


def test_verify_detects_content_change_with_same_size_and_mtime(spark, tmp_path):
    raw = RawTables(
        spark, write_tables(tmp_path / "raw", absence_monthly=[{"org_code": "Other"}])
    )
    for days in (1, 2):
        landing_dir = write_files(
            tmp_path / "in", {"absence_monthly.csv": f"{HEADER},A,{days}\n"}
        )
        os.utime(f"{landing_dir}/absence_monthly.csv", (0, 1))
        load_published_files(raw, landing_dir, verify=True)
    assert_rows_equal(
        read_stored_rows(spark, raw.data_dir), [("A", 2), ("Other", None)]
    )


def test_absence_stream_retracts_previous_file_version(spark, tmp_path):
    seed_row = {"date_text": "30/04/2022", "org_code": "A", "fte_days_available": 100.0}
    org_records = [(1, "A", FETCHED_AT, record(role="RO197"))]
    raw = RawTables(
        spark,
        write_tables(
            tmp_path / "raw", absence_monthly=[seed_row], org_records=org_records
        ),
    )
    expected_by_version = {
        "30/04/2022,A,0.1\n31/05/2022,A,0.2\n31/05/2022,A,0.1\n": [
            (4, 100.1),
            (5, 0.3),
        ],
        "30/04/2022,A,7\n": [(4, 107)],
    }
    for csv_body, expected in expected_by_version.items():
        load_published_files(
            raw,
            write_files(tmp_path / "in", {"absence_monthly.csv": HEADER + csv_body}),
        )
        result_df = stream_absence_by_area(spark, raw.data_dir, f"{tmp_path}/out")
        assert_rows_equal(result_df.select("month", "denominator"), expected)


def test_pathway_stream_retracts_previous_file_version(spark, tmp_path):
    raw = RawTables(spark, str(tmp_path / "raw"))
    category_fields = "Completed Pathways For Admitted Patients,Total"
    header = "monthyr,pathway_type,treatment_function_name,total\n"
    expected_by_version = {
        f"May18,{category_fields},20\nJan21,{category_fields},30\n": [
            (2018, 1, None, 20, 1),
            (2020, 4, None, 30, 1.5),
        ],
        f"Jan21,{category_fields},40\n": [(2020, 4, None, 40, None)],
    }
    for csv_body, expected in expected_by_version.items():
        load_published_files(
            raw, write_files(tmp_path / "in", {"pathway_bands.csv": header + csv_body})
        )
        assert_rows_equal(
            stream_pathway_baseline(spark, raw.data_dir, f"{tmp_path}/out"), expected
        )
