"""Streams end with the batch result, however their input is ordered, cut and interrupted."""

import os
import random
from datetime import UTC, datetime

import pytest

from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import SCHEMAS
from carepanel.statements import render_statement
from carepanel.streaming.absence import stream_absence_by_area
from carepanel.streaming.facts import stream_revised_quarterly_sums
from carepanel.streaming.landings import stream_new_files
from carepanel.streaming.pathways import stream_pathway_baseline
from carepanel.streaming.referrals import stream_referral_revisions
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    deliver,
    make_landed_file,
    read_rows,
    stopped_at,
    write_tables,
)

STREAMS = {
    stream_new_files: "landed_files",
    stream_absence_by_area: "absence_monthly",
    stream_referral_revisions: "landed_files",
    stream_pathway_baseline: "pathway_bands",
    stream_revised_quarterly_sums: "ratio_facts",
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_two_stops_change_nothing(spark, small_dir, tmp_path, job):
    streamed = STREAMS[job]
    for table in SCHEMAS.keys() - {streamed}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    rows = read_rows(small_dir, streamed)
    random.Random(5).shuffle(rows)

    def run():
        return job(spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1)

    deliver(tmp_path, streamed, rows[0::3])
    deliver(tmp_path, streamed, rows[1::3])
    with stopped_at(StoredTable, "merge", call=1, afterwards=True):
        run()
    with stopped_at(StoredTable, "merge", call=1):
        run()
    deliver(tmp_path, streamed, rows[2::3])
    assert_matches_sql(run(), render_statement(job.__name__), connect(small_dir))


def test_an_adjusted_file_changes_type_when_its_counterpart_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        landed_files=[make_landed_file(2, "referrals", "Admitted-Adjusted-Apr18.xls")],
    )

    def stored():
        return stream_referral_revisions(spark, data_dir, f"{tmp_path}/out")

    assert_rows_equal(
        stored(), [("north", 2018, 4, "admitted - adjusted", 2, 0, 0, 0, None)]
    )
    deliver(
        tmp_path,
        "landed_files",
        [make_landed_file(1, "referrals", "Admitted-Apr18.xls")],
    )
    assert_rows_equal(stored(), [("north", 2018, 4, "admitted", 2, 0, 0, 0, None)])


def test_a_late_baseline_row_changes_all_indices_of_its_provider(spark, tmp_path):
    def row(monthyr, total):
        kind = "Completed Pathways For Admitted Patients"
        return {
            "monthyr": monthyr,
            "pathway_type": kind,
            "treatment_function_name": "Total",
            "total": total,
        }

    data_dir = write_tables(tmp_path, pathway_bands=[row("Jan21", 30.0)])
    assert_rows_equal(
        stream_pathway_baseline(spark, data_dir, f"{tmp_path}/out"),
        [(2020, 4, None, 30, None)],
    )
    deliver(tmp_path, "pathway_bands", [row("May18", 20.0)])
    years_ago = datetime(2018, 6, 1, tzinfo=UTC).timestamp()
    os.utime(
        tmp_path / "pathway_bands.parquet" / "part-1.parquet", (years_ago, years_ago)
    )
    expected = [(2020, 4, None, 30, 1.5), (2018, 1, None, 20, 1)]
    assert_rows_equal(
        stream_pathway_baseline(spark, data_dir, f"{tmp_path}/out"), expected
    )
