from carepanel.plans.waits import appointments
from tests.support import assert_rows_equal, write_tables


def test_stored_summaries_are_scanned_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    summary_rows = [
        ("north", "Apr_22.csv", "Q1", "Same day", 3, 1),
        ("north", "Apr_22.csv", "Q1", "1 Day", 1, 1),
    ]
    counting_rdd = spark.sparkContext.parallelize(summary_rows, 1).map(
        lambda row: rows_read.add(1) or row
    )
    summaries_df = spark.createDataFrame(counting_rdd, appointments.SUMMARY_SCHEMA)
    monkeypatch.setattr(
        appointments, "appointment_waits_ingest", lambda *_: summaries_df
    )

    shares_df = appointments.appointment_wait_shares(spark, write_tables(tmp_path))
    assert_rows_equal(
        shares_df,
        [(2022, 4, "Q1", "Same day", 3.0, 0.75), (2022, 4, "Q1", "1 Day", 1.0, 0.25)],
    )
    assert shares_df.count() == 2
    assert rows_read.value == len(summary_rows)
