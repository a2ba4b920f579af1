from carepanel.plans.waits import percentiles
from carepanel.sources.tables import RawTables
from tests.support import assert_rows_equal, write_tables


def test_each_waiting_list_is_apportioned_to_areas_as_single_row(
    spark, tmp_path, monkeypatch
):
    base_row = {
        "provider_org_code": "R1",
        "monthyr": "Apr22",
        "treatment_function_name": "Total",
    }
    populated_row = (
        base_row | {"pathway_type": "Open"} | dict.fromkeys(percentiles.BANDS, 2.0)
    )
    bands_df = RawTables(
        spark, write_tables(tmp_path, pathway_bands=[populated_row, base_row])
    )["pathway_bands"]
    bridge_df = spark.sql(
        "SELECT 'R1' AS org_code, explode(array('Q1', 'Q2')) AS area, 2 AS divisor"
    )
    original_split = percentiles.split_to_areas
    input_row_counts = []

    def spy_split_to_areas(facts_df, *args):
        input_row_counts.append(facts_df.count())
        return original_split(facts_df, *args)

    monkeypatch.setattr(percentiles, "split_to_areas", spy_split_to_areas)
    waiting_list_stats = [
        ("Open", 105.0, 87 / 105, 53 / 105, 52.5, 96.6),
        (None, 0.0, None, None, None, None),
    ]
    expected = [
        (2022, 4, area, *stats) for area in ("Q1", "Q2") for stats in waiting_list_stats
    ]
    assert_rows_equal(
        percentiles.compute_wait_distributions(bands_df, bridge_df), expected
    )
    assert input_row_counts == [2]
