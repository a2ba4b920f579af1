from carepanel.plans.capacity.totals import published_totals_check
from tests.publications import make_bed_sheet, sheet
from tests.support import assert_rows_equal, make_landed_file, write_tables


def test_reconciles_synthetic_workbooks_against_published_totals(spark, tmp_path):
    occupied_rows = {
        1: ["Code", "Q1 2020", "Q2 2020", "Q2 2020"],
        2: [None, 10.0, "-", 5.0],
        3: ["A", 10.5, 2.0, 3.0],
    }
    covid_rows = {1: ["Q1 2020", "Code"], 2: [4.0, "A"]}
    staff_rows = {
        2: ["April 2018 monthly data"],
        4: ["Organisation code", "Total", "Managers", "Consultant"],
        5: ["Organisation code", 3.0, 1.0, "2"],
        6: ["A", 2.0, 1.0, 2.0],
        7: ["A", 2.0, "*"],
    }
    cells = [
        *make_bed_sheet(1, "Q4 2020/21", ("A", 9000, 80), (None, 999, "-")),
        *sheet(2, "Occupied_Beds_Quarter", occupied_rows),
        *sheet(2, "Covid_Beds_Quarter", covid_rows, 2),
        *sheet(3, "Staff", staff_rows, 4),
    ]
    files = [
        make_landed_file(file_id, folder, "a.xlsx")
        for file_id, folder in enumerate(["beds_day", "covid", "workforce"], 1)
    ]
    acute_metric = "Bed availability - day - General & Acute"
    total_metric = "Bed availability - day - Total"
    assert_rows_equal(
        published_totals_check(
            spark, write_tables(tmp_path, landed_files=files, sheet_cells=cells)
        ),
        [
            (1, acute_metric, "denominator", 9999, 2, 0, 9999, "agrees"),
            (1, acute_metric, "numerator", 9999, 2, 1, 80, "under"),
            (1, total_metric, "denominator", 9999, 2, 0, 2, "under"),
            (1, total_metric, "numerator", 9999, 2, 0, 2, "under"),
            (2, "Q1 2020", "occupied_beds", 10, 1, 0, 10.5, "agrees"),
            (2, "Q1 2020", "covid_beds", None, 1, 0, 4, "no_total"),
            (2, "Q2 2020", "occupied_beds", None, 1, 0, 5, "no_total"),
            (2, "Q2 2020", "covid_beds", None, 1, 1, 0, "no_total"),
            (3, "Total", "fte", 3, 2, 0, 4, "over"),
            (3, "Managers", "fte", 1, 2, 1, 1, "agrees"),
            (3, "Consultant", "fte", None, 2, 1, 2, "no_total"),
        ],
    )
