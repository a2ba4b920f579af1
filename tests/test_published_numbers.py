import re

from carepanel.sources.published import read_published_csv
from tests.support import assert_rows_equal, write_files


def test_na_marker_becomes_null_without_being_cast(spark, tmp_path):
    lines = ["org_code,sa_rate", "a,NA", 'b,"NA"', '"",1.5', "d,many", 'e,""', "f,NaN"]
    records_df = read_published_csv(
        spark, "absence_history", write_files(tmp_path, {"a.csv": "\n".join(lines)})
    )
    valid_rows = [("a", None, []), ("b", None, []), (None, 1.5, []), ("e", None, [])]
    expected = [*valid_rows, ("d", None, ["many"]), ("f", None, ["NaN"])]
    assert_rows_equal(
        records_df.select("org_code", "sa_rate", "unreadable.text"), expected
    )
    plan = records_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"sa_rate#\d+ = NA\)\) null else try_cast\(sa_rate", plan)
