import csv
import io
import random

import pytest

from carepanel.functions.delimited import match_column_by_name
from carepanel.plans.geography.codes import area_code_lookup
from carepanel.plans.landing.files import archive_csv_members
from carepanel.plans.landing.returns import published_csv_load
from carepanel.sources.delimited import read_csv_files
from carepanel.sources.listing import list_files
from carepanel.sources.published import read_published_csv
from tests.support import assert_rows_equal, session_settings, write_files


def test_large_file_is_split_across_partitions_with_shared_header(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"a.csv": "other,code\n" + "".join(f"x,{number}\n" for number in range(5000))},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        codes_df = read_csv_files(
            list_files(spark, root), {"code": match_column_by_name("code")}
        )
        rows = codes_df.selectExpr("int(code)", "spark_partition_id()").collect()
    assert sorted(code for code, _ in rows) == list(range(5000))
    assert len({partition_id for _, partition_id in rows}) > 4


def test_published_header_matching_ignores_punctuation(spark, tmp_path):
    files = {
        "a.csv": "\ufeffDate,Org Code,FTE Days Available,FTE Days Sick,SA Rate (%)\n2018-APR,007,*,1.5,NA\n",
        "b.csv": "SA.Rate....,Unknown,ORG_CODE\n4.2,x, R1\n",
    }
    root = write_files(tmp_path, files)
    unparseable_values = [("fte_days_available", "*")]
    assert_rows_equal(
        read_published_csv(spark, "absence_history", root).drop(
            "path", "line_no", "problem", "record"
        ),
        [
            ("2018-APR", None, "007", None, 1.5, None, None, unparseable_values),
            (None, None, " R1", None, None, None, 4.2, []),
        ],
    )
    with pytest.raises(ValueError, match="table"):
        read_published_csv(spark, "sheet_cells", root)


def test_quoted_newlines_are_preserved_across_file_splits(spark, tmp_path):
    rng, buffer = random.Random(5), io.StringIO()
    records = [
        [str(number), "".join(rng.choices('a,"\n\r', k=6))] for number in range(1500)
    ]
    csv.writer(buffer).writerows([["id", "the\nnote"], *records])
    root = write_files(
        tmp_path,
        {
            "broken.csv": buffer.getvalue() + '9,5" pipe\n',
            "plain.csv": "id\n" + "7\n" * 9000,
        },
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        parsed_df = read_csv_files(
            list_files(spark, root),
            {
                "id": match_column_by_name("id"),
                "note": match_column_by_name("the\nnote"),
            },
        )
        assert_rows_equal(
            parsed_df.select("id", "note"),
            [*records, ("9", '5" pipe'), *[("7", None)] * 9000],
        )
        partition_counts_df = (
            parsed_df.selectExpr("path", "spark_partition_id()")
            .distinct()
            .groupBy("path")
            .count()
        )
        assert_rows_equal(
            partition_counts_df.selectExpr("path", "count > 4"),
            [("broken.csv", True), ("plain.csv", True)],
        )
