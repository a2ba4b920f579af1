import pytest

from carepanel.sources.tables import SCHEMAS
from carepanel.sources.web import read_html_table
from tests.publications import FETCHED_AT
from tests.support import assert_rows_equal

NESTED_TABLE_HTML = (
    "<table><tbody><tr><td>in<table><tr><td>ner</table></td></tr></tbody></table>"
)
PAGES = {
    "no end tags": (
        "<thead><tr><th>no</thead><TBODY id=a><tr><TH>1<td><b>2</b><tr><tr><td>3</td> x </tr></tbody><tbody><tr><td>no",
        [(1, "1", "2"), (2, None, None), (3, "3", None)],
    ),
    "nested tables": (
        f"<table><tbody><tr><td>a<td>b<tr><td>({NESTED_TABLE_HTML})</td><td>c<tr><td><!-- </tbody> -->d<td>e</table><tr><td>no",
        [(1, "a", "b"), (2, "(inner)", "c"), (3, "d", "e")],
    ),
    "the body of an inner table": (
        f"<table><tr><td>{NESTED_TABLE_HTML}<td>no<tr><td>no</table>",
        [(1, "inner", None)],
    ),
    "no body": ("<table><tr><td>1", []),
}


@pytest.mark.parametrize("case", PAGES)
def test_reads_direct_rows_and_cells_of_first_tbody(spark, case):
    page, expected = PAGES[case]
    response = (1, "north", "list", "https://a.example", FETCHED_AT, page)
    responses_df = spark.createDataFrame([response], SCHEMAS["web_responses"])
    assert_rows_equal(
        read_html_table(responses_df, "list", ["first", "second"]).drop("url"), expected
    )
