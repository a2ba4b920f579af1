"""Test that large, adversarial JSON documents yield the same rows whether parsed in splits or whole."""

import json
import random
from carepanel.sources.tables import SCHEMAS
from carepanel.sources.web import read_json_list
from tests.publications import FETCHED_AT
from tests.support import assert_rows_equal, session_settings

ELEMENT_SCHEMA = "n int, text string"
FRAGMENTS = ['"', "\\", "\\" * 40, "},{", "]", "[", "語", '"items":[', " "]


def make_elements(seed, count):
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 2, 30]))) for _ in range(count)
    )
    return [
        {"n": 1000 * seed + index, "text": text, "items": [{"n": -1}, {"n": -2}]}
        for index, text in enumerate(texts)
    ]


def test_split_parsing_matches_unsplit_parsing(spark):
    def make_json_array(seed):
        return json.dumps(make_elements(seed, 25), ensure_ascii=False)

    bodies = [
        json.dumps(
            {
                "y": make_elements(1, 20),
                "a": {"b": {}, "c": {}},
                "items": make_elements(2, 60),
                "z": make_elements(3, 20),
            }
        ),
        json.dumps(
            {
                "items": [
                    None,
                    7,
                    *make_elements(4, 20),
                    "text",
                    [{}, {}],
                    *make_elements(5, 20),
                ]
            },
            indent=1,
        ),
        f'{{"items": {make_json_array(6)}, "other": {make_json_array(7)}, "items": {make_json_array(8)}}}',
        '{"items": [{"n": 1}]}',
        f'{{"items": {make_json_array(9)}',
        f'{{"items": {make_json_array(10)[:-1]},]}}',
        f'{{"items": {make_json_array(11)}, "later": {make_json_array(12).replace(": 12010", ": nonsense")}}}',
        f'{{"items": {make_json_array(13)}}} {{}}',
        f"[{make_json_array(14)}]",
        None,
    ]
    rows = [
        (index, "north", "list", f"https://a.example/{index}", FETCHED_AT, body)
        for index, body in enumerate(bodies)
    ]
    stale_row = (-1, "north", "list", "https://a.example/3", FETCHED_AT, bodies[0])
    responses_df = spark.createDataFrame([*rows, stale_row], SCHEMAS["web_responses"])
    unsplit_rows = read_json_list(
        responses_df, "list", "items", ELEMENT_SCHEMA
    ).collect()
    assert {row.n // 1000 for row in unsplit_rows if row.n} == {0, 2, 4, 5, 8}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1021"}):
        assert_rows_equal(
            read_json_list(responses_df, "list", "items", ELEMENT_SCHEMA), unsplit_rows
        )
