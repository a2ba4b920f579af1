import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carepanel.llm.infilling import InfillingConfig, apply_fill_in_middle, restored
from carepanel.llm.queries import infilling_digests
from carepanel.llm.statements import INFILLING_DIGESTS_SQL
from tests.llm.support import connect_corpus, documents
from tests.support import assert_matches_sql, assert_rows_equal

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}


def reference_infill(doc_id, text, settings):
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    text, draws = text or "", [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    if (
        not text
        or any(sentinel in text for sentinel in settings.sentinels)
        or draws[2] % 100 >= settings.rate
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(settings.sentinels, parts)
    )
    form = "spm" if draws[3] % 100 < settings.suffix_first_rate else "psm"
    output = (suffix + prefix if form == "spm" else prefix + suffix) + middle
    return doc_id, len(units), form, len(parts[0]), len(parts[1]), output, text


def make_edge_case_rows():
    rng = random.Random(3)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        " ",
        "\t",
        "a",
        "é",
        "語",
        "😀",
        "<",
        "<P",
        "S>",
        "M",
        "\x00",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        None,
        "",
        "\n",
        "x",
        "a <P> b\nc",
        "<M>",
        "line 語\n" * 400_000,
        "no break " * 30_000,
    ]
    return [
        *enumerate(texts, -20),
        (None, "no\nid\nat all"),
        (5, "twice\nthe\nsame"),
        (5, "twice\nthe\nsame"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig("word", seed=1, rate=50, suffix_first_rate=0),
        InfillingConfig(
            "character",
            seed=2,
            rate=90,
            suffix_first_rate=70,
            sentinels=("<|pre|>", "«mid»", "<|suffix|>"),
        ),
    ],
)
def test_outputs_match_reference_and_round_trip(spark, settings):
    rows = make_edge_case_rows()
    infilled_df = apply_fill_in_middle(documents(spark, rows), settings)
    round_trip_df = infilled_df.withColumn(
        "restored", restored(col("output"), col("form"), settings)
    )
    assert_rows_equal(round_trip_df, [reference_infill(*row, settings) for row in rows])


def test_round_trip_preserves_invalid_utf8(spark):
    docs = spark.range(30).selectExpr(
        "id AS doc_id", "string(X'80610AFF0AE80A62C3') AS text"
    )
    hex_df = apply_fill_in_middle(docs, InfillingConfig("character")).select(
        F.hex(restored(col("output"), col("form")))
    )
    assert_rows_equal(hex_df.distinct(), [("80610AFF0AE80A62C3",)])


def test_malformed_outputs_restore_to_null(spark):
    rows = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("<S>c<P>a<M>b", "plain", "<S>c<P>a<M>b"),
        ("<S>c<P>a<M>b", "psm", None),
        ("<P>a<S>c", "psm", None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<S>c<P>a<M>b", "other", None),
        ("abc", None, None),
        (None, "plain", ""),
    ]
    input_df = spark.createDataFrame(
        rows, "output string, form string, text string"
    ).coalesce(1)
    assert_rows_equal(
        input_df.withColumn("text", restored(col("output"), col("form"))), rows
    )


@pytest.mark.parametrize(
    "sentinels",
    [("p", "p", "s"), ("aba", "m", "s"), ("<P>", ">M", "<S>"), ("", "m", "s")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="Sentinels"):
        InfillingConfig(sentinels=sentinels)


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_fill_in_middle(documents(spark, []))
        .select(restored(col("output"), col("form")))
        .collect()
        == []
    )


def test_digests_match_sql_without_shuffle(spark, small_dir):
    digests = infilling_digests(spark, small_dir)
    assert "Exchange" not in digests._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(digests, INFILLING_DIGESTS_SQL, connect_corpus(small_dir))
