import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carepanel.llm.mixing import apply_mix, fixed_weights, plan_mix
from carepanel.llm.queries import build_mix_plan
from carepanel.workspace import materialise
from tests.llm.support import documents, generate_text, words
from tests.support import assert_rows_equal


def test_caps_targets_and_redistributes_excess(spark):
    # In sort order, the sources have weights 3, 1, 2, 3 and share a budget of 1.5 * 2000 words. "B" is capped first, then "é".
    doc_counts = {"B": 10, "a": 100, "é": 35, None: 55}
    rows = [
        (None, generate_text(seed, 10), "en", source)
        for source, count in doc_counts.items()
        for seed in range(count)
    ]
    plan = build_mix_plan(
        documents(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)])
    )
    totals = plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    assert_rows_equal(
        totals,
        [
            ("B", 100, 200, 200),
            ("é", 350, 700, 700),
            (None, 550, 1100, 1100),
            ("a", 1000, 1000, 1000),
        ],
    )


def test_plan_matches_reference_weighted_sampling(spark):
    rows = [
        (
            i,
            generate_text(i, i % 30, "ka lo") if i % 11 else None,
            "en",
            ("a", "a", None)[i % 3],
        )
        for i in range(500)
    ]
    docs, expected = documents(spark, rows), []
    hash_expr = "xxhash64(5L, doc_id, xxhash64(nvl(text, ''), isnull(source), source))"
    hashes = dict(docs.selectExpr("doc_id", hash_expr).collect())
    for source, share in (("a", 0.3), (None, 0.7)):
        doc_words = {
            doc_id: words(text)
            for doc_id, text, _, doc_source in rows
            if doc_source == source
        }
        epochs, remaining = divmod(
            share * 1.2 * sum(len(words(row[1])) for row in rows),
            sum(map(len, doc_words.values())),
        )

        def sampling_key(doc_id):
            quality = (
                len(set(doc_words[doc_id])) / len(doc_words[doc_id])
                if doc_words[doc_id]
                else 1e-6
            )
            return -math.log(((hashes[doc_id] % 2**64 >> 12) + 0.5) / 2**52) / quality

        for doc_id in sorted(doc_words, key=sampling_key):
            expected.append((doc_id, epochs + (len(doc_words[doc_id]) / 2 < remaining)))
            remaining -= len(doc_words[doc_id])
    plan = plan_mix(
        docs, fixed_weights({"a": 3, None: 7}), budget_share=1.2, max_epochs=9, seed=5
    )
    assert_rows_equal(plan.select("doc_id", "copies"), expected)


def test_allocates_full_epochs_first_and_approximates_source_targets(spark):
    docs = documents(
        spark, [(i, generate_text(i, i % 40), "en", "aabc"[i % 4]) for i in range(600)]
    )
    weights = fixed_weights({"a": 1, "b": 2}, others=1.5)
    plan = plan_mix(docs, weights, 1.2, 3).collect()
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        epochs = int(rows[0].target // rows[0].source_size)
        assert {row.copies for row in rows} == {epochs, epochs + 1}
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 20
    assert_rows_equal(plan_mix(docs.repartition(5), weights, 1.2, 3), plan)


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    plan = plan_mix(
        docs, fixed_weights({"only": 1}), 0.05, quality=expr("if(doc_id % 2 = 0, 3, 1)")
    )
    copies_by_quality = dict(plan.groupBy("quality").sum("copies").collect())
    assert sum(copies_by_quality.values()) == 1000 and copies_by_quality[
        3
    ] / copies_by_quality[1] == pytest.approx(2.85, rel=0.2)


def test_plans_and_replicates_edge_case_rows(spark):
    rows = [(1, "a b", "en", "x")] * 2 + [(1, "c d e", None, "x")]
    rows += [(None, "f", "en", None), (2, None), (3, "", "en", "y")]
    docs = documents(spark, [*rows, (4, generate_text(0, 50_000), "en", "z")])
    plan = build_mix_plan(docs)
    assert sorted(row.size for row in plan.collect()) == [0, 0, 1, 2, 2, 3, 50_000]
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    copies = Counter(
        row.text for row in mixed_df.filter("doc_id IS NULL OR doc_id < 4").collect()
    )
    assert copies == {"a b": 4, "c d e": 2, "f": 2, None: 2}


def test_shuffles_texts_once_when_plan_is_not_broadcast(spark, capsys):
    docs = documents(spark, [(i, generate_text(i, 5), "en", "a") for i in range(10)])
    apply_mix(docs, materialise(build_mix_plan(docs)).hint("merge")).explain()
    physical_plan = capsys.readouterr().out
    assert "SortMergeJoin" in physical_plan and physical_plan.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, build_mix_plan(docs)).collect() == []
