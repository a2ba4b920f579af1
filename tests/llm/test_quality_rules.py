import random
from collections import Counter

import duckdb

from carepanel.llm.quality_rules import QualityRule, apply_quality_rules
from carepanel.llm.queries import rule_verdicts
from carepanel.llm.statements import RULE_VERDICTS_SQL
from tests.llm.support import documents, generate_text, words
from tests.support import assert_matches_sql, assert_rows_equal, read_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_TEXT = " the ".join(generate_text(1, 60).split())


def reference_base_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", " ", " ", "\n", "\r\n", "\x0b", "\u00a0", "#", "😀"]
    texts = [
        None,
        "",
        " \n\t",
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\nx",
        generate_text(2, 50_000) + " " + generate_text(2, 11),
    ]
    texts += ["".join(rng.choices(alphabet, k=300)) for _ in range(20)]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(20)]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (3, texts[3])]
    assert_rows_equal(
        apply_quality_rules(documents(spark, rows)).select(BASE_COLUMNS),
        (reference_base_counts(*row) for row in rows),
    )


def test_each_rule_rejects_only_violating_text(spark):
    lines = [f"the {word}{i}" for i, word in enumerate(generate_text(3, 30).split())]
    texts_by_rule = {
        "": CLEAN_TEXT,
        "word_length": " ".join(word * 7 for word in generate_text(4, 30).split()),
        "symbols": CLEAN_TEXT.replace(" the ", " the | "),
        "stop_words": generate_text(5, 80, "kra zul qi xu vy"),
        "duplicate_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    results = (
        apply_quality_rules(documents(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in results] == [
        (rule_name, not rule_name) for rule_name in texts_by_rule
    ]


def test_stop_word_rule_applies_only_to_configured_scripts(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(5, 80, "да но ви же ск")),
            (2, generate_text(5, 80, "krä zül qi xu vy")),
        ],
    )
    assert_rows_equal(apply_quality_rules(docs).filter("kept").select("doc_id"), [(1,)])
    cyrillic_results = apply_quality_rules(docs, stop_words=["и"], scripts=["Cyrillic"])
    assert_rows_equal(cyrillic_results.filter("kept").select("doc_id"), [(2,)])


def test_custom_rules_replace_defaults_and_bounds_are_inclusive(spark):
    docs = documents(
        spark, [(count, generate_text(6, count)) for count in (19, 30, 31)]
    )
    assert_rows_equal(
        apply_quality_rules(docs, [QualityRule("long", "n_words", most=30)])
        .filter("kept")
        .select("doc_id"),
        [(30,)],
    )
    assert_rows_equal(
        apply_quality_rules(docs, []).filter("kept").select("doc_id"), [(30,), (31,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_sample_corpus_results_match_sql_without_shuffle_or_python_udfs(
    spark, small_dir
):
    results = rule_verdicts(spark, small_dir)
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    assert_matches_sql(results, RULE_VERDICTS_SQL, connection)
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))

    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(small_dir, "labels")
    }
    eligible_rows = results.filter("n_words >= 20").collect()
    label_matches = [
        row.kept == true_labels[row.doc_id]
        for row in eligible_rows
        if row.doc_id in true_labels
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
