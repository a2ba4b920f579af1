from collections import Counter

import pytest

import corpus_pipeline
from carepanel import workspace
from carepanel.workspace import materialise
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import assert_rows_equal, stopped_at


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(100, 60)
    rows = [(i, generate_text(i, 150), "en", "ab"[i % 2]) for i in range(20)]
    rows += [(20, None), (21, "12 34", "en", "a")]
    rows += [
        (22, rows[0][1], None, "a"),
        (23, replace_random_words(rows[1][1], 0, 1), "en", None),
    ]
    rows += [
        (24, f"{generate_text(24, 90)} {passage}", None, "a"),
        (25, f"{passage} {generate_text(25, 90)}", "en", "a"),
        rows[2],
    ]
    docs = documents(spark, [*rows, (None, generate_text(26, 4000), "en", None)])
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, ""))
        assert docs.columns == corpus_pipeline.COLUMNS
        stage_outputs.append(docs.collect())
    identified, deduplicated, trimmed, mixed = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )

    assert identified == Counter([*range(20), 2, 22, 23, 24, 25, None]) and {
        row.lang for row in stage_outputs[0]
    } == {"en"}
    assert deduplicated == trimmed == Counter([*range(20), 24, 25, None])
    texts = {row.doc_id: row.text for row in stage_outputs[2]}
    assert (
        texts[24].endswith(passage)
        and texts[25] == f" {generate_text(25, 90)}"
        and texts[3] == rows[3][1]
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[2])
    assert mixed[25] == 2 and max(mixed.values()) == 2
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "").filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in pieces) == mixed


def test_downstream_stages_handle_edge_case_texts_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (3, ""), (4, generate_text(0, 30_000)), (None, None)]
    deduplicated_df, trimmed_df, mixed_df, packed_df = (
        stage(spark, documents(spark, rows), "")
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert (
        deduplicated_df.columns
        == trimmed_df.columns
        == mixed_df.columns
        == corpus_pipeline.COLUMNS
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows)
    assert_rows_equal(trimmed_df.select("doc_id", "text"), rows)
    assert_rows_equal(mixed_df.select("doc_id", "text").distinct(), rows)
    assert_rows_equal(
        packed_df.filter("NOT doc_id <=> 4").select("doc_id", "length"),
        [(1, 1), (2, 1), (3, 1), (None, 1)],
    )


def test_interrupted_run_resumes_after_last_completed_stage_and_cleans_up_scratch(
    spark, tiny_dir, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    work_dir = str(tmp_path / "work")
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(scratch_dir))
    expected = Counter(corpus_pipeline.run(spark, tiny_dir).collect())
    assert len(list(scratch_dir.iterdir())) == 1
    with stopped_at(corpus_pipeline, "apply_mix"):
        corpus_pipeline.run(spark, tiny_dir, work_dir)
    for operator in ("keep_identified", "drop_near_duplicates", "remove_repeats"):
        monkeypatch.setattr(
            corpus_pipeline,
            operator,
            lambda *_: pytest.fail("A finished stage ran again."),
        )
    assert Counter(corpus_pipeline.run(spark, tiny_dir, work_dir).collect()) == expected
    assert len(list(scratch_dir.iterdir())) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
