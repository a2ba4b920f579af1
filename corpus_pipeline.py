"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the location of the corpus tables.
All but the last return the ``documents`` columns and drop any others. Empty input produces
empty output, and very long texts are not truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from carepanel.llm.corpus import read_table
from carepanel.llm.exchange import freeing_shuffles
from carepanel.llm.jaccard_join import drop_near_duplicates
from carepanel.llm.language import keep_identified
from carepanel.llm.mixing import apply_mix
from carepanel.llm.queries import (
    train_language_model,
    build_mix_plan,
    build_packing_manifest,
)
from carepanel.llm.substring_dedup import remove_repeats
from carepanel.sources.stored import StoredTable
from carepanel.workspace import IterationCheckpoint, temporary_scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language, dropping texts that are null, have no letters or have no clear language.

    If there are no labelled documents to train on, every document containing letters is kept and labelled ``und``.
    """
    return keep_identified(docs.select(COLUMNS), train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates, and drop duplicate rows.

    Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, recompute ``n_chars`` and drop documents left empty.

    Null and empty input texts pass through unchanged. Duplicate rows are not deduplicated against each other.
    """
    deduplicated_df = remove_repeats(docs.select(COLUMNS)).filter(
        "size(spans) = 0 OR kept_text != ''"
    )
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("bigint"),
    }
    return (
        deduplicated_df.select("document.*", "kept_text")
        .withColumns(updated_columns)
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting one row each time a document is sampled.

    Null and empty texts count as zero words and are sampled like any other. Sampling ties are broken by ID.
    """
    return apply_mix(docs.select(COLUMNS), build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into training sequences.

    A null or empty text yields one chunk containing only the EOS token. Equal-length chunks are ordered by hash.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet and deleting its scratch tables.

    Without ``work_dir``, each output is written to the shared folder and replaces the previous one. With it,
    outputs are persisted there by stage name, and a rerun resumes after the last completed stage.
    Use a new ``work_dir`` if the corpus has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    rolling_checkpoint = IterationCheckpoint()
    stage_tables = [
        StoredTable(spark, f"{work_dir}/{name}") if work_dir else rolling_checkpoint
        for name, _ in STAGES
    ]
    n_completed = max(
        (
            stage_no
            for stage_no, table in enumerate(stage_tables, 1)
            if work_dir and table.exists()
        ),
        default=0,
    )
    if n_completed:
        docs = stage_tables[n_completed - 1].read()
    for (_, stage), table in zip(STAGES[n_completed:], stage_tables[n_completed:]):
        with temporary_scratch(spark):
            result = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                docs = table.replace(result)
    return docs
