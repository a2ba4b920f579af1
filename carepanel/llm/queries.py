"""Queries that run the operators with production settings on the full corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from carepanel.llm.chat import (
    format_conversations,
    compute_round_trip_digests,
    with_text_parts,
)
from carepanel.llm.corpus import is_held_out, read_table, resolve_tokenizer_path
from carepanel.llm.divergence import compute_source_divergence
from carepanel.llm.embedding_dedup import find_embedding_duplicates
from carepanel.llm.infilling import apply_fill_in_middle, restored
from carepanel.llm.jaccard_join import cluster_near_duplicates
from carepanel.llm.language import LanguageModel, fit_language_model, identify_languages
from carepanel.llm.mixing import cyclic_weights, plan_mix
from carepanel.llm.packing import pack_pieces
from carepanel.llm.pieces import tokenize_into_pieces
from carepanel.llm.quality_classifier import fit_quality_model, score_quality
from carepanel.llm.quality_rules import apply_quality_rules
from carepanel.llm.substring_dedup import remove_repeats
from carepanel.llm.token_counts import count_tokens
from carepanel.llm.url_filter import classify_urls
from carepanel.llm.url_rules import default_patterns, create_rule_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
QUALITY_THRESHOLD = 0.3
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and compute digests of the content parsed back from the output."""
    return compute_round_trip_digests(format_conversations(with_text_parts(turns)))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding held-out documents."""
    return fit_language_model(docs.filter(~is_held_out()))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix with a budget of 1.5 times the corpus word count and at most two epochs per source."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation formatted with the chat template, along with its loss mask."""
    return format_conversations(
        with_text_parts(read_table(spark, data_dir, "conversations"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the ``held_out`` documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs)).withColumn(
        "held_out", is_held_out()
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix takes from each document, with its source's size and target."""
    return build_mix_plan(read_table(spark, data_dir, "documents")).drop("row_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per piece."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges with a cosine similarity of at least 0.95, and its connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates a 50-byte substring of an earlier one, and a digest of the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(document.text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (removed, span) -> removed + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a classifier trained without the labels of ``held_out`` documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out())), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_columns, array_join("broken_rules", ",").alias("broken_rules")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange each document for fill-in-the-middle training, splitting at line boundaries."""
    return apply_fill_in_middle(read_table(spark, data_dir, "documents"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the output and the restored text."""
    return infilling_examples(spark, data_dir).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching site rule or pattern."""
    site_rules = create_rule_table(spark, ["host", "path", "action"], SITE_RULES)
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), site_rules, default_patterns(spark)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word distribution divergence of each same-language source pair, and each side's 50 most overrepresented terms."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))
