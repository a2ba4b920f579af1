"""Mix data sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit into its target. The remainder is filled
with its documents in order of the sampling key ``-ln(u) / quality``, with ``u`` uniform: every prefix
of that order is a weighted sample (Efraimidis and Spirakis, 2006). ``u`` is a hash of the row, so the
result is stable across reruns and task retries. Texts are scanned once to measure them and are never sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    nanvl,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carepanel.llm.corpus import text_or_empty, split_on_whitespace
from carepanel.llm.prefix_sums import with_exclusive_prefix_sum
from carepanel.operators.relational import null_safe_join, aggregate_by, with_columns
from carepanel.workspace import materialise

SourceWeights = Callable[[DataFrame], DataFrame]

LEAST_QUALITY, GREATEST_QUALITY = 1e-6, 1e6


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> SourceWeights:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(float(others))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> SourceWeights:
    """Assign weights by repeating ``cycle`` over the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        range_partitioned = sources.repartitionByRange(asc_nulls_last("source"))
        with_partition_id = materialise(
            range_partitioned.withColumn("stretch", spark_partition_id())
        )
        ranked = with_exclusive_prefix_sum(
            with_partition_id, [], ["source NULLS LAST"], "1"
        )
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("total_before") % len(cycle)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any source's shortfall to the others (water-filling).

    ``level`` is the target per unit of weight. Each iteration caps the sources whose target exceeds their
    capacity and raises the level for the rest, until no more sources are capped.
    """
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity < weight * level
        budget = F.sum(
            budget_share * col("source_size") - when(is_capped, capacity).otherwise(0)
        )
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped), budget, F.sum(when(~is_capped, weight))
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity, weight * level).cast("double")
            )
        level = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _row_key() -> Column:
    return xxhash64(
        text_or_empty(), col("source").isNull(), col("source").cast("string")
    )


def _with_size_and_quality(docs: DataFrame, quality: Column | None) -> DataFrame:
    tokenised = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        _row_key().alias("row_key"),
        split_on_whitespace(text_or_empty()).alias("words"),
        *([] if quality is None else [quality.cast("double").alias("quality")]),
    )
    size = F.size("words").cast("bigint")
    raw_quality = (
        try_divide(F.size(array_distinct("words")), size)
        if quality is None
        else col("quality")
    )
    clamped_quality = least(
        greatest(nanvl(raw_quality, lit(0.0)), lit(LEAST_QUALITY)),
        lit(GREATEST_QUALITY),
    )
    return tokenised.select(
        "doc_id",
        "source",
        "row_key",
        size.alias("size"),
        clamped_quality.alias("quality"),
    )


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 1,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample, and the resulting word count (``taken``).

    ``size`` is the word count of a document and ``source_size`` that of its source. A budget of
    ``budget_share`` times the total word count is allocated by weight, with each ``target`` capped at
    ``max_epochs`` times the source's size. Documents are never split, so a source misses its target by at
    most half a document. ``quality`` is an expression over ``docs`` that defaults to the fraction of distinct
    words; null, NaN and values below ``LEAST_QUALITY`` are treated as ``LEAST_QUALITY``.

    Each input row, including duplicates and null ids, produces one output row. A null text has size 0, and a
    null source is treated as its own source. Sampling key ties are broken by ``doc_id``. Other columns are ignored.
    Very long texts are not truncated, and empty input produces empty output.
    """
    doc_stats = materialise(_with_size_and_quality(docs, quality))
    source_stats = aggregate_by(
        doc_stats,
        ["source"],
        source_size="sum(size)",
        n_docs="count(*)",
        mean_quality="avg(quality)",
    )
    sources = _allocate_budget(
        materialise(weights(source_stats)), budget_share, max_epochs
    )

    uniform = f"(shiftrightunsigned(xxhash64({int(seed)}L, doc_id, row_key), 12) + 0.5D) / {2**52}"
    keyed = with_columns(
        null_safe_join(doc_stats, sources, ["source"]),
        sample_key=f"-ln({uniform}) / quality",
    )
    # Keys are roughly exponential, so this splits a source of n documents into sqrt(n) range buckets of similar size.
    bucketed = with_columns(
        keyed, stretch="floor(-expm1(-sample_key * mean_quality) * sqrt(n_docs))"
    )
    with_prefix_sum = with_exclusive_prefix_sum(
        materialise(bucketed), ["source"], ["sample_key", "doc_id", "row_key"], "size"
    )

    epochs = "coalesce(floor(try_divide(target, source_size)), 0)"
    copies = f"int({epochs}) + int(total_before + size / 2 < target - {epochs} * source_size)"
    return with_columns(with_prefix_sum, copies=copies).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
        "quality",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, as many times as its ``plan_mix`` plan specifies.

    Rows with the same id, source and text are interchangeable: one of them supplies all their copies.
    The texts are shuffled once.
    """
    # Wrapping the id in a struct makes a plain equi-join null-safe, and that join reuses the window's shuffle.
    join_keys = ["row_key", "id"]
    id_struct = struct("doc_id").alias("id")
    rows = docs.select(_row_key().alias("row_key"), id_struct, struct("*").alias("row"))
    numbered = with_columns(
        rows, nth="row_number() OVER (PARTITION BY row_key, id ORDER BY row_key)"
    )
    copy_counts = aggregate_by(
        plan.select("row_key", id_struct, "copies"),
        join_keys,
        copies="int(sum(copies))",
    ).filter("copies > 0")
    return (
        numbered.filter("nth = 1")
        .join(copy_counts, join_keys)
        .selectExpr("inline(array_repeat(row, copies))")
    )
