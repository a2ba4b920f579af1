"""Aggregation, join and deduplication helpers that treat null as an ordinary key value."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from carepanel.functions.sql import identifier, struct_of

ROWS_PER_BLOCK = 256
FILTER_WORDS = 1 << 21

# Cells and wide rows of counts expand to about 25 times their on-disk size in a sort or hash table.
STORED_BYTES_PER_TASK = 1 << 23
UNPACKED_BYTES_PER_TASK = 1 << 26


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_columns_evaluated_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of re-evaluating them."""
    fields = ", ".join(f"{sql} AS {identifier(name)}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute each measure, given as a SQL aggregate expression."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {identifier(name)}") for name, sql in measures.items())
    )


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count that saturates the cluster and is at least the session's shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key at full parallelism, for work that is expensive relative to its input size."""
    return df.repartition(default_partition_count(df.sparkSession), *keys)


def estimate_partitions_from_stats(df: DataFrame) -> int:
    """Estimate the partitions needed to fit ``df`` in memory, from its largest source table of known size."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    return (
        max((size for size in sizes if size < unknown_size), default=0)
        // STORED_BYTES_PER_TASK
        + 1
    )


def estimate_partitions_from_scan(df: DataFrame) -> int:
    """Estimate the partitions needed to fit numeric and string data in memory, by scanning the string lengths.

    On-disk size is a poor guide for wide rows of zeros or nulls, which are hundreds of times larger in memory.
    """
    string_lengths = (
        f"coalesce(octet_length({identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{8 * len(df.columns)}L", *string_lengths])
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        // UNPACKED_BYTES_PER_TASK
        + 1
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition like ``spread`` ahead of a sort or aggregation, scaling the partition count with table size."""
    return df.repartition(
        max(
            default_partition_count(df.sparkSession), estimate_partitions_from_stats(df)
        ),
        *keys,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    non_key_struct = struct_of(name for name in df.columns if name not in keys)
    deduplicated = aggregate_by(
        df,
        keys,
        picked=f"{agg_function}({non_key_struct}, struct({', '.join(order_by)}))",
    )
    return deduplicated.selectExpr(*keys, "picked.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row according to ``order_by``.

    This uses an aggregate, so each task shuffles one row per key regardless of the number of duplicates.
    """
    return _select_row_per_key(df, keys, order_by, "max_by")


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    Also use this when the join keys may be skewed in ``df``. Adaptive query execution can only split a
    skewed key if the join does not share its shuffle with an upstream or downstream aggregate, and a
    join on null-safe keys never shares one.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def block_id_expr(position_col: str) -> str:
    """Return a SQL expression for a row's block ID, where a block is ``ROWS_PER_BLOCK`` consecutive positions."""
    return f"greatest({position_col}, 0) div {ROWS_PER_BLOCK}"


def block_bitmap_expr(position_col: str) -> str:
    """Return a SQL aggregate that records non-empty blocks in two 64-bit bitmaps, one per base-64 digit of the ID."""
    digits = {
        "low": block_id_expr(position_col),
        "high": f"{block_id_expr(position_col)} div 64",
    }
    return f"struct({', '.join(f'bit_or(shiftleft(1L, int({digit}))) AS {name}' for name, digit in digits.items())})"


def join_salted_by_block(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Join the numbered rows of each sheet or file to its single row in ``groups``.

    One file may dominate a table, so the join key is salted with ``block``, a range of consecutive
    positions. Each group is replicated once per block up to its ``last_row``, so short files add no
    overhead and long files are distributed over as many tasks as needed. Windows and aggregates keyed
    on ``keys`` and ``block`` reuse this shuffle, including upstream ones if ``df`` already has a
    ``block`` column. Rows with no matching group are dropped. If ``groups`` has an ``occupied`` column
    from ``block_bitmap_expr``, an outlier row far below the rest does not cause replication across the gap.
    """
    replicated_groups = groups.selectExpr(
        "* EXCEPT (last_row)",
        f"explode(sequence(0, {block_id_expr('last_row')})) AS block",
    )
    if "occupied" in groups.columns:
        occupied_bits = "shiftright(occupied.low, int(block)) & shiftright(occupied.high, int(block div 64))"
        replicated_groups = replicated_groups.filter(f"({occupied_bits} & 1) = 1").drop(
            "occupied"
        )
    salted_df = (
        df
        if "block" in df.columns
        else with_columns(df, block=block_id_expr(position_col))
    )
    return salted_df.join(replicated_groups, [*keys, "block"])


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = f"xxhash64({key}) & {FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = aggregate_by(
        keys_df.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"({word_index}) = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, to reduce the input to an exact join.

    The keys are broadcast as a Bloom filter, so ``df`` is not shuffled. The filter is capped at
    ``FILTER_WORDS`` 64-bit words; with 10 million keys, its false positive rate is about 1 in 70.
    """
    return _join_bloom_filter(df, keys_df, key, "left_semi")


def bloom_rejected_rows(
    df: DataFrame, keys_df: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Return exactly the rows that ``bloom_prefilter`` drops. None of them has a ``key`` in ``keys_df``."""
    return _join_bloom_filter(df, keys_df, key, "left_anti")


def left_join_all(
    base: DataFrame, others: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join each DataFrame in ``others`` to ``base`` on ``keys``.

    Each input must have at most one row per key, and non-key column names must not overlap. The result
    is equivalent to a chain of null-safe left joins, but needs only one shuffle for any number of inputs.
    """
    unioned = union_by_name([base.selectExpr("*", "true AS _in_base"), *others])
    aggregates = {
        name: f"max({identifier(name)})" for name in unioned.columns if name not in keys
    }
    return aggregate_by(unioned, keys, **aggregates).filter("_in_base").drop("_in_base")
