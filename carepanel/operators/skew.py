"""Salted lookup joins for data with skewed join keys.

Adaptive query execution splits a skewed key only in some plans, and only above a size threshold. This
module detects skewed keys up front, salts their rows, and replicates only their lookup rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col

from carepanel.functions.sql import identifier
from carepanel.operators.relational import (
    null_safe_join,
    aggregate_by,
    default_partition_count,
    with_columns,
)
from carepanel.workspace import materialise

LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")

# Salts are hash-partitioned, so use several per partition's worth of rows to even out collisions.
_SALTS_PER_SHARE = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_skewed_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``n_rows`` exceeds the average partition size, with the number of ``salts`` each needs.

    There are always fewer skewed keys than partitions, regardless of table size.
    """
    skew_ratio = (
        col("n_rows")
        / key_counts.selectExpr("sum(n_rows)").scalar()
        * default_partition_count(key_counts.sparkSession)
    )
    return key_counts.filter(skew_ratio > 1).select(
        *keys, ceil(skew_ratio * _SALTS_PER_SHARE).alias("salts")
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``null_safe_join``, salting the skewed keys of ``df``. Null is treated as an ordinary key value.

    If either side is small enough to broadcast, skew cannot overload a task and salting is skipped. A lookup that
    might be too large to broadcast is first materialised to measure its size. Salting needs an extra scan of the
    keys of ``df``, unless ``key_counts`` provides ``n_rows`` per key. The salt is a hash of the row and its partition
    ID, so duplicate rows are distributed too, and a retried task assigns the same salts regardless of row order.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, not {how!r}.")
    if (
        is_broadcastable(lookup)
        or is_broadcastable(df)
        or is_broadcastable(lookup := materialise(lookup))
    ):
        return null_safe_join(df, lookup, keys, how)
    key_counts = (
        aggregate_by(df, keys, n_rows="count(*)") if key_counts is None else key_counts
    )
    skewed_keys = broadcast(
        materialise(
            find_skewed_keys(key_counts, keys).withColumnRenamed("salts", "_salts")
        )
    )
    hashable_columns = ", ".join(
        identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    salt_expr = (
        f"coalesce(pmod(xxhash64({hashable_columns}, spark_partition_id()), _salts), 0)"
    )
    salted_df = with_columns(null_safe_join(df, skewed_keys, keys), _salt=salt_expr)
    replicated_lookup = with_columns(
        null_safe_join(lookup, skewed_keys, keys),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    return null_safe_join(
        salted_df.drop("_salts"),
        replicated_lookup.drop("_salts"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
