"""Prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carepanel.operators.relational import null_safe_join, aggregate_by, with_columns


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``total_before``: the sum of ``value_expr`` over the group's preceding rows, by ``stretch`` then ``order_by``.

    The ``stretch`` column splits each group into consecutive buckets. Each window covers either one
    bucket or the per-bucket totals, so no window partition has to hold all rows of a group.
    """

    def prefix_sum_sql(
        expr: str, partition_exprs: Sequence[str], order_exprs: Sequence[str]
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_exprs)}" if partition_exprs else ""
        )
        frame = f"ORDER BY {', '.join(order_exprs)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({expr}) OVER ({partition_clause} {frame}), 0)"

    bucket_keys = [*keys, "stretch"]
    bucket_totals = aggregate_by(df, bucket_keys, total=f"sum({value_expr})")
    bucket_offsets = bucket_totals.selectExpr(
        *bucket_keys, f"{prefix_sum_sql('total', keys, ['stretch'])} AS total_before"
    )
    joined = null_safe_join(df, bucket_offsets, bucket_keys, "inner")
    return with_columns(
        joined,
        total_before=f"total_before + {prefix_sum_sql(value_expr, bucket_keys, order_by)}",
    )
