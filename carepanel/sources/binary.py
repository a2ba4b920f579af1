"""Helpers for running a Python decoder over files or file splits in parallel."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from carepanel.operators.relational import spread


def map_files(
    files: DataFrame,
    decoder: Callable[[dict[str, Any]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int,
    passthrough_columns: Sequence[str] = (),
    by: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Flat-map ``decoder`` over ``files``, returning ``passthrough_columns`` followed by the columns in ``schema``.

    Decoding costs far more than shuffling the encoded bytes, so files are first repartitioned evenly on the ``by`` columns.
    Output is streamed in Arrow batches, so a task never holds a whole file's decoded rows in memory.
    """
    passthrough_fields = (
        StructField(name, files.schema[name].dataType) for name in passthrough_columns
    )
    output_schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def decode_file(file: dict[str, Any]) -> Iterator[tuple]:
        passthrough_values = tuple(file[name] for name in passthrough_columns)
        return (passthrough_values + row for row in decoder(file))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode_file(file)
        )
        for chunk in batched(rows, rows_per_batch):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return spread(files, *by).mapInArrow(decode_partition, output_schema)


def map_values(func: Callable[..., Any], return_type: str, *columns: str) -> Column:
    """Apply ``func`` row by row in an Arrow UDF. Intended for megabyte-sized values, where per-call overhead is negligible."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def rowwise_udf(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return rowwise_udf(*columns)
