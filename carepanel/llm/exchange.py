"""Utilities for shuffling large numbers of small records and materialising intermediate results.

A corpus has about as many shingles or anchors as words. As Spark rows they would take several
times the space of the text, so each task packs all its records for a bucket into a single row,
called a message. The bucket count scales with the input size, which bounds the size of each bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from carepanel.llm.arrays import to_binary_array, flatten_bytes, find_runs
from carepanel.workspace import materialise

MESSAGE_SCHEMA = "bucket bigint, sender bigint, records binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under a power of two, because Arrow batch buffers grow by doubling.
_BATCH_BYTES = 8_000_000
_MIN_BUCKET_DIVISOR = 64
_TASKS_PER_PARTITION = 4
_COUNT_SLICES = 512
_SPARSE_COUNT_DTYPE = np.dtype([("place", "<u4"), ("count", "<i8")])


def _get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch of texts takes up to 64 MB, both in the Python worker and off-heap in the executor.
    The setting is not restored, because plans execute lazily, after the operators that built them return.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _BATCH_BYTES)


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``limit_arrow_batch_size`` to plans executed within the block, then restore the session config."""
    had_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is not None
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not had_limit:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)


def choose_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to stay within ``bucket_size``, and to use all tasks unless buckets would be tiny."""
    return max(
        1,
        -(-total_size // bucket_size),
        min(_get_parallelism(spark), _MIN_BUCKET_DIVISOR * total_size // bucket_size),
    )


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by ``bucket``. Buckets are assigned round-robin, because hash partitioning would cause skew."""
    limit_arrow_batch_size(df.sparkSession)
    n_partitions = min(
        n_buckets, _TASKS_PER_PARTITION * _get_parallelism(df.sparkSession)
    )
    return (
        df.withColumn("bucket", df["bucket"].cast("int"))
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce each hash to a bucket id (upper 32 bits) and a key within that bucket (lower 32 bits).

    Only the lower half needs to be shuffled. About one key in several thousand then collides,
    so these keys suit filters, where a false positive adds a little work but doesn't change the result.
    """
    return (hashes % np.uint64(n_buckets << 32)).astype(np.int64)


def pack_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Pack columns into a structured array. Integers too wide for their field are truncated to their low bits."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def build_messages(sender: int, buckets: np.ndarray, records: np.ndarray) -> pa.Table:
    """Build one message per non-empty bucket."""
    order = np.argsort(buckets, kind="stable")
    starts, _ = find_runs(buckets[order])
    return pa.table(
        {
            "bucket": pa.array(buckets[order[starts]], pa.int64()),
            "sender": np.full(len(starts), sender, np.int64),
            "records": to_binary_array(
                records.take(order), np.append(starts, len(order))
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's sender and the records, sorted by sender so that arrival order doesn't matter."""
    messages = messages.sort_by("sender")
    data, offsets = flatten_bytes(messages["records"])
    return np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    ), data.view(dtype)


def read_sorted_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the senders and records of a bucket, sorted by the 32-bit ``key`` and then by sender."""
    senders, records = _unpack_messages(messages, dtype)
    # Sorting keys with their indices packed into the low bits is several times faster than a stable argsort.
    order = np.sort(records["key"].astype(np.int64) << 31 | np.arange(len(records))) % (
        1 << 31
    )
    return senders[order], records.take(order)


def lookup_responses(
    keys: np.ndarray, responses: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the bucketed keys that have a response, and their records. Responses must be sorted by key."""
    buckets, records = _unpack_messages(responses, dtype)
    response_keys = np.append(buckets << 32 | records["key"], np.iinfo(np.int64).max)
    indices = np.searchsorted(response_keys, keys)
    has_response = response_keys[indices] == keys
    return has_response, records.take(indices[has_response])


def aggregate_counts(
    df: DataFrame, add_batch: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Aggregate ``size`` counts over all rows. Each task fills a local vector and shuffles only non-zero counts."""
    limit_arrow_batch_size(df.sparkSession)
    slice_width = size // _COUNT_SLICES + 1

    def encode_counts(counts: np.ndarray, offset: int) -> list[pa.RecordBatch]:
        indices = np.flatnonzero(counts)
        return build_messages(
            0,
            (offset + indices) // slice_width,
            pack_records(_SPARSE_COUNT_DTYPE, offset + indices, counts[indices]),
        ).to_batches()

    def sum_counts(
        messages: Iterable[pa.RecordBatch], offset: int, length: int
    ) -> np.ndarray:
        counts = np.zeros(length, np.int64)
        for records in (
            flatten_bytes(batch["records"])[0].view(_SPARSE_COUNT_DTYPE)
            for batch in messages
        ):
            np.add.at(
                counts,
                records["place"].astype(np.int64) - offset,
                records["count"].copy(),
            )
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            add_batch(counts, batch)
        yield from encode_counts(counts, 0)

    def reduce_slice(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offset = key[0].as_py() * slice_width
        yield from encode_counts(sum_counts(batches, offset, slice_width), offset)

    slices = (
        df.mapInArrow(count_partition, MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_slice, MESSAGE_SCHEMA)
    )
    return sum_counts(slices.toArrow().to_batches(), 0, size)


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Any], source: str
) -> Callable[[], Any]:
    """Return a getter for use in tasks that computes ``build(source)`` once per Python worker and caches it."""
    cache = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in cache.value:
            cache.value["built"] = build(cache.value["source"])
        return cache.value["built"]

    return get_or_build


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, then restore the session setting.

    With concurrent threads, only the thread that enabled cleanup disables it.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a shared scratch table and let Spark clean up the upstream shuffle files.

    Otherwise shuffle files remain until the next garbage collection, and all phases of an operator
    would occupy disk space at the same time.
    """
    with freeing_shuffles(df.sparkSession):
        return materialise(df)
