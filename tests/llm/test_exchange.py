import pyarrow as pa

from carepanel.llm.exchange import limit_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(0, 300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = texts.mapInArrow(
        measure_batch_sizes, "n_rows bigint, n_bytes bigint"
    ).collect()
    assert (
        sum(size.n_rows for size in batch_sizes) == 300
        and max(size.n_bytes for size in batch_sizes) < 8 << 20
    )


def test_preserves_existing_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
