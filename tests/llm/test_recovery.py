"""Test that recomputing shuffle output after an executor is lost does not change any row."""

import threading
from collections import Counter
from contextlib import contextmanager

import corpus_pipeline


@contextmanager
def losing_shuffle_output(spark, every_seconds):
    """Simulate executor loss by periodically unregistering all shuffle output of the local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_pipeline_output_is_unchanged_when_shuffle_output_is_lost(spark, tiny_dir):
    expected = Counter(corpus_pipeline.run(spark, tiny_dir).collect())
    with losing_shuffle_output(spark, every_seconds=1.5):
        actual = Counter(corpus_pipeline.run(spark, tiny_dir).collect())
    assert expected and actual == expected
