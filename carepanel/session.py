"""SparkSession factory with settings tuned for the jobs. The jobs also run in any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup tables grow with the data, so let AQE choose join strategies from runtime sizes and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cells compress to a few bytes each, so the 1 MB default would coalesce entire workbooks into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Spark regenerates the full plan description after each stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # The panel compiles several hundred generated classes, many of them duplicates; these settings enable cache reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The pathway extract exceeds the default limit of 100 columns, above which Spark disables batch reads.
    "spark.sql.codegen.maxFields": "200",
    # Loading the ICU case mappings takes seconds per executor, and the JVM's built-in mappings are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Limit Arrow batches of text and file content sent to Python to a few megabytes, rather than the default 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode needs few shuffle partitions, and listing directories on the driver is faster than running a Spark job.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("carepanel").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
