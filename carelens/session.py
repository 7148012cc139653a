"""SparkSession factories and tuning. These settings do not affect job results."""

from __future__ import annotations

import os
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # AQE sizes shuffles, splits skewed partitions and picks join strategies from runtime stats.
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join to skip the sort when all build-side partitions fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches per state and week fit in memory, so avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Iterative and streaming jobs rerun the same plans, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile longer methods, so have Spark split the codegen stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job ships custom classes, and looking them up slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs ten JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    # Without its native library, Hadoop spawns a process for every local file it writes.
    "-Djdk.lang.Process.launchMechanism=vfork",
)

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # JVMs on non-Linux platforms reject some of these options.
    "spark.driver.extraJavaOptions": (
        " ".join(LOCAL_JVM_OPTIONS) if sys.platform == "linux" else ""
    ),
    # Listing a year of partitions on local disk is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def get_default_session() -> SparkSession:
    """Return the session configured by `spark-submit`, or else a local one using all cores."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return get_local_session(os.cpu_count() or 1)
    return (
        SparkSession.builder.appName("carelens")
        .config(map=SPARK_SETTINGS)
        .getOrCreate()
    )


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    defaults = (
        SPARK_SETTINGS | LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}
    )
    builder = SparkSession.builder.appName("carelens").master(f"local[{cores}]")
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()
