"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Results do not depend on these settings. Anything passed to spark-submit takes precedence.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs write one checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so skipping whole-stage codegen is faster for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load compiles more stages than the default cache of 100 holds, and repeats them every day.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's 1 GB default is too small for concurrent tasks that each hold a CSV chunk in memory.
DEFAULT_MEMORY = "8g"
# Batch jobs need throughput rather than short GC pauses, and use the entire heap.
DEFAULT_JAVA_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def build_session(
    app_name: str = "reelhouse",
    settings: Mapping[str, str] | None = None,
    memory: str = DEFAULT_MEMORY,
    java_options: str = DEFAULT_JAVA_OPTIONS,
) -> SparkSession:
    """Get or create a session. ``settings`` override spark-submit settings, which override the defaults.

    ``memory`` and ``java_options`` apply only if this call starts the JVM, so they have no effect under spark-submit.
    """
    launch_conf = (
        SparkConf()
        .set("spark.driver.memory", memory)
        .set("spark.driver.defaultJavaOptions", java_options)
    )
    # Settings from spark-submit can only be read once the JVM is running.
    SparkContext._ensure_initialized(conf=launch_conf)
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
