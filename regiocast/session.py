"""Spark session settings tuned for these jobs. They do not affect results."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and codegen for a wide panel exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One run generates more than the default 100 classes, and its stages share many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder, leaving master, memory and checkpoint dir to the caller or spark-submit."""
    return SparkSession.builder.appName("regiocast").config(map=_SETTINGS)
