"""Spark session configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs rely on these settings at scale. They affect execution only, never results.
SCALE_SETTINGS = {
    # Split skewed join partitions even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Loops and batches repeat their plans, and a single job can exceed the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply any ``SCALE_SETTINGS`` that are not already set on the session."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return prepare(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
