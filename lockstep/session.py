"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Joins rely on adaptive query execution for runtime size statistics and skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations reuse generated code, so cache it and share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the library's config, leaving master, sizing and checkpoint folder to the cluster."""
    return SparkSession.builder.appName("lockstep").config(map=_SPARK_CONF)
