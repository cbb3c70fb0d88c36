"""A Spark session tuned for topics of large JSON messages."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results, so callers can also use the library with their own session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A message is about 20 kB, so the default batch size of 4096 rows would use 90 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Split skewed join partitions even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints; a long-running stream creates new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs a few dozen query plans. These two settings let the next load or micro-batch reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
