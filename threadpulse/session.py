"""SparkSession builder tuned for the jobs, which produce the same results in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is expensive per byte, so keep even small shuffle partitions as separate tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates several hundred classes, most of which are needed again for each day or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and shared directory come from ``spark-submit``."""
    conf = DEFAULT_SPARK_CONF | dict(overrides or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
