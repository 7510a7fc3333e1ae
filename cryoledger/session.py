"""SparkSession setup for the CLI. The jobs themselves run on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # The Spark UI would expose query plans and patient data paths to anyone who can reach the port.
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and lookups rerun plans that generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("cryoledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
