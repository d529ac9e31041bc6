"""SparkSession factory with defaults tuned for these jobs.

None of the settings affect results, so the library also works with an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales rows compress to a few bytes, so the default of 1 MB leaves cores idle on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    conf = {**SPARK_CONF, **(overrides or {})}
    builder = SparkSession.builder.appName("tallyhouse").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
