"""Spark session setup for jobs run from the command line."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results. They matter for large inputs and long-running streams.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(app_name: str = "footfall") -> SparkSession:
    """Return a session with the recommended settings, without overriding any set by the cluster or ``spark-submit``.

    The Spark UI is disabled; enable Spark's event log to inspect a run.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    existing_conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
