"""SparkSession builders tuned for these jobs. Every job also runs on an externally created session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark reports average block sizes above 2,000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A full build compiles far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("stampbook")
        .config(map={**_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session for development and tests."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # By default every sort and aggregation first zeroes a page of up to 64 MB, which dominates small tasks.
        "spark.buffer.pageSize": "2m",
    }
    spark = get_session({**local_options, **(options or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark
