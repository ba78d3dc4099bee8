"""SparkSession configuration tuned for the warehouse. Every job also runs on a default session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed partitions is worthwhile even when it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A rebuild generates several hundred codegen classes, many of which are reused across tables.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Parsing ERP strings is expensive, so even a 256 KB shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
    # The JIT compiler competes with tasks for CPU. Limiting inlining greatly reduces compilation time.
    "-XX:CICompilerCount=8 -XX:MaxInlineLevel=7 -XX:InlineSmallCode=700 -XX:FreqInlineSize=120",
    # Transparent huge pages are Linux-only; the option is ignored on other platforms.
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
)
# Local mode runs in a single JVM, so it needs a larger heap and far fewer shuffle partitions than the defaults.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset when using spark-submit."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **local_conf, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
