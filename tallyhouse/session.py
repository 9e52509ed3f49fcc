"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes partitions and splits skewed ones in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Store keyed streaming state in RocksDB on executor disks and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs rerun the same plans, so share and cache their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master and sizing come from spark-submit unless `local_cores` is given."""
    conf = dict(SETTINGS)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        conf["spark.ui.showConsoleProgress"] = "false"
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**conf, **(settings or {})})
        .getOrCreate()
    )
