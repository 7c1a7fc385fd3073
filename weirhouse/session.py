"""Build Spark sessions with the config the jobs are tuned for. User-provided SQL settings always take precedence."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "weirhouse",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_config_defaults(spark, _SQL_DEFAULTS)
    _tune_for_single_machine(spark)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine and can therefore access its local disk."""
    return spark.conf.get("spark.master").startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run inside the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def _tune_for_single_machine(spark: SparkSession) -> None:
    """Apply config defaults suited to a single machine. Does nothing on a cluster.

    On a local disk, Spark's default checkpoint writer spawns a process for every rename and adds checksums on top of
    the file system's own. The defaults of 200 state partitions and one listing task per path are meant for clusters.
    """
    if not is_single_machine(spark):
        return
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": str(2 * num_cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }
    _set_config_defaults(spark, defaults)


def _set_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
