"""SparkSession builders for CLI and local runs. Jobs also accept a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving unspecified settings to ``spark-submit``."""
    defaults = {"spark.app.name": "lakeferry", "spark.ui.enabled": "false"}
    active = None if settings else SparkSession.getActiveSession()
    return (
        active
        or SparkSession.builder.config(
            map={**defaults, **(settings or {})}
        ).getOrCreate()
    )


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None, memory: str = "4g"
) -> SparkSession:
    """Build a local-mode session, tuned to avoid overhead that is only worthwhile on a cluster."""
    local_defaults = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Listing local directories on the driver is faster than launching a task for each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    return build_session({**local_defaults, **(settings or {})})


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings under ``<prefix>.``, with that prefix stripped from the keys."""
    namespace = f"{prefix}."
    conf = spark.conf.getAll.items()
    return {
        key.removeprefix(namespace): value
        for key, value in conf
        if key.startswith(namespace)
    }
