"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and cluster defaults.

    These settings do not affect results, so the library also works with an external session.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Avoid two overheads that add up in 5-second micro-batches: capturing expression call
        # sites, and recompiling generated code because the default cache is too small for a batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Per-device state outgrows the heap, so use RocksDB and checkpoint only the changelog.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
