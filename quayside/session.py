"""SparkSession factories. Jobs use the session passed to them and never modify its SQL configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quayside.workspace import CHECKPOINT_DIR_KEY


def create_local_session(
    scratch_dir: str, cores: int = 8, memory: str = "8g"
) -> SparkSession:
    """Create a local session with its warehouse and default checkpoint directory under ``scratch_dir``."""
    settings = {
        "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.session.timeZone": "UTC",
        # The default of one listing task per partition directory only pays off on object stores.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # A job runs hundreds of small plans; by default each is recompiled using a per-session class loader.
        "spark.sql.codegen.cache.maxEntries": 5000,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quayside")
        .config(map=settings)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(CHECKPOINT_DIR_KEY, None):
        spark.sparkContext.setCheckpointDir(f"{scratch_dir}/shared")
    return spark


def create_lenient_session(spark: SparkSession) -> SparkSession:
    """Create a session with ANSI mode disabled, so legacy expressions still return null on invalid values."""
    lenient_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if lenient_session.conf.isModifiable(key):
            lenient_session.conf.set(key, value)
    lenient_session.conf.set("spark.sql.ansi.enabled", False)
    return lenient_session
