"""Session helpers.

Library functions never create sessions; callers pass one in. ``local_session``
exists for the command line and for tests. ``scratch_dir`` resolves the shared
folder used for lineage cuts and intermediate tables from the session's
``spark.checkpoint.dir`` so that, on a cluster, every executor sees it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "isotherm") -> SparkSession:
    """A session tuned for running the jobs on one machine.

    Adaptive execution stays on so that joins of aggregated sides become
    broadcast joins only after their runtime size is known, and skewed
    shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


# Settings the jobs are designed around. ``apply_recommended_settings`` sets
# each only where the session leaves it unset.
RECOMMENDED_SETTINGS = {
    # Re-plan at stage boundaries: broadcast sides whose runtime size is small,
    # coalesce tiny shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Split skewed partitions of rebalances and aggregations feeding writes too.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Scan splits sized for executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state kept in RocksDB on local disk instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Month and date values are calendar dates; timestamps are read as UTC.
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Set each recommended runtime setting that neither the launch
    configuration nor this session has set; returns the settings applied."""
    return set_where_unset(spark, RECOMMENDED_SETTINGS)


def list_files_in_few_tasks(spark: SparkSession) -> None:
    """Spread the listing of many files over a few tasks for each core. Spark
    starts one task for each path otherwise, and a file stream passes every file
    as a path of its own."""
    set_where_unset(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism":
                            str(4 * spark.sparkContext.defaultParallelism)})


@contextmanager
def shuffling_to_each_core(spark: SparkSession) -> Iterator[None]:
    """Let what starts inside shuffle to one partition for each core, at most.
    A stream keeps the number it starts with; each partition of its state costs a
    task and files of its own in every micro-batch, however few keys it holds."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def set_where_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set what neither the launch configuration nor this session has set, and
    return it."""
    already = {r[0] for r in spark.sql("SET").collect()}
    already |= {k for k, _ in spark.sparkContext.getConf().getAll()}
    applied = {}
    for key, value in settings.items():
        if key not in already and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: jobs that cut lineage or stage tables must not
    fall back to a machine-local folder on a cluster.
    """
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # Single-machine session: every task runs on this host, so a private
        # folder is shared by construction. Set it once for the session.
        import tempfile
        value = tempfile.mkdtemp(prefix="isotherm-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique path under the shared scratch folder."""
    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    path = scratch_dir(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path
