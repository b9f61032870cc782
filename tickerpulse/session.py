"""Session helpers: a sensibly configured SparkSession, and where outputs and checkpoints go."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "tickerpulse.warehouse.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # The state of streaming aggregations and joins lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tickerpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC wall time, adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, partition_bytes: int = 128 * 1024 ** 2, min_partitions: int = 8) -> dict[str, str]:
    """Shuffle and scan settings sized so each task handles about `partition_bytes` of the job's input.

    Adaptive execution then coalesces small shuffle partitions and splits skewed ones at run time, so the
    initial count can err on the high side.
    """
    partitions = max(min_partitions, -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs write the tables they produce.

    `tickerpulse.warehouse.dir` wins; otherwise Spark's own `spark.sql.warehouse.dir`.
    """
    root = spark.conf.get(WAREHOUSE_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    When the session has none (a bare local session), one is made under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def fresh_subdir(base: str, prefix: str) -> str:
    """A new, unique folder name under `base` for one run's scratch or stream state."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
