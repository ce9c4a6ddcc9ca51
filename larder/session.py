"""Session set-up and shared working folders.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage
(HDFS, object store, NFS) so that a lost executor's work can be recomputed from it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on: UTC timestamps, adaptive execution
# (coalescing, skew-join splitting), Arrow-batched Python UDFs, and Spark's cleaner
# removing a checkpoint's files once nothing refers to it (streams checkpoint small
# tables every micro-batch).
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "larder",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Streaming state (latest rating per user and recipe, deduplication keys) grows
    # with the number of distinct keys; RocksDB keeps it off the JVM heap. A store
    # the cluster already names is left alone.
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    named = (spark.conf.get("spark.checkpoint.dir", None)
             or spark.sparkContext._jsc.sc().getCheckpointDir().isDefined())
    if checkpoint_dir and not named:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the setting is required; a local-mode session without one gets a
    fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temporary
        # folder is as durable as the session itself.
        root = tempfile.mkdtemp(prefix="larder-checkpoints-")
    if root and not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    if required and not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so jobs can "
            "cut lineage and stage intermediate tables there")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/larder-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so every later pass sees the same rows.

    Non-deterministic columns (partition ids, row positions) computed before this
    point are frozen; recomputation after an executor loss reads the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
