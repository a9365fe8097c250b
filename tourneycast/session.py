"""Session settings and lineage cuts.

Jobs read the shared checkpoint folder from the session
(`spark.checkpoint.dir`). A local session with no folder set gets a fresh
temporary one; a cluster session without one is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # History scans checkpoint an intermediate table; let Spark delete those
    # files (only ones this application wrote) once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (every seen row key) lives on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tourneycast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering it with the context.

    Uses the context's folder if one is set, else `spark.checkpoint.dir`
    from the session. Only a local-mode session may fall back to a new
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tourneycast-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise to the shared folder and read back.

    The result's partitions are fixed files, so partition-dependent values
    computed from it stay the same when a lost task is recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Write a table as Parquet under the checkpoint folder and read it back.

    `batch_rows` limits the rows that reach Python at once while it is written,
    for tables with whole texts in several columns.

    Lost executors then cost only the running stage, several readers do not
    compute the table again, and the planner knows its size: a join broadcasts
    it only below `spark.sql.autoBroadcastJoinThreshold`.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(ROWS_PER_BATCH)
    try:
        if batch_rows:
            spark.conf.set(ROWS_PER_BATCH, str(batch_rows))
        df.write.parquet(path)
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)
    return spark.read.schema(df.schema).parquet(path)
