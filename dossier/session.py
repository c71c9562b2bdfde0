"""Session settings and scratch storage.

The caller owns the SparkSession. ``recommended_conf`` lists the settings the
jobs are tuned for; ``scratch_dir`` hands out fresh folders for sinks,
checkpoints and streams under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce tiny shuffle partitions, split skewed join
    # partitions (one monitoring identity holds about a tenth of TZ lines).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast a join side only after adaptive execution has measured it:
    # planning-time sizes of decoded and exploded feeds are guesses, so the
    # static threshold is off and the runtime one applies to shuffle output.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Feed lines are long JSON documents; keep scan splits near one HDFS block.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (line deduplication) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "dossier") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, and it
    must be set: a folder of the driver's own machine is out of the executors'
    reach. Only a ``local`` master gets a temporary folder when none is set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="dossier-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and kept in the shared checkpoint directory."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)
