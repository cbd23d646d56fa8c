"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or exports put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
(``local[...]`` master, one machine) may fall back to a fresh temporary
folder, which is then recorded as the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on.  Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions (one address or one
# country can hold a large share of all rows).
RECOMMENDED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Stream state, such as loaded message ids, lies on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume (UTC, adaptive execution)."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def workspace(spark: SparkSession) -> str:
    """Shared folder for the job's own tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh temporary folder is created and set as the checkpoint
    directory; on a cluster an unset folder is an error.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the workspace."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{workspace(spark)}/contrail/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


# Number of state partitions for a new stream; defaults to the cluster's
# default parallelism (its cores).  A stream keeps the count it started with
# for as long as its checkpoint lives.
STATE_PARTITIONS_CONF = "contrail.streaming.statePartitions"


@contextmanager
def stream_start(spark: SparkSession):
    """Start a stream inside this block to size its state partitions.

    A streaming query copies the session settings when it starts, so the
    shuffle-partition count is set only while starting and then restored.
    """
    count = spark.conf.get(STATE_PARTITIONS_CONF, None) or str(spark.sparkContext.defaultParallelism)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", count)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
