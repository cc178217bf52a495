"""Session construction and shared working folders.

Jobs that write intermediate tables (stream checkpoints, archives, quarantine
folders) put them under the cluster's shared checkpoint folder, read from the
session. A private folder is created only when the session has none, as in
local runs and tests.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PREALLOCATE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
_starting = threading.Lock()


def build_session(
    master: str | None = None,
    app_name: str = "trackflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for the library: UTC clock, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        STATE_STORE: ROCKSDB,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def keyed_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start stream queries that hold keyed state and timers inside this block.

    Only the RocksDB state store can hold these. It would set aside 4 MB of disk for every
    part of the state, however small, so that is switched off. ``partitions`` is the number of parts of a
    new query's state, by default the session's shuffle partitions. A query keeps the settings
    with which it started, so the session gets its own settings back.
    """
    with _starting:
        wanted = {STATE_STORE: ROCKSDB, PREALLOCATE: "false"} | ({SHUFFLE_PARTITIONS: str(partitions)} if partitions else {})
        before = {key: spark.conf.get(key, None) for key in wanted}
        try:
            for key, value in wanted.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in before.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def replay_partitions(spark: SparkSession) -> int:
    """State partitions for a stream that ends with its input.

    Every trigger opens a store and a Python worker for each partition, also for an empty one.
    A replay never moves to a larger cluster, so a few partitions per core are enough.
    """
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max(16, 2 * spark.sparkContext.defaultParallelism))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or the one
    set on the context). A session in local mode that has none gets a private
    folder, registered so that later calls and ``DataFrame.checkpoint`` agree.
    On a cluster a missing setting is an error: executors would otherwise
    write to their own disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``DataFrame.checkpoint`` to the shared folder (registered first if the session has none)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the table read back.

    Cuts the lineage like a checkpoint, but stays columnar: later readers scan
    only the columns they need, and a lost executor rereads files.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_path(data_dir: str, table: str) -> str:
    """Location of one of the input tables inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
