"""Spark session settings and the shared work folder.

Every job that cuts lineage (``DataFrame.checkpoint``), keeps streaming state
or writes an intermediate table does so under the folder that the cluster
names in ``spark.checkpoint.dir``. That folder must be on shared storage
(HDFS, object store) so that a lost executor's work can be recovered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the text-indexing jobs at any scale: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# shuffle partitions (one document or one word may hold a large share of
# all tokens).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# State store that keeps streaming state on local disk with incremental
# checkpoints; suited to state that grows with the corpus (one entry per line).
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    app_name: str = "wordloom",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    large_streaming_state: bool = False,
) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    On a cluster leave ``master`` to the launcher (pass ``master=""``) and
    size ``shuffle_partitions`` so one shuffle partition holds roughly
    100-200 MB of token data. ``large_streaming_state`` selects the RocksDB
    state store for the streaming jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if large_streaming_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set from ``spark.checkpoint.dir``.

    When the setting is absent a private folder is made, but only for a
    local session: on a cluster a machine-local folder would be lost with
    its executor, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS or object storage) reachable by every executor"
            )
        configured = tempfile.mkdtemp(prefix="wordloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wordloom/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet files in the work folder."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """The file system Spark reads and writes ``path`` on, and the path there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, without reading them."""
    uri, total = df.sparkSession.sparkContext._jvm.java.net.URI, 0
    for name in df.inputFiles():
        fs, path = _hadoop_path(df.sparkSession, uri(name))
        total += fs.getFileStatus(path).getLen()
    return total


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (any Hadoop FS)."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (any Hadoop FS)."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system it names (any Hadoop FS)."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
