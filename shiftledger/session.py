"""Session settings for the payroll jobs and where jobs keep their work files."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# measured shuffle sizes (broadcasting only sides proven small at run time),
# splits skewed join partitions and coalesces small ones.  Streaming state
# lives in RocksDB so that it can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master=None, app_name="shiftledger", shuffle_partitions=None, extra=None):
    """Create or reuse a session with the settings above.

    ``master`` is left to the launcher when None.  On a cluster size
    ``shuffle_partitions`` so that one partition of the timesheet shuffle fits
    comfortably in executor memory (roughly input bytes / 128 MB); adaptive
    execution then coalesces what is too small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging copies, streaming checkpoints and job tables go there.  Only when
    the setting is absent in local mode is a fresh local folder created and
    registered as the checkpoint folder; on a cluster a missing setting is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shiftledger-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder like :func:`new_work_dir`'s that goes away when the application ends.

    Results may be read from it for as long as the session lives.
    """
    path = new_work_dir(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(hadoop_path)
    files.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder on shared storage and read it back.

    Cuts the lineage: later steps survive lost executors without redoing the
    work before this point, and read only the columns they need.  ``options``
    are those of the Parquet writer.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/data"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
