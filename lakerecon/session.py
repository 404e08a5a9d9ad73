"""Session settings and the shared work folder.

Jobs that keep state between runs (report store, rebuilt current rows, streaming
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Folders written by store_rows in this process, by the frame that reads them.
_STORED: dict[int, tuple[weakref.ref, str]] = {}

# Settings that suit the reconciliation plans: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced towards this size at runtime, so a generous
    # spark.sql.shuffle.partitions costs little on small tables and avoids spills on large ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Larger scan splits: fewer tasks over very large Parquet tables.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Per-key streaming state (counts and latest changes of every key) lives off-heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local use and tests."""
    b = SparkSession.builder.master(master).appName("lakerecon")
    settings = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **conf,
    }
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for state that must outlive a task or an executor.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set
    and the session runs in local mode, a new temporary folder is made and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    d = tempfile.mkdtemp(prefix="lakerecon-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one job's stored output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_by_schema(spark: SparkSession, path: str, columns: T.StructType | None = None) -> DataFrame:
    """A Parquet table partitioned by ``schema_name``, whose values stay text even if all are digits.

    A table that may have no rows, and so no files, needs its ``columns``.
    """
    found = columns or spark.read.parquet(path).schema
    found["schema_name"].dataType = T.StringType()
    return spark.read.schema(found).parquet(path)


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to a fresh folder of the shared storage and return it as read from there.

    Cuts the lineage, so later steps neither recompute the frame nor lose it with an executor.
    ``drop_stored`` removes the folder when nothing reads it any more.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _STORED[id(stored)] = (weakref.ref(stored), path)
    return stored


def drop_stored(stored: DataFrame) -> None:
    """Remove the folder that ``store_rows`` wrote for this very frame; other frames are left alone."""
    ref, path = _STORED.pop(id(stored), (None, None))
    if ref is not None and ref() is stored:
        jvm = stored.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(stored.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
