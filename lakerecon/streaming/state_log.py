"""Idempotent per-batch output of a streaming query.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it; the query's
checkpoint (offsets and commits) makes a restarted query resume after the last committed
batch. Readers resolve the log: for running totals or running maxima the newest entry per
key wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakerecon.session import path_exists


def batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str,
    available_now: bool = True,
    then: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start ``df`` writing each micro-batch to ``path``; ``available_now`` drains what is there.

    ``then`` is called with the number of each batch once it is logged, and again if the batch is
    repeated after a failure.
    """
    log = batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        if then is not None:
            then(batch_id)

    w = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every logged row with its batch_id; an empty log reads as no rows."""
    from pyspark.sql import types as T

    st = T._parse_datatype_string(schema)
    st = T.StructType([*st.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], st)
    return spark.read.schema(st).parquet(path)


def last_complete(spark: SparkSession, path: str, name: str, mark: str = "_SUCCESS") -> int:
    """The greatest N among the folders ``{name}=N`` below ``path`` that hold the file ``mark``, -1 if there is none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return -1
    folders = [f for f in (st.getPath().getName() for st in fs.listStatus(p)) if f.startswith(f"{name}=")]
    numbers = sorted((int(f.split("=", 1)[1]) for f in folders), reverse=True)
    return next((n for n in numbers if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}={n}/{mark}"))), -1)


def newest_per_key(log: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The row of the highest batch_id per key (map-side combined ``max_by``)."""
    g = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v"))
    return g.select(*keys, *[F.col("v")[c].alias(c) for c in value_cols])
