"""Weighted shards by rendezvous hashing, written and read with SQL functions only.

A record's key draws a waiting time at every shard: exponential, with the shard's weight as its rate,
and from hashes alone. The shard with the shortest wait takes the record. So shards fill in
proportion to their weights, a new shard takes records only into itself, and a shard that
goes leaves all others as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Up to this many shard files, their row counts are sent to all executors; more are joined by a shuffle.
BROADCAST_FILES = 100_000


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record key; a shard of weight 0 takes nothing.

    Keys count as text, so 7 and '7' share a shard. All null keys share one, too.
    """
    shards = [F.struct(F.lit(k).alias("shard"), F.lit(float(w)).alias("weight")) for k, w in enumerate(weights) if w > 0]
    if not shards:
        raise ValueError("no shard has a weight above 0")
    own = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))

    def wait(shard: Column) -> Column:
        # The hash's upper 53 bits as a fraction above 0 and up to 1.
        part = (F.shiftrightunsigned(F.xxhash64(own, shard["shard"]), 11) + 1) / F.lit(2.0**53)
        return F.struct((-F.log(part) / shard["weight"]).alias("wait"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(F.array(*shards), wait))["shard"]


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write every row to the folder of its shard below ``path``, as Parquet files of bounded size.

    Rows keep all their columns in the field ``record``, so no column name can clash. Rows are
    shuffled once, by shard; adaptive execution splits shards larger than a partition should be.
    """
    rows = docs.select(shard_of(f"`{key}`", weights).alias("shard"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """Rows as ``write_shards`` stored them: ``shard``, ``slot`` and ``record`` with the given columns.

    ``slot`` numbers the rows of each shard from 0 without gaps: rows of earlier files (by name)
    count first, then earlier rows of the same file. No files, as of an empty table, give no rows.
    """
    stored = T.StructType([T.StructField("record", columns), T.StructField("shard", T.IntegerType())])
    rows = spark.read.schema(stored).parquet(path).select("shard", "record", F.col("_metadata.file_name").alias("file"), "_metadata.row_index")
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("n"))
    files = files.select("shard", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return rows.join(files, ["shard", "file"]).select("shard", (F.col("before") + F.col("row_index")).alias("slot"), "record")
