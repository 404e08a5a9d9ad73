"""Streaming ledger: per-key change counts kept as streaming state.

The change stream is aggregated per (schema_name, key) into running I, U and D counts by a
stateful streaming aggregation; its state store holds the per-key counts across restarts
and every micro-batch logs the keys whose counts moved. Counts add up regardless of
arrival order, so the lake metrics computed from the log plus the static full load equal
the batch ledger's at any point, and after the last change file equal ``lake_metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakerecon.functions.columns import is_flag, is_valid_flag
from lakerecon.operators.ledger import _finish_lake, _lake_aggs
from lakerecon.streaming import state_log


def key_counts(changes: DataFrame, key: str | None, key_type: str = "bigint") -> DataFrame:
    """Running I, U, D counts per schema and key. Rows with other flags keep only their
    schema (NULL key, zero counts); unkeyed tables count per schema only."""
    k = F.col(key) if key else F.lit(None).cast(key_type)
    rows = changes.select(
        "schema_name",
        F.when(is_valid_flag("op"), k).alias("k"),
        is_flag("op", "I").cast("long").alias("i"),
        is_flag("op", "U").cast("long").alias("u"),
        is_flag("op", "D").cast("long").alias("d"),
    )
    return rows.groupBy("schema_name", "k").agg(F.sum("i").alias("i"), F.sum("u").alias("u"), F.sum("d").alias("d"))


def start_ledger_stream(
    changes: DataFrame, key: str | None, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stateful per-key count stream; changed keys are logged per micro-batch."""
    return state_log.start(key_counts(changes, key), log_path, checkpoint, "update", available_now)


def current_key_counts(spark: SparkSession, log_path: str, key_type: str = "bigint") -> DataFrame:
    """(schema_name, k, i, u, d): the newest logged running counts of every key."""
    log = state_log.read_log(spark, log_path, f"schema_name string, k {key_type}, i bigint, u bigint, d bigint")
    return state_log.newest_per_key(log, ["schema_name", "k"], ["i", "u", "d"])


def stream_lake_metrics(spark: SparkSession, log_path: str, snapshot: DataFrame, key: str | None, keyed: bool) -> DataFrame:
    """Lake metrics per schema from the static full load and the streamed per-key counts."""
    key_type = snapshot.schema[key].dataType.simpleString() if key else "bigint"
    counts = current_key_counts(spark, log_path, key_type)
    k = F.col(key) if key else F.lit(None).cast(key_type)
    snap = snapshot.select("schema_name", k.alias("k"), F.lit(1).cast("long").alias("b"), *[F.lit(0).cast("long").alias(c) for c in ("i", "u", "d")])
    rows = snap.unionByName(counts.select("schema_name", "k", F.lit(0).cast("long").alias("b"), "i", "u", "d"))
    if keyed:
        per_key = rows.groupBy("schema_name", "k").agg(*[F.sum(c).alias(c) for c in ("b", "i", "u", "d")])
        out = per_key.groupBy("schema_name").agg(*_lake_aggs(True))
    else:
        out = rows.groupBy("schema_name").agg(*_lake_aggs(False))
    return _finish_lake(out)
