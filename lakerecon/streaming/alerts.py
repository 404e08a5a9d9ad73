"""Severity alerts from the streaming ledger: report rows that are not OK, NO_KEY or ERROR.

The table is graded again after every micro-batch of changes, and each batch stores its alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakerecon.functions.columns import DEC
from lakerecon.operators import ledger
from lakerecon.plans.reconcile import report_from_metrics
from lakerecon.session import path_exists
from lakerecon.sources.images import TableImage
from lakerecon.streaming import state_log
from lakerecon.streaming.change_ledger import key_counts, stream_lake_metrics

ALERT_SEVERITIES = ("LOW", "MEDIUM", "HIGH")
ALERTS = (
    "schema_name string, table_name string, check_name string, lake_value decimal(38,0), "
    "source_value decimal(38,0), diff decimal(38,0), severity string"
)


def stream_pair_metrics(spark: SparkSession, schemas: DataFrame, img: TableImage, log_path: str) -> DataFrame:
    """Pair metrics of one table: lake side from the stream log, source side static."""
    keyed = bool(img.keyed and img.key)
    lake = stream_lake_metrics(spark, log_path, img.snapshot, img.key, keyed)
    if keyed:
        src = ledger.source_key_metrics(img.source, img.key).select(
            "schema_name", F.col("row_count").alias("source_rows"),
            F.col("distinct_keys").alias("source_distinct"), F.col("key_sum").alias("source_key_sum"),
        )
    else:
        src = ledger.source_row_count(img.source).select(
            "schema_name", F.col("row_count").alias("source_rows"),
            F.lit(None).cast("long").alias("source_distinct"), F.lit(None).cast(DEC).alias("source_key_sum"),
        )
    z, zd = F.lit(0).cast("long"), F.lit(0).cast(DEC)
    m = schemas.select("schema_name").join(lake, "schema_name", "left").join(src, "schema_name", "left")

    return m.select(
        "schema_name",
        F.lit(img.table_name).alias("table_name"),
        F.lit(img.key_column).cast("string").alias("key_column"),
        F.lit(keyed).alias("keyed"),
        F.lit(False).alias("source_missing"),
        F.lit(img.error).cast("string").alias("error"),
        F.coalesce("snapshot_rows", z).alias("snapshot_rows"),
        F.coalesce("inserts", z).alias("inserts"),
        F.coalesce("deletes", z).alias("deletes"),
        F.coalesce("row_count", z).alias("lake_rows"),
        (F.coalesce("distinct_keys", z) if keyed else F.lit(None).cast("long")).alias("lake_distinct"),
        (F.coalesce("key_sum", zd) if keyed else F.lit(None).cast(DEC)).alias("lake_key_sum"),
        F.coalesce("source_rows", z).alias("source_rows"),
        (F.coalesce("source_distinct", z) if keyed else F.lit(None).cast("long")).alias("source_distinct"),
        (F.coalesce("source_key_sum", zd) if keyed else F.lit(None).cast(DEC)).alias("source_key_sum"),
    )


def severity_alerts(pairs: DataFrame) -> DataFrame:
    """Report rows graded LOW, MEDIUM or HIGH."""
    rep = report_from_metrics(pairs)
    return rep.where(F.col("severity").isin(*ALERT_SEVERITIES)).select(
        "schema_name", "table_name", "check_name", "lake_value", "source_value", "diff", "severity"
    )


def start_alert_stream(
    changes: DataFrame, schemas: DataFrame, img: TableImage, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the ledger of one table below ``path`` and store the alerts after each micro-batch.

    The first alerts are stored before any change arrives. A repeated batch replaces its own.
    """
    spark = changes.sparkSession
    key = img.key if img.keyed else None

    def grade(batch_id: int) -> None:
        found = severity_alerts(stream_pair_metrics(spark, schemas, img, f"{path}/ledger"))
        # A row without a check marks the batch, so that one without alerts is seen as well.
        mark = spark.range(1).select(*[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in found.columns])
        found.unionByName(mark).write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}")

    if not path_exists(spark, f"{path}/alerts"):
        grade(-1)
    return state_log.start(key_counts(changes, key), f"{path}/ledger", checkpoint, "update", available_now, then=grade)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts of the last micro-batch stored below ``path``."""
    log = state_log.read_log(spark, f"{path}/alerts", ALERTS)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where((F.col("batch_id") == last) & F.col("check_name").isNotNull()).drop("batch_id")
