"""The report store: report rows appended as Parquet files partitioned by run id.

Every write carries a ``write_id``. A pair counts as reported in a run when one write holds
all three of its checks; rows of writes that stopped half way stay on disk but are never
read back, so a restarted run redoes such pairs whole and appends without touching
earlier rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.functions.columns import DEC
from lakerecon.functions.report_text import report_lines
from lakerecon.plans.reconcile import CHECKS, REPORT_COLUMNS, REPORT_SCHEMA
from lakerecon.session import path_exists

RUN_COLUMNS = ["run_id", "run_started_at"]
PAIR = ["schema_name", "table_name"]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("run_started_at", T.TimestampNTZType()),
        *REPORT_SCHEMA.fields,
        T.StructField("write_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def new_run_id() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_report(report: DataFrame, store: str, run_id: str, run_started_at: datetime, write_id: str | None = None) -> str:
    """Append report rows under ``run_id``; returns the write id."""
    write_id = write_id or uuid.uuid4().hex
    out = report.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_started_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_started_at"),
        *REPORT_COLUMNS,
        F.lit(write_id).alias("write_id"),
        F.current_timestamp().alias("written_at"),
    )
    out.write.mode("append").partitionBy("run_id").parquet(store)
    return write_id


def _stored(spark: SparkSession, store: str, run_id: str | None) -> DataFrame:
    df = spark.read.schema(STORE_SCHEMA).parquet(store)
    return df if run_id is None else df.where(F.col("run_id") == run_id)


def complete_writes(spark: SparkSession, store: str, run_id: str | None = None) -> DataFrame:
    """Per run and pair, the latest write that holds all three checks."""
    df = _stored(spark, store, run_id)
    per_write = df.groupBy("run_id", *PAIR, "write_id").agg(
        F.count_distinct("check_name").alias("checks"), F.max("written_at").alias("written_at")
    )
    done = per_write.where(F.col("checks") == len(CHECKS))
    w = Window.partitionBy("run_id", *PAIR).orderBy(F.desc("written_at"), F.desc("write_id"))
    return done.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("run_id", *PAIR, "write_id")


def read_report(spark: SparkSession, store: str, run_id: str | None = None) -> DataFrame:
    """Report rows of complete pairs, one copy per pair, with run_id and run_started_at."""
    df = _stored(spark, store, run_id)
    chosen = complete_writes(spark, store, run_id)
    rows = df.join(chosen, ["run_id", *PAIR, "write_id"], "left_semi")
    return rows.dropDuplicates(["run_id", *PAIR, "check_name"]).select(*RUN_COLUMNS, *REPORT_COLUMNS)


def reported_pairs(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """(schema_name, table_name) pairs already complete in a run."""
    return complete_writes(spark, store, run_id).select(*PAIR)


def run_started_at(spark: SparkSession, store: str, run_id: str):
    """Start time recorded for a run of an existing store, or None when the run has no rows yet."""
    return _stored(spark, store, run_id).agg(F.min("run_started_at")).first()[0]


def last_runs(spark: SparkSession, store: str, count: int = 2) -> list[str]:
    """Ids of the latest runs by start time, the oldest of them first."""
    started = _stored(spark, store, None).groupBy("run_id").agg(F.min("run_started_at").alias("started"))
    return [r.run_id for r in started.orderBy(F.desc("started"), F.desc("run_id")).limit(count).collect()][::-1]


def report_run_changes(spark: SparkSession, store: str, earlier: str | None = None, later: str | None = None) -> DataFrame:
    """Checks whose severity or difference changed between two runs, or that only one of them holds.

    Without ids, the last two runs by start time are compared. ``growth`` is how much the absolute difference grew.
    """
    if earlier is None or later is None:
        runs = last_runs(spark, store)
        if len(runs) < 2:
            raise ValueError(f"fewer than two runs in {store}")
        earlier, later = earlier or runs[0], later or runs[1]
    check = [*PAIR, "check_name"]

    def side(run_id: str, name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("severity", "diff")]
        return read_report(spark, store, run_id).select(*check, *columns, F.lit(True).alias(f"in_{name}"))

    both = side(earlier, "earlier").join(side(later, "later"), check, "full")
    same = [F.col(f"earlier_{c}").eqNullSafe(F.col(f"later_{c}")) for c in ("severity", "diff")]
    changed = F.col("in_earlier").isNull() | F.col("in_later").isNull() | ~(same[0] & same[1])
    growth = (F.abs("later_diff") - F.abs("earlier_diff")).cast(DEC).alias("growth")
    return both.where(changed).select(*check, "earlier_severity", "later_severity", "earlier_diff", "later_diff", growth)


def write_text_report(spark: SparkSession, store: str, run_id: str, folder: str) -> str:
    """Append a run's report as text lines to ``folder``, in a folder named by the run's start time; returns its path.

    A run that was appended before, as by a restart after its end, is left as it is.
    """
    started = run_started_at(spark, store, run_id)
    path = f"{folder}/{started:%Y%m%dT%H%M%S}-{run_id}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        lines = report_lines(read_report(spark, store, run_id)).orderBy("schema_name", "table_name", "check_name")
        lines.select("line").write.mode("overwrite").text(path)
    return path
