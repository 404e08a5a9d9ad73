"""Streaming upsert of current rows.

The change stream keeps, per schema and non-NULL key, the latest usable change by
(file_name, line_no) as a streaming ``max`` aggregation, so a change that arrives after a
newer one never overrides it. Each micro-batch logs the keys whose latest change moved;
NULL-key inserts are appended by a second query, which remembers their positions and takes each once. The current table is the
static full load with every logged key replaced by its latest image (or removed by a D),
plus the NULL-key rows, which after the last change file equals the batch replay.

``compact_current_rows`` folds the log into a stored base table (``base/batch=N``, N the last
micro-batch folded in); readers then apply only log entries of later batches to the newest
base. Because the streaming state keeps each key's latest change over all batches, a later
log entry of a key always supersedes the base, even when older changes arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakerecon.functions.columns import is_flag, is_valid_flag
from lakerecon.session import read_by_schema
from lakerecon.streaming import state_log


def latest_changes(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    payload = [c for c in columns if c != key]
    rows = changes.where(is_valid_flag("op") & F.col(key).isNotNull())
    return rows.groupBy("schema_name", key).agg(F.max(F.struct("file_name", "line_no", "op", *payload)).alias("last"))


def start_current_rows_stream(
    changes: DataFrame, key: str, columns: list[str], path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the latest-change stream and the NULL-key insert stream."""
    q1 = state_log.start(latest_changes(changes, key, columns), f"{path}/latest", f"{checkpoint}/latest", "update", available_now)
    null_ins = changes.where(is_flag("op", "I") & F.col(key).isNull())
    null_ins = null_ins.dropDuplicates(["schema_name", "file_name", "line_no"]).select("schema_name", *columns)
    q2 = state_log.start(null_ins, f"{path}/null_inserts", f"{checkpoint}/null_inserts", "append", available_now)
    return [q1, q2]


def _last_base(spark: SparkSession, path: str) -> int:
    """The newest complete compacted version (its marker is written last), -1 if there is none."""
    return state_log.last_complete(spark, f"{path}/base", "v", "marker/_SUCCESS")


def _logged(spark: SparkSession, path: str) -> tuple[int, int]:
    """The last batches of the latest changes and of the NULL-key inserts."""
    latest, null_inserts = (state_log.last_complete(spark, f"{path}/{log}", "batch_id") for log in ("latest", "null_inserts"))
    return latest, null_inserts


def compact_current_rows(spark: SparkSession, path: str, snapshot: DataFrame, key: str, columns: list[str]) -> int | None:
    """Fold every logged micro-batch into a new stored base; returns its version.

    The base records how far each log was folded in (the two stream queries number their
    micro-batches independently), so later entries are applied on top of it.
    """
    upto, last = _logged(spark, path), _last_base(spark, path)
    if last >= 0:
        m = spark.read.parquet(f"{path}/base/v={last}/marker").first()
        if (m.latest_upto, m.null_upto) == upto:
            return None
    v = last + 1
    rows = read_current_rows(spark, path, snapshot, key, columns, upto=upto)
    rows.write.mode("overwrite").partitionBy("schema_name").parquet(f"{path}/base/v={v}/rows")
    spark.createDataFrame([upto], "latest_upto bigint, null_upto bigint").write.mode("overwrite").parquet(
        f"{path}/base/v={v}/marker"
    )
    return v


def read_current_rows(
    spark: SparkSession, path: str, snapshot: DataFrame, key: str, columns: list[str], upto: tuple[int, int] | None = None
) -> DataFrame:
    """Current rows: the newest stored base (or the static full load) with later logged
    changes applied; ``upto`` limits the logs to batches up to (latest, null-insert).

    A log without later batches is not read, so a compacted table is a plain scan of its base."""
    types = {c: snapshot.schema[c].dataType.simpleString() for c in columns}
    payload = [c for c in columns if c != key]
    out_cols = ["schema_name", *columns]
    after, last = (-1, -1), _last_base(spark, path)
    rows = snapshot.select(*out_cols)
    if last >= 0:
        m = spark.read.parquet(f"{path}/base/v={last}/marker").first()
        if upto is None or (m.latest_upto <= upto[0] and m.null_upto <= upto[1]):
            after = (m.latest_upto, m.null_upto)
            rows = read_by_schema(spark, f"{path}/base/v={last}/rows").select(*out_cols)
    upto = upto or _logged(spark, path)

    def later(log: str, i: int, schema: str) -> DataFrame:
        return state_log.read_log(spark, f"{path}/{log}", schema).where(F.col("batch_id").between(after[i] + 1, upto[i]))

    if upto[0] > after[0]:
        last_type = f"struct<file_name:string,line_no:bigint,op:string,{','.join(f'`{c}`:{types[c]}' for c in payload)}>"
        log = later("latest", 0, f"schema_name string, `{key}` {types[key]}, last {last_type}")
        latest = log.groupBy("schema_name", key).agg(F.max("last").alias("last")).where(F.col("last.op") != "D")
        upserts = latest.select("schema_name", key, *[F.col("last")[c].alias(c) for c in payload]).select(*out_cols)
        # Rows with a NULL key match no logged key, so they stay.
        rows = rows.join(log.select("schema_name", key), ["schema_name", key], "left_anti").select(*out_cols).unionByName(upserts)
    if upto[1] > after[1]:
        ddl = ", ".join(f"`{c}` {types[c]}" for c in columns)
        rows = rows.unionByName(later("null_inserts", 1, f"schema_name string, {ddl}").select(*out_cols))
    return rows
