"""Rebuild current rows by applying the change log to the full load.

Per schema and non-NULL key the last change by (file_name, line_no) wins: I and U keep its
image, D removes the key, and all full-load rows of a changed key are replaced. Keys
without changes keep all their full-load rows. Full-load and insert rows with a NULL key
pass through, a re-delivered insert once; NULL-key updates and deletes match nothing and are dropped.

The plan reads the full load and the log once each. The log is reduced to one image per key by a
grouped ``max(struct(file_name, line_no, op, image))`` (map-side combined, so hot keys are
cheap). These images then lie over the full-load rows, and the top layer of each key stays. Every
NULL-key row is a group of its own, so such rows don't meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.functions.columns import change_file_name_at, change_file_time, is_flag, is_valid_flag


def _own_group(key: str, *columns: str) -> Column:
    """Tells NULL-key rows apart; NULL for all others."""
    return F.when(F.col(key).isNull(), F.xxhash64(*columns))


def replay_current_rows(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current rows per schema: schema_name and ``columns`` (the source columns in order)."""
    payload = [c for c in columns if c != key]
    usable = is_flag("op", "I") | (is_valid_flag("op") & F.col(key).isNotNull())
    group = ["schema_name", F.col(key), _own_group(key, "file_name", "line_no").alias("_own")]
    last = changes.where(usable).groupBy(*group).agg(F.max(F.struct("file_name", "line_no", "op", *payload)).alias("_last"))
    image = [F.col("_last")[c].alias(c) for c in payload]
    changed = last.select("schema_name", key, "_own", F.lit(1).alias("_layer"), F.col("_last.op").alias("_op"), *image)

    position = ["line_no"] if "line_no" in snapshot.columns else []
    own = _own_group(key, *position, *columns).alias("_own")
    loaded = snapshot.select("schema_name", key, own, F.lit(0).alias("_layer"), F.lit("I").alias("_op"), *payload)
    top = F.max("_layer").over(Window.partitionBy("schema_name", key, "_own"))
    rows = loaded.unionByName(changed).withColumn("_top", top)
    return rows.where((F.col("_layer") == F.col("_top")) & (F.col("_op") != "D")).select("schema_name", *columns)


def changes_up_to(changes: DataFrame, as_of: str) -> DataFrame:
    """Change rows of files whose name encodes a time at or before ``as_of``.

    The fixed-width file-name bound is a plain string comparison that reaches the Parquet
    scan; the parsed time keeps the exact rule for any name.
    """
    bound = change_file_name_at(as_of)
    t = F.lit(as_of).cast("timestamp_ntz")
    return changes.where((F.col("file_name") <= F.lit(bound)) & (change_file_time("file_name") <= t))


def current_rows_as_of(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str], as_of: str) -> DataFrame:
    """The rows the lake held at ``as_of``: replay of the full load and counting files only."""
    return replay_current_rows(snapshot, changes_up_to(changes, as_of), key, columns)
