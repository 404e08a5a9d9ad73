"""Operators over the change log: flag filters, file order, sequences and latest changes.

Change order is (file_name as text, line_no). Numbering never puts a schema, a file or a
key into one task: rows are sorted with range partitioning (sampled bounds split even a
single huge file across tasks), each row's global position comes from per-partition row
counts (a table with one row per partition), and positions within a group are global
positions minus the group's first one. Latest-change lookups use a grouped ``max`` over a
(file_name, line_no, ...) struct, which is combined on the map side, so a key that receives
a large share of all changes does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.functions.columns import change_file_time, change_file_timestamp, is_flag, is_valid_flag
from lakerecon.session import shared_dir


def filter_changes(changes: DataFrame, op: str = "U") -> DataFrame:
    """Rows whose flag equals ``op`` exactly; NULL flags never match."""
    return changes.where(is_flag("op", op))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Rows flagged exactly I, U or D."""
    return changes.where(is_valid_flag("op"))


def project_key(df: DataFrame, key: str) -> DataFrame:
    """(schema_name, key) of every row, duplicates and NULLs kept."""
    return df.select("schema_name", key)


def tagged_changes(changes: DataFrame, key: str) -> DataFrame:
    """Compact log of usable changes: schema_name, key, op, file_ts, line_no."""
    return valid_changes(changes).select(
        "schema_name", key, "op", change_file_timestamp("file_name").alias("file_ts"), "line_no"
    )


def change_files(changes: DataFrame) -> DataFrame:
    """One row per schema and change file: its timestamp, time, row count and apply order."""
    files = changes.groupBy("schema_name", "file_name").agg(F.count(F.lit(1)).alias("rows"))
    files = files.withColumn("file_ts", change_file_timestamp("file_name"))
    order = Window.partitionBy("schema_name").orderBy("file_ts", "file_name")
    return files.select(
        "schema_name",
        "file_name",
        "file_ts",
        change_file_time("file_name").alias("file_time"),
        "rows",
        F.row_number().over(order).cast("long").alias("apply_order"),
    )


def global_positions(df: DataFrame, order: list) -> DataFrame:
    """Add ``_pos``: each row's 1-based position in ``order`` over the whole frame.

    The sort range-partitions the rows; ``monotonically_increasing_id`` gives the index of a
    row inside its sorted partition, and the running total of earlier partitions' row counts
    (one row per partition, broadcast) turns it into a global position. The sorted rows with
    their partition and row ids are checkpointed to the shared folder first, so the counts
    and the positions come from the very same partitioning (a second sort could sample
    different range bounds).
    """
    shared_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint()
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + local + 1).cast("long").alias("_pos")
    )


def change_sequence(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Number every change row per schema 1..n in (file_name, line_no) order.

    Rows at the same position are ordered by the remaining output columns (NULL first), so
    the numbering is deterministic; identical rows are interchangeable. The position within
    a schema is the global position minus that of the schema's first row (one row per
    schema). Output: schema_name, seq and ``columns``.
    """
    cols = list(dict.fromkeys(["schema_name", "file_name", "line_no", *columns]))
    rest = [c for c in columns if c not in ("schema_name", "file_name", "line_no")]
    pos = global_positions(changes.select(*cols), ["schema_name", "file_name", "line_no", *rest])
    first = pos.groupBy("schema_name").agg(F.min("_pos").alias("_first"))
    out = pos.join(F.broadcast(first), "schema_name")
    return out.select("schema_name", (F.col("_pos") - F.col("_first") + 1).cast("long").alias("seq"), *columns)


def key_file_sequence(changes: DataFrame, key: str) -> DataFrame:
    """Per schema, key and file: each usable change numbered by line_no, with the group size.

    Group sizes and first positions come from a map-side combined aggregation; joining them
    back is an equi join on (schema, key, file) whose skewed partitions adaptive execution
    splits.
    """
    rows = valid_changes(changes).where(F.col(key).isNotNull()).select("schema_name", key, "file_name", "line_no", "op")
    grp = ["schema_name", key, "file_name"]
    pos = global_positions(rows, [*grp, "line_no", "op"])
    first = pos.groupBy(*grp).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("changes_in_file"))
    out = pos.join(first, grp)
    return out.select(
        "schema_name",
        key,
        "file_name",
        "line_no",
        "op",
        (F.col("_pos") - F.col("_first") + 1).cast("long").alias("seq_in_file"),
        F.col("changes_in_file").cast("long"),
    )


def latest_per_key(
    changes: DataFrame, key: str, carry: list[str], flags: tuple[str, ...] = ("I", "U", "D"), count_as: str | None = None
) -> DataFrame:
    """The last change per schema and non-NULL key, by (file_name, line_no), among ``flags``.

    Returns schema_name, key, file_name, line_no and the ``carry`` columns of that row, and
    optionally the key's number of such rows as ``count_as``.
    """
    cond = F.col(key).isNotNull() & F.coalesce(F.col("op").isin(*flags), F.lit(False))
    fields = list(dict.fromkeys(["file_name", "line_no", *carry]))
    aggs = [F.max(F.struct(*fields)).alias("last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = changes.where(cond).groupBy("schema_name", key).agg(*aggs)
    out = ["schema_name", key, *[F.col("last")[f].alias(f) for f in fields]]
    if count_as:
        out.append(count_as)
    return g.select(*out)


def latest_update(changes: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Per schema and updated key, the last update row (its newest image)."""
    return latest_per_key(changes, key, carry, flags=("U",))


def latest_change(changes: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Per schema and changed key, its last I, U or D row and how many such rows it has."""
    return latest_per_key(changes, key, ["op", *carry], count_as="total_changes")
