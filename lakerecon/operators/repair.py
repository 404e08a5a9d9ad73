"""Change rows that bring the lake back in line with its source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.functions.columns import change_file_name_at, change_file_time
from lakerecon.session import drop_stored, read_by_schema, store_rows

# Rows that one written change file holds, on average at most.
FILE_ROWS = 1_000_000


def _sides(source: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per schema and non-NULL key: how many rows each side holds, and an image of each."""
    payload = [c for c in columns if c != key]
    tagged = lambda df, name: df.where(F.col(key).isNotNull()).select(
        "schema_name", key, *[(F.struct(*payload) if n == name else F.lit(None)).alias(n) for n in ("source", "lake")]
    )
    rows = tagged(source, "source").unionByName(tagged(current, "lake"), allowMissingColumns=True)
    aggs = [a for n in ("source", "lake") for a in (F.count(n).alias(f"{n}_rows"), F.max(n).alias(n))]
    return rows.groupBy("schema_name", key).agg(*aggs)


def repair_changes(source: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One change row per key that differs: ``schema_name``, ``op`` and ``columns``.

    I: only the source has the key. U: both have it, but the lake doesn't hold exactly one row equal to the
    source's. D: only the lake has it; all other columns are NULL. Values are compared exactly. Keys that the
    source holds more than once have no one right row and are left out (see ``ambiguous_keys``).
    """
    same = (F.col("lake_rows") == 1) & F.col("source").eqNullSafe(F.col("lake"))
    op = F.when(F.col("source_rows") == 0, "D").when(F.col("lake_rows") == 0, "I").when(~same, "U")
    rows = _sides(source, current, key, columns).where("source_rows <= 1").withColumn("op", op).where("op is not null")
    image = [F.col(c) if c == key else F.col("source")[c].alias(c) for c in columns]
    return rows.select("schema_name", "op", *image)


def ambiguous_keys(source: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys that the source holds more than once, with their number of rows."""
    rows = source.where(F.col(key).isNotNull()).groupBy("schema_name", key).agg(F.count("*").alias("source_rows"))
    return rows.where("source_rows > 1")


def write_repair_files(repairs: DataFrame, changes: DataFrame, path: str, key: str) -> DataFrame:
    """Write repair rows as a change table whose files sort after all files of ``changes``; returns it as read back.

    Rows get ``file_name`` and ``line_no`` as in any change file, so a replay takes them as the latest
    changes. Files follow the latest one a millisecond apart, and large repairs fill several of them.
    """
    last = changes.agg(F.max(change_file_time("file_name"))).first()[0]
    rows = store_rows(repairs, "repair-rows")
    files = rows.count() // FILE_ROWS + 1
    start = last + timedelta(milliseconds=1) if last else None
    names = [change_file_name_at(str(start + timedelta(milliseconds=k)) if start else f"1970-01-01 00:00:00.{k:03d}") for k in range(files)]
    name = F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(key), F.lit(files)) + 1).cast("int"))
    line = F.row_number().over(Window.partitionBy("schema_name", "file_name").orderBy(key)).cast("long")
    columns = [c for c in repairs.columns if c not in ("schema_name", "op")]
    numbered = rows.withColumn("file_name", name).withColumn("line_no", line)
    numbered = numbered.select("schema_name", "file_name", "line_no", "op", *columns)
    numbered.write.partitionBy("schema_name").parquet(path)
    drop_stored(rows)
    return read_by_schema(repairs.sparkSession, path, numbered.schema).select(*numbered.columns)
