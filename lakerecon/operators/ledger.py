"""The per-key ledger and the lake and source metrics derived from it.

For one key value k let b, i, u, d be its number of full-load, insert, update and delete
rows (repeats count). The lake metrics of a schema are

* row count     = sum(b + i - d), with NULL-key full-load rows left out for keyed tables
* distinct keys = number of non-NULL k with b + i > 0 and d = 0
* key sum       = sum over non-NULL k of k * ((1 if u > 0 else b + i) - d)

None of them depends on the order of changes, so one grouped aggregation per table gives
them all: union the narrow (schema_name, k, flags) projections of the full load, the
change rows and optionally the source rows, group by (schema_name, k) with partial
aggregation on the map side, then group the per-key rows by schema. A hot key collapses to
one row per map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.columns import DEC, is_flag, is_valid_flag, zero_if_null
from lakerecon.sources.images import BROKEN_KEY

# Source, full-load, insert, update and delete rows, and rows of any of them whose key is no whole number.
COUNTS = ("s", "b", "i", "u", "d", "broken")


def _tagged(df: DataFrame, key: str | None, counted: Column | None = None, **vals: Column | int) -> DataFrame:
    """Key and 0/1 flags of every row; rows that aren't ``counted`` and broken keys have no key."""
    broken = F.col(BROKEN_KEY) if key and BROKEN_KEY in df.columns else F.lit(False)
    counted = F.lit(True) if counted is None else counted
    k = F.when(counted & ~broken, F.col(key)) if key else F.lit(None).cast("long")
    vals = dict.fromkeys(COUNTS, 0) | vals | {"broken": counted & broken}
    cols = [F.col("schema_name"), k.alias("k")]
    for name in COUNTS:
        v = vals[name]
        cols.append((v if isinstance(v, Column) else F.lit(v)).cast("int").alias(name))
    return df.select(*cols)


def ledger_rows(
    snapshot: DataFrame | None, changes: DataFrame | None, key: str | None, source: DataFrame | None = None
) -> DataFrame:
    """One narrow row per row of the inputs given: schema_name, k and a 0/1 flag for each of ``COUNTS``.

    Change rows with a flag other than exactly I, U or D keep only their schema (k NULL, all
    counts 0), so that the schema is still present but nothing is counted.
    """
    parts = [_tagged(df, key, **{flag: 1}) for df, flag in ((source, "s"), (snapshot, "b")) if df is not None]
    if changes is not None:
        flags = {name.lower(): is_flag("op", name) for name in "IUD"}
        parts.append(_tagged(changes, key, is_valid_flag("op"), **flags))
    return reduce(lambda a, c: a.unionByName(c), parts)


def key_ledger(snapshot: DataFrame, changes: DataFrame, key: str | None, source: DataFrame | None = None) -> DataFrame:
    """Per schema and key: counts s (source rows), b, i, u, d. The NULL key is one group."""
    return key_counts(ledger_rows(snapshot, changes, key, source))


def per_key_ledger(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Drill-down: one row per schema and non-NULL key with full-load or I/U/D rows."""
    led = key_ledger(snapshot, changes, key)
    return led.where(F.col("k").isNotNull() & ((F.col("b") + F.col("i") + F.col("u") + F.col("d")) > 0)).select(
        "schema_name", F.col("k").alias(key), "b", "i", "u", "d"
    )


def _lake_aggs(keyed: bool) -> list[Column]:
    k, b, i, u, d = (F.col(c) for c in ("k", "b", "i", "u", "d"))
    has_key = k.isNotNull()
    snap = F.sum(F.when(has_key, b).otherwise(0)) if keyed else F.sum(b)
    aggs = [
        snap.cast("long").alias("snapshot_rows"),
        F.sum(i).cast("long").alias("inserts"),
        F.sum(d).cast("long").alias("deletes"),
    ]
    if keyed:
        weight = F.when(u > 0, F.lit(1).cast("long")).otherwise(b + i) - d
        aggs += [
            F.count_if(has_key & ((b + i) > 0) & (d == 0)).cast("long").alias("distinct_keys"),
            zero_if_null(F.sum(F.when(has_key, k.cast(DEC) * weight))).cast(DEC).alias("key_sum"),
        ]
    else:
        aggs += [
            F.lit(None).cast("long").alias("distinct_keys"),
            F.lit(None).cast(DEC).alias("key_sum"),
        ]
    return aggs


def _source_aggs(keyed: bool) -> list[Column]:
    k, s = F.col("k"), F.col("s")
    aggs = [F.sum(s).cast("long").alias("source_rows")]
    if keyed:
        aggs += [
            F.count_if(k.isNotNull() & (s > 0)).cast("long").alias("source_distinct"),
            zero_if_null(F.sum(F.when(k.isNotNull(), k.cast(DEC) * s))).cast(DEC).alias("source_key_sum"),
        ]
    else:
        aggs += [F.lit(None).cast("long").alias("source_distinct"), F.lit(None).cast(DEC).alias("source_key_sum")]
    return aggs


def _finish_lake(df: DataFrame) -> DataFrame:
    return df.withColumn("row_count", F.col("snapshot_rows") + F.col("inserts") - F.col("deletes"))


def lake_metrics(snapshot: DataFrame, changes: DataFrame, key: str | None, keyed: bool) -> DataFrame:
    """Lake metrics per schema present in the full load or the changes.

    Columns: schema_name, snapshot_rows, inserts, deletes, distinct_keys, key_sum, row_count.
    Unkeyed tables skip the per-key level: one aggregation per schema is enough.
    """
    return table_metrics(None, snapshot, changes, key, keyed).drop("broken_keys")


def table_metrics(
    source: DataFrame | None, snapshot: DataFrame, changes: DataFrame, key: str | None, keyed: bool
) -> DataFrame:
    """Source and lake metrics per schema in one plan: one scan of each input, one shuffle
    of partially aggregated per-key rows, then a tiny per-schema aggregation.

    ``broken_keys`` counts the rows of all inputs whose key has a fractional part; the other key metrics
    of such a schema mean nothing."""
    rows = ledger_rows(snapshot, changes, key if keyed else None, source)
    return metrics_of_counts(key_counts(rows) if keyed else rows, keyed, source is not None)


def key_counts(rows: DataFrame) -> DataFrame:
    """Sums of ledger rows, or of earlier such sums, per schema and key."""
    return rows.groupBy("schema_name", "k").agg(*[F.sum(c).cast("long").alias(c) for c in rows.columns[2:]])


def metrics_of_counts(counts: DataFrame, keyed: bool, with_source: bool) -> DataFrame:
    """Metrics per schema from the counts of its keys (of its rows, for unkeyed tables)."""
    aggs = _lake_aggs(keyed) + (_source_aggs(keyed) if with_source else []) + [F.sum("broken").cast("long").alias("broken_keys")]
    return _finish_lake(counts.groupBy("schema_name").agg(*aggs))


def snapshot_key_metrics(snapshot: DataFrame, key: str) -> DataFrame:
    """Full load before changes: non-NULL key count, exact distinct keys and key sum per schema."""
    k = F.col(key)
    return snapshot.groupBy("schema_name").agg(
        F.count(k).alias("key_count"),
        F.count_distinct(k).alias("distinct_keys"),
        zero_if_null(F.sum(k.cast(DEC))).cast(DEC).alias("key_sum"),
    )


def snapshot_row_count(snapshot: DataFrame) -> DataFrame:
    """Full-load rows per schema, every row counted."""
    return snapshot.groupBy("schema_name").agg(F.count(F.lit(1)).alias("row_count"))


def change_counts(changes: DataFrame) -> DataFrame:
    """Per schema: rows flagged exactly I, U, D, and all other rows (NULL flags included)."""
    return changes.groupBy("schema_name").agg(
        F.count_if(is_flag("op", "I")).cast("long").alias("inserts"),
        F.count_if(is_flag("op", "U")).cast("long").alias("updates"),
        F.count_if(is_flag("op", "D")).cast("long").alias("deletes"),
        F.count_if(~is_valid_flag("op")).cast("long").alias("other_flags"),
    )


def deleted_key_sum(changes: DataFrame, key: str) -> DataFrame:
    """Per schema: delete rows (NULL keys included) and the exact sum of their keys."""
    dflag = is_flag("op", "D")
    return changes.groupBy("schema_name").agg(
        F.count_if(dflag).cast("long").alias("delete_rows"),
        zero_if_null(F.sum(F.when(dflag, F.col(key).cast(DEC)))).cast(DEC).alias("deleted_key_sum"),
    )


def distinct_updated_keys(changes: DataFrame, key: str) -> DataFrame:
    """One row per schema and distinct key of update rows (a NULL key once if present)."""
    return changes.where(is_flag("op", "U")).select("schema_name", key).distinct()


def source_key_metrics(source: DataFrame, key: str) -> DataFrame:
    """Source side of a keyed table: all rows, distinct non-NULL keys, exact key sum."""
    k = F.col(key)
    return source.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(k).alias("distinct_keys"),
        zero_if_null(F.sum(k.cast(DEC))).cast(DEC).alias("key_sum"),
    )


def source_row_count(source: DataFrame) -> DataFrame:
    """Source side of any table: every row per schema."""
    return source.groupBy("schema_name").agg(F.count(F.lit(1)).alias("row_count"))
