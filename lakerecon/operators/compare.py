"""Row- and key-level comparisons of the source with the lake.

These explain a verdict: which keys were lost or are only in the lake, which columns
differ for keys held once on both sides, whether whole rows form the same multiset, and
where in the key space the drift lies. The lake side is usually the replayed current rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.columns import DEC, is_flag, is_valid_flag, whole_quotient, zero_if_null
from lakerecon.operators.replay import replay_current_rows


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy("schema_name", key).agg(F.count(F.lit(1)).alias(name))


def lost_source_keys(source: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Distinct source keys with no current lake row, with their source row count."""
    return _key_counts(source, key, "source_rows").join(
        current.where(F.col(key).isNotNull()).select("schema_name", key), ["schema_name", key], "left_anti"
    )


def lake_only_keys(source: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Distinct current lake keys that the source does not hold, with their lake row count."""
    return _key_counts(current, key, "lake_rows").join(
        source.where(F.col(key).isNotNull()).select("schema_name", key), ["schema_name", key], "left_anti"
    )


def _single_rows(df: DataFrame, key: str, payload: list[str]) -> DataFrame:
    g = (
        df.where(F.col(key).isNotNull())
        .groupBy("schema_name", key)
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*payload)).alias("r"))
    )
    return g.where(F.col("n") == 1).select("schema_name", key, "r")


def _matched_rows(source: DataFrame, current: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """For keys with exactly one row on each side: both payloads, ``s`` and ``l``."""
    s = _single_rows(source, key, payload).withColumnRenamed("r", "s")
    lk = _single_rows(current, key, payload).withColumnRenamed("r", "l")
    return s.join(lk, ["schema_name", key])


def _differs(column: str) -> Column:
    """Whether both sides differ in a column (exact, NULL equals NULL)."""
    return ~F.col("s")[column].eqNullSafe(F.col("l")[column])


def payload_mismatches(source: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every column whose value differs for keys held once on both sides, with both values as text."""
    payload = [c for c in columns if c != key]
    cells = [
        F.when(
            _differs(c),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("s")[c].cast("string").alias("source_value"),
                F.col("l")[c].cast("string").alias("lake_value"),
            ),
        )
        for c in payload
    ]
    both = _matched_rows(source, current, key, payload)
    return both.select("schema_name", key, F.inline(F.array_compact(F.array(*cells))))


def column_mismatch_counts(source: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per schema and payload column: matched keys and how many of them differ."""
    payload = [c for c in columns if c != key]
    counts = _matched_rows(source, current, key, payload).groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("matched_keys"), *[F.count_if(_differs(c)).alias(f"differ_{k}") for k, c in enumerate(payload)]
    )
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col("matched_keys"), F.col(f"differ_{k}").alias("mismatches"))
        for k, c in enumerate(payload)
    ]
    return counts.select("schema_name", F.inline(F.array(*cells)))


def row_multiset_diff(source: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Per schema: row copies only in the source and only in the lake (multiset difference
    over whole rows, NULLs equal), computed by grouping both sides on every column."""
    cols = ["schema_name", *columns]
    both = source.select(*cols, F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        current.select(*cols, F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    per_row = both.groupBy(*cols).agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    return per_row.groupBy("schema_name").agg(
        F.sum("s").cast("long").alias("source_rows"),
        F.sum("l").cast("long").alias("lake_rows"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).cast("long").alias("rows_only_in_source"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).cast("long").alias("rows_only_in_lake"),
    )


def row_fingerprint_reconcile(schemas: DataFrame, source: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Whole-row multiset check for every listed schema; equal when nothing is left over."""
    d = row_multiset_diff(source, current, columns)
    z = F.lit(0).cast("long")
    out = schemas.select("schema_name").join(d, "schema_name", "left")
    cols = ["source_rows", "lake_rows", "rows_only_in_source", "rows_only_in_lake"]
    out = out.select("schema_name", *[F.coalesce(F.col(c), z).alias(c) for c in cols])
    return out.withColumn("equal", (F.col("rows_only_in_source") == 0) & (F.col("rows_only_in_lake") == 0))


def key_bucket_drift(source: DataFrame, current: DataFrame, key: str, width: int = 1_000_000) -> DataFrame:
    """Per schema and block of ``width`` key values: source and lake key counts and sums,
    for blocks where they differ. One union, one grouped aggregation."""
    k = F.col(key)
    bucket = whole_quotient(k, width).cast("long").alias("bucket")

    def side(df, s):
        return df.where(k.isNotNull()).select(
            "schema_name", bucket, F.lit(s).alias("s"), F.lit(1 - s).alias("l"), k.cast(DEC).alias("kd")
        )

    g = (
        side(source, 1)
        .unionByName(side(current, 0))
        .groupBy("schema_name", "bucket")
        .agg(
            F.sum("s").cast("long").alias("source_rows"),
            F.sum("l").cast("long").alias("lake_rows"),
            zero_if_null(F.sum(F.when(F.col("s") == 1, F.col("kd")))).cast(DEC).alias("source_key_sum"),
            zero_if_null(F.sum(F.when(F.col("l") == 1, F.col("kd")))).cast(DEC).alias("lake_key_sum"),
        )
    )
    return g.where((F.col("source_rows") != F.col("lake_rows")) | (F.col("source_key_sum") != F.col("lake_key_sum")))


def duplicate_keys(df: DataFrame, key: str, columns: list[str], side: str) -> DataFrame:
    """Non-NULL keys held by more than one row of a side, and whether all copies are equal."""
    payload = [c for c in columns if c != key]
    row = F.struct(*payload)
    g = (
        df.where(F.col(key).isNotNull())
        .groupBy("schema_name", key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    )
    return g.where(F.col("copies") > 1).select(
        F.lit(side).alias("side"), "schema_name", key, "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical_copies")
    )


def null_key_rows(source: DataFrame, snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key per side and schema, and per raw flag for change rows."""
    nk = F.col(key).isNull()

    def count(df, side, op):
        return (
            df.where(nk)
            .groupBy("schema_name", op.alias("op"))
            .agg(F.count(F.lit(1)).alias("null_key_rows"))
            .select(F.lit(side).alias("side"), "schema_name", "op", "null_key_rows")
        )

    none = F.lit(None).cast("string")
    return reduce(
        lambda a, b: a.unionByName(b),
        [count(source, "source", none), count(snapshot, "snapshot", none), count(changes, "changes", F.col("op"))],
    )


def signed_lake_rows(snapshot: DataFrame, changes: DataFrame, cols: list[str]) -> DataFrame:
    """Full-load rows (+1), insert rows (+1) and delete rows (-1); other flags dropped."""
    sign = F.when(is_flag("op", "I"), 1).when(is_flag("op", "D"), -1)
    ch = changes.select(*cols, sign.alias("sign")).where(F.col("sign").isNotNull())
    return snapshot.select(*cols, F.lit(1).alias("sign")).unionByName(ch)


def unkeyed_row_image_diff(source: DataFrame, snapshot: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Row images (all columns, NULLs equal) whose copy count differs between source and lake."""
    cols = ["schema_name", *columns]
    lake = signed_lake_rows(snapshot, changes, cols).select(*cols, F.lit(0).alias("s"), F.col("sign").alias("l"))
    both = source.select(*cols, F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(lake)
    g = both.groupBy(*cols).agg(F.sum("s").cast("long").alias("source_copies"), F.sum("l").cast("long").alias("lake_copies"))
    return g.where(F.col("source_copies") != F.col("lake_copies"))


def amount_totals_by(
    source: DataFrame, snapshot: DataFrame, changes: DataFrame, group: list[str], amounts: list[str]
) -> DataFrame:
    """Per group: source totals and signed lake totals (full load + I - D) of each amount."""
    cols = list(dict.fromkeys(["schema_name", *group, *amounts]))
    lake = signed_lake_rows(snapshot, changes, cols)
    both = source.select(*cols, F.lit(0).alias("sign"), F.lit(1).alias("is_src")).unionByName(
        lake.withColumn("is_src", F.lit(0))
    )
    aggs = []
    for a in amounts:
        v = F.col(a).cast("decimal(38,2)")
        aggs.append(F.coalesce(F.sum(F.when(F.col("is_src") == 1, v)), F.lit(0)).cast("decimal(38,2)").alias(f"source_{a}"))
        aggs.append(
            F.coalesce(F.sum(F.when(F.col("is_src") == 0, v * F.col("sign"))), F.lit(0)).cast("decimal(38,2)").alias(f"lake_{a}")
        )
    return both.groupBy("schema_name", *group).agg(*aggs)


def settled_metrics(
    source: DataFrame, snapshot: DataFrame, changes: DataFrame, key: str, modified: str, cutoff: str
) -> DataFrame:
    """Rows, distinct keys and key sum of source and replayed lake rows, over settled keys only.

    A non-NULL key is unsettled if any of its source, full-load or usable change rows was modified after
    ``cutoff``; ``unsettled_keys`` counts those. All inputs and the replayed keys are added up per key in one
    grouping, so a changed key is found without joins.
    """
    late = F.col(modified) > F.lit(cutoff).cast("timestamp_ntz")
    zero = F.lit(0).cast("long")

    def tagged(df: DataFrame, side: str | None, late: Column = F.lit(False)) -> DataFrame:
        flags = [F.lit(int(side == s)).cast("long").alias(s) for s in ("source", "lake")]
        return df.where(F.col(key).isNotNull()).select("schema_name", F.col(key).alias("k"), *flags, F.coalesce(late, F.lit(False)).alias("late"))

    current = replay_current_rows(snapshot, changes, key, [key])
    parts = [tagged(source, "source", late), tagged(snapshot, None, late), tagged(changes.where(is_valid_flag("op")), None, late), tagged(current, "lake")]
    per_key = reduce(DataFrame.unionByName, parts).groupBy("schema_name", "k").agg(F.sum("source").alias("source"), F.sum("lake").alias("lake"), F.max("late").alias("late"))
    settled = ~F.col("late")
    aggs = [F.count_if("late").alias("unsettled_keys")]
    for side in ("source", "lake"):
        rows = F.when(settled, F.col(side)).otherwise(zero)
        aggs += [
            F.sum(rows).alias(f"{side}_rows"),
            F.count_if(rows > 0).alias(f"{side}_distinct"),
            F.sum(F.col("k").cast(DEC) * rows).cast(DEC).alias(f"{side}_key_sum"),
        ]
    return per_key.groupBy("schema_name").agg(*aggs)
