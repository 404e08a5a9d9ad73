"""Profiles of the change log: activity, file contents, lateness, lag, hot keys and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.functions.columns import change_file_time, is_flag, is_valid_flag

MICROS_PER_SECOND = 1_000_000
LATE_AFTER_SECONDS = 24 * 3600


def kind(op: str = "op"):
    """The flag when it is exactly I, U or D, else 'other' (NULL included)."""
    return F.when(is_valid_flag(op), F.col(op)).otherwise(F.lit("other"))


def change_activity_daily(changes: DataFrame) -> DataFrame:
    """Change rows per schema, day of the file name and kind of change."""
    day = F.to_date(F.substring("file_name", 1, 8), "yyyyMMdd")
    return changes.groupBy("schema_name", day.alias("day"), kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def change_file_profile(changes: DataFrame, modified: str) -> DataFrame:
    """Per schema and change file: rows by kind and the range of change times it carries."""
    return changes.groupBy("schema_name", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_flag("op", "I")).cast("long").alias("inserts"),
        F.count_if(is_flag("op", "U")).cast("long").alias("updates"),
        F.count_if(is_flag("op", "D")).cast("long").alias("deletes"),
        F.count_if(~is_valid_flag("op")).cast("long").alias("other"),
        F.min(modified).alias("min_modified"),
        F.max(modified).alias("max_modified"),
    )


def _micros_of_day(t):
    whole = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * MICROS_PER_SECOND
    return whole + (F.date_part(F.lit("SECOND"), t) * MICROS_PER_SECOND).cast("long")


def lag_micros(file_time, modified):
    """Microseconds from the change time to its file time (both timestamp_ntz).

    Built from calendar days and time of day, so it is the plain wall-clock difference in
    any session time zone (a zone-aware difference would shift by the daylight-saving gap).
    """
    days = F.datediff(F.to_date(file_time), F.to_date(modified)).cast("long")
    return days * (86400 * MICROS_PER_SECOND) + _micros_of_day(file_time) - _micros_of_day(modified)


def with_lag(changes: DataFrame, modified: str) -> DataFrame:
    """Usable change rows with file_time, modified and lag_us. The file time is computed once
    in its own projection and then referred to by name."""
    timed = valid_rows(changes).select("*", change_file_time("file_name").alias("file_time"), F.col(modified).alias("modified"))
    return timed.select("*", lag_micros(F.col("file_time"), F.col("modified")).alias("lag_us"))


def valid_rows(changes: DataFrame) -> DataFrame:
    return changes.where(is_valid_flag("op"))


def late_arriving_changes(changes: DataFrame, modified: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Usable change rows whose file was written more than ``late_after_seconds`` after the change."""
    rows = with_lag(changes, modified)
    return rows.where(F.col("lag_us") > F.lit(late_after_seconds * MICROS_PER_SECOND)).select(
        "schema_name",
        "file_name",
        "line_no",
        "op",
        "modified",
        "file_time",
        F.floor(F.col("lag_us") / F.lit(MICROS_PER_SECOND)).cast("long").alias("lag_seconds"),
    )


def replication_lag_quantiles(changes: DataFrame, modified: str, accuracy: int = 10_000) -> DataFrame:
    """Per schema: usable rows with a change time, and approximate p50, p90, p99 lag in seconds."""
    rows = with_lag(changes, modified).where(F.col("lag_us").isNotNull())
    secs = (F.col("lag_us") / F.lit(float(MICROS_PER_SECOND))).cast("double")
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("schema_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("schema_name", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def files_outside_glob(changes: DataFrame, prefix: str = "201") -> DataFrame:
    """Change files whose names do not start with ``prefix``, with all rows and net I - D rows."""
    rows = changes.where(~F.col("file_name").startswith(prefix))
    net = F.when(is_flag("op", "I"), 1).when(is_flag("op", "D"), -1).otherwise(0)
    return rows.groupBy("schema_name", "file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(net).cast("long").alias("net_rows")
    )


def most_changed_keys(changes: DataFrame, key: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with most usable changes per schema; ties by smaller key.

    The row_number filter is planned as a partial group limit before the shuffle, so each
    map task sends at most ``top`` rows per schema.
    """
    counts = valid_rows(changes).where(F.col(key).isNotNull()).groupBy("schema_name", key).agg(
        F.count(F.lit(1)).alias("changes")
    )
    w = Window.partitionBy("schema_name").orderBy(F.desc("changes"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("schema_name", F.col("rank").cast("int"), key, "changes")


def update_count_histogram(changes: DataFrame, key: str) -> DataFrame:
    """Per schema and number of updates n >= 1: how many keys have exactly n update rows."""
    per_key = changes.where(is_flag("op", "U") & F.col(key).isNotNull()).groupBy("schema_name", key).agg(
        F.count(F.lit(1)).alias("updates")
    )
    return per_key.groupBy("schema_name", "updates").agg(F.count(F.lit(1)).alias("keys"))


def approx_distinct_keys(source: DataFrame, snapshot: DataFrame, changes: DataFrame, key: str, lg_k: int = 14) -> DataFrame:
    """HLL estimates of distinct source keys and of distinct loaded or inserted lake keys.

    Sketches are combined on the map side and merged per schema; small sets are counted
    exactly by the sketch's list mode.
    """

    def est(df, name):
        # Sketches take no decimals, whose text is as good.
        k = F.col(key).cast("string") if isinstance(df.schema[key].dataType, T.DecimalType) else F.col(key)
        return df.groupBy("schema_name").agg(F.hll_sketch_estimate(F.hll_sketch_agg(k, lg_k)).alias(name))

    lake = snapshot.select("schema_name", key).unionByName(changes.where(is_flag("op", "I")).select("schema_name", key))
    z = F.lit(0).cast("long")
    out = est(source, "source_estimate").join(est(lake, "lake_estimate"), "schema_name", "full")
    return out.select(
        "schema_name",
        F.coalesce("source_estimate", z).cast("long").alias("source_estimate"),
        F.coalesce("lake_estimate", z).cast("long").alias("lake_estimate"),
    )


def key_anomalies(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Keys whose history the counting formulas misread, one row per key and anomaly."""
    k = F.col(key)
    pos = F.struct("file_name", "line_no")
    none = F.lit(None).cast("struct<file_name:string,line_no:bigint>")
    snap = snapshot.where(k.isNotNull()).select(
        "schema_name", key, F.lit(1).alias("b"), F.lit(0).alias("i"), F.lit(0).alias("u"), F.lit(0).alias("d"),
        none.alias("ipos"), none.alias("dpos"),
    )
    ch = valid_rows(changes).where(k.isNotNull()).select(
        "schema_name",
        key,
        F.lit(0).alias("b"),
        is_flag("op", "I").cast("int").alias("i"),
        is_flag("op", "U").cast("int").alias("u"),
        is_flag("op", "D").cast("int").alias("d"),
        F.when(is_flag("op", "I"), pos).alias("ipos"),
        F.when(is_flag("op", "D"), pos).alias("dpos"),
    )
    g = snap.unionByName(ch).groupBy("schema_name", key).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("b", "i", "u", "d")],
        F.max("ipos").alias("last_insert"),
        F.min("dpos").alias("first_delete"),
    )
    b, i, u, d = (F.col(c) for c in ("b", "i", "u", "d"))
    found = F.array(
        F.when((u > 0) & (b + i == 0), F.lit("orphan_update")),
        F.when((d > 0) & (b + i == 0), F.lit("orphan_delete")),
        F.when(d > 1, F.lit("repeated_delete")),
        F.when(b + i > 1, F.lit("added_twice")),
        F.when(F.col("last_insert") > F.col("first_delete"), F.lit("reinserted")),
    )
    return (
        g.select("schema_name", key, "b", "i", "u", "d", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("anomaly"))
        .select("schema_name", key, "anomaly", "b", "i", "u", "d")
    )


def replication_freshness(source: DataFrame, changes: DataFrame, modified: str) -> DataFrame:
    """Per schema: newest source change time, newest lake change time, last change file, and
    how many usable change rows are newer than the source (the source is behind the lake)."""
    src = source.groupBy("schema_name").agg(F.max(modified).alias("source_latest"))
    valid = is_valid_flag("op")
    ch = changes.groupBy("schema_name").agg(
        F.max(F.when(valid, F.col(modified))).alias("lake_latest"), F.max("file_name").alias("last_file")
    )
    # The per-schema table is tiny (one row per schema); the join adds its time to each row.
    after = (
        changes.where(valid)
        .select("schema_name", F.col(modified).alias("m"))
        .join(src, "schema_name")
        .groupBy("schema_name")
        .agg(F.count_if(F.col("m") > F.col("source_latest")).cast("long").alias("changes_after_source"))
    )
    out = src.join(ch, "schema_name", "full").join(after, "schema_name", "left")
    return out.select(
        "schema_name",
        "source_latest",
        "lake_latest",
        "last_file",
        F.coalesce("changes_after_source", F.lit(0).cast("long")).alias("changes_after_source"),
    )


def copy_groups(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Identical change rows (every column, NULLs equal) grouped with their number of copies;
    combined on the map side, so a huge group of copies shrinks before the shuffle."""
    allc = list(dict.fromkeys(["schema_name", "file_name", "line_no", "op", *columns]))
    return changes.groupBy(*allc).agg(F.count(F.lit(1)).alias("copies"))


def quarantine_from_groups(groups: DataFrame, key: str | None, chunk: int = 100_000) -> DataFrame:
    """Quarantined copies with the first reason that applies, from ``copy_groups``.

    unknown_flag: flag not exactly I, U or D; null_key: keyed table and NULL key;
    repeated_row: an identical row occurred earlier, so n identical copies give n - 1. The
    copies of a group are emitted in chunks of at most ``chunk`` rows spread over a fixed
    number of partitions, so a group holding a large share of all rows is not expanded by
    one task.
    """
    keyv = F.col(key).cast("long") if key else F.lit(None).cast("long")
    bad_flag = ~is_valid_flag("op")
    null_key = F.col(key).isNull() if key else F.lit(False)
    reason = F.when(bad_flag, "unknown_flag").when(null_key, "null_key").otherwise("repeated_row")
    n = F.when(bad_flag | null_key, F.col("copies")).otherwise(F.col("copies") - 1)
    out = ["schema_name", "file_name", "line_no", "op", "key_value", "reason"]
    rows = groups.select(
        "schema_name", "file_name", "line_no", "op", keyv.alias("key_value"), reason.alias("reason"), n.cast("long").alias("n")
    ).where(F.col("n") > 0)
    chunks = rows.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / F.lit(chunk)).cast("long"))).alias("part")
    )
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, F.xxhash64(*out, "part"))
    size = F.least(F.lit(chunk).cast("long"), F.col("n") - F.col("part") * F.lit(chunk))
    return spread.select(*out, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("copy")).drop("copy")


def clean_from_groups(groups: DataFrame, key: str | None) -> DataFrame:
    """The usable change set from ``copy_groups``: exact flags, non-NULL keys of keyed
    tables, one copy of each row."""
    rows = groups.where(is_valid_flag("op"))
    if key:
        rows = rows.where(F.col(key).isNotNull())
    return rows.drop("copies")


def quarantine_reasons(changes: DataFrame, key: str | None, columns: list[str], chunk: int = 100_000) -> DataFrame:
    """Quarantined change-row copies with their reason (see ``quarantine_from_groups``)."""
    return quarantine_from_groups(copy_groups(changes, columns), key, chunk)


def clean_changes(changes: DataFrame, key: str | None, columns: list[str]) -> DataFrame:
    """The usable change set: exact flags, non-NULL keys of keyed tables, one copy of each row."""
    return clean_from_groups(copy_groups(changes, columns), key)


def reordered_keys(changes: DataFrame, key: str, modified: str) -> DataFrame:
    """Keys whose last usable change in file order is not their newest by change time.

    Late change rows land in later files than newer changes, so replay in file order keeps
    an older image for these keys. A key is listed when some usable change has a strictly
    later change time than the key's last change in file order. Both rows come from one
    grouped aggregation (two struct maxima), combined on the map side.
    """
    rows = valid_rows(changes).where(F.col(key).isNotNull())
    g = rows.groupBy("schema_name", key).agg(
        F.max(F.struct("file_name", "line_no", "op", F.col(modified).alias("m"))).alias("by_file"),
        F.max(F.struct(F.col(modified).alias("m"), "file_name", "line_no", "op")).alias("by_time"),
    )
    return g.where(F.col("by_time.m") > F.col("by_file.m")).select(
        "schema_name",
        key,
        F.col("by_file.file_name").alias("file_last_file"),
        F.col("by_file.line_no").alias("file_last_line"),
        F.col("by_file.op").alias("file_last_op"),
        F.col("by_file.m").alias("file_last_modified"),
        F.col("by_time.file_name").alias("time_last_file"),
        F.col("by_time.line_no").alias("time_last_line"),
        F.col("by_time.op").alias("time_last_op"),
        F.col("by_time.m").alias("time_last_modified"),
    )
