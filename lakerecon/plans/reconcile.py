"""The reconciliation report: lake against source for every (schema, table) pair.

Per table, one plan computes source and lake metrics for all schemas at once (see
``operators.ledger.table_metrics``); the pairs come from the work list, so a schema without
rows still reports zeros. Each pair becomes three graded rows: row_count, distinct_keys and
key_sum. Tables that cannot be checked (no source data, unreadable images, unknown key
column) give ERROR rows without stopping the other tables.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.functions.columns import DEC, count_severity, sum_severity
from lakerecon.operators.ledger import table_metrics
from lakerecon.plans.work_list import parse_name_list
from lakerecon.sources.images import ReplicaStore, TableImage

REPORT_COLUMNS = [
    "schema_name",
    "table_name",
    "key_column",
    "check_name",
    "snapshot_rows",
    "inserts",
    "deletes",
    "lake_value",
    "source_value",
    "diff",
    "severity",
    "detail",
]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("key_column", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("snapshot_rows", T.LongType()),
        T.StructField("inserts", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField("lake_value", T.DecimalType(38, 0)),
        T.StructField("source_value", T.DecimalType(38, 0)),
        T.StructField("diff", T.DecimalType(38, 0)),
        T.StructField("severity", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

CHECKS = ("row_count", "distinct_keys", "key_sum")

# Rank of each severity from best to worst, for dashboards and sorting.
SEVERITY_RANK = {"OK": 0, "NO_KEY": 1, "LOW": 2, "MEDIUM": 3, "HIGH": 4, "ERROR": 5}

PAIR_METRIC_COLUMNS = [
    "schema_name",
    "table_name",
    "key_column",
    "keyed",
    "source_missing",
    "error",
    "snapshot_rows",
    "inserts",
    "deletes",
    "lake_rows",
    "lake_distinct",
    "lake_key_sum",
    "source_rows",
    "source_distinct",
    "source_key_sum",
]


def _pairs_for(schemas: DataFrame, img: TableImage) -> DataFrame:
    return schemas.select(
        "schema_name",
        F.lit(img.table_name).cast("string").alias("table_name"),
        F.lit(img.key_column).cast("string").alias("key_column"),
        F.lit(bool(img.keyed)).alias("keyed"),
    )


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def image_pair_metrics(schemas: DataFrame, img: TableImage, metrics: DataFrame | None = None) -> DataFrame:
    """Metrics of one table for every schema of ``schemas`` (a one-column frame).

    ``metrics`` replaces reading the table, if they are known already (see ``operators.ledger.table_metrics``).
    """
    pairs = _pairs_for(schemas, img)
    lake_ok = img.error in (None, "no source data") and img.snapshot is not None
    if not lake_ok:
        # A table with no data at all has an empty lake side (zeros); an unreadable one has none.
        empty = img.error == "no source data" and img.source is None
        zl = F.lit(0).cast("long") if empty else _null("long")
        zk = zl if img.keyed else _null("long")
        zs = (F.lit(0).cast(DEC) if empty else _null(DEC)) if img.keyed else _null(DEC)
        return pairs.select(
            "*",
            F.lit(not img.has_source).alias("source_missing"),
            F.lit(img.error).cast("string").alias("error"),
            zl.alias("snapshot_rows"),
            zl.alias("inserts"),
            zl.alias("deletes"),
            zl.alias("lake_rows"),
            zk.alias("lake_distinct"),
            zs.alias("lake_key_sum"),
            _null("long").alias("source_rows"),
            _null("long").alias("source_distinct"),
            _null(DEC).alias("source_key_sum"),
        )
    if metrics is not None:
        m = metrics
    elif img.source_metrics is not None:
        lake = table_metrics(None, img.snapshot, img.changes, img.key, img.keyed)
        m = lake.join(img.source_metrics, "schema_name", "full")
    else:
        m = table_metrics(img.source, img.snapshot, img.changes, img.key, img.keyed)
    joined = pairs.join(m, "schema_name", "left")
    z = F.lit(0).cast("long")
    zd = F.lit(0).cast(DEC)
    keyed = img.keyed
    reason = F.concat(F.lit(f"key column {img.key} has a fractional part in "), F.col("broken_keys").cast("string"), F.lit(" rows"))
    broken = F.when(F.col("broken_keys") > 0, reason)

    def lake(c, zero):
        return F.coalesce(F.col(c), zero)

    def src(c, zero, kind):
        if not img.has_source:
            return _null(kind)
        return F.coalesce(F.col(c), zero)

    return joined.select(
        "schema_name",
        "table_name",
        "key_column",
        "keyed",
        F.lit(not img.has_source).alias("source_missing"),
        F.coalesce(F.lit(img.error).cast("string"), broken).alias("error"),
        lake("snapshot_rows", z).alias("snapshot_rows"),
        lake("inserts", z).alias("inserts"),
        lake("deletes", z).alias("deletes"),
        lake("row_count", z).alias("lake_rows"),
        (lake("distinct_keys", z) if keyed else _null("long")).alias("lake_distinct"),
        (lake("key_sum", zd) if keyed else _null(DEC)).alias("lake_key_sum"),
        src("source_rows", z, "long").alias("source_rows"),
        (src("source_distinct", z, "long") if keyed else _null("long")).alias("source_distinct"),
        (src("source_key_sum", zd, DEC) if keyed else _null(DEC)).alias("source_key_sum"),
    )


def pair_metrics(schemas: DataFrame, images: list[TableImage]) -> DataFrame:
    """Source and lake metrics of every schema x table; one union branch per table."""
    parts = [image_pair_metrics(schemas, img) for img in images]
    return reduce(lambda a, b: a.unionByName(b), parts)


def metric_diffs(pairs: DataFrame) -> DataFrame:
    """Pair lake and source metrics and subtract source from lake."""
    return pairs.select(
        "schema_name",
        "table_name",
        F.col("lake_rows"),
        F.col("source_rows"),
        (F.col("lake_rows") - F.col("source_rows")).alias("row_diff"),
        F.col("lake_distinct"),
        F.col("source_distinct"),
        (F.col("lake_distinct") - F.col("source_distinct")).alias("distinct_diff"),
        F.col("lake_key_sum"),
        F.col("source_key_sum"),
        (F.col("lake_key_sum") - F.col("source_key_sum")).cast(DEC).alias("key_sum_diff"),
        F.col("source_missing"),
    )


def _check(name, snap, ins, dele, lake, source, diff, severity, detail) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        snap.cast("long").alias("snapshot_rows"),
        ins.cast("long").alias("inserts"),
        dele.cast("long").alias("deletes"),
        lake.cast(DEC).alias("lake_value"),
        source.cast(DEC).alias("source_value"),
        diff.cast(DEC).alias("diff"),
        severity.cast("string").alias("severity"),
        detail.cast("string").alias("detail"),
    )


def report_from_metrics(pairs: DataFrame, graded: bool = False) -> DataFrame:
    """Three graded rows per pair: row_count, distinct_keys and key_sum.

    Unkeyed pairs give NO_KEY with NULL values on the two key rows; pairs that cannot be
    checked give three ERROR rows whose ``detail`` says why.
    """
    failed = F.col("error").isNotNull()
    lake_rows = F.col("lake_rows").cast(DEC)
    src_rows = F.col("source_rows").cast(DEC)
    row_diff = lake_rows - src_rows
    dist_diff = F.col("lake_distinct").cast(DEC) - F.col("source_distinct").cast(DEC)
    sum_diff = F.col("lake_key_sum") - F.col("source_key_sum")
    row_sev = count_severity(row_diff)
    dist_sev = count_severity(dist_diff)
    sum_sev = sum_severity(sum_diff, row_sev, dist_sev, graded=graded)
    n_long, n_dec, n_str = _null("long"), _null(DEC), _null("string")
    keyed = F.col("keyed")

    def guard(value, kind):
        return F.when(failed, _null(kind)).otherwise(value)

    def key_check(name, lake, src, diff, sev):
        return F.when(
            failed,
            _check(name, n_long, n_long, n_long, n_dec, n_dec, n_dec, F.lit("ERROR"), F.col("error")),
        ).otherwise(
            F.when(
                keyed,
                _check(name, n_long, n_long, n_long, lake, src, diff, sev, n_str),
            ).otherwise(
                _check(name, n_long, n_long, n_long, n_dec, n_dec, n_dec, F.lit("NO_KEY"), F.lit("no usable key"))
            )
        )

    row_check = _check(
        "row_count",
        guard(F.col("snapshot_rows"), "long"),
        guard(F.col("inserts"), "long"),
        guard(F.col("deletes"), "long"),
        guard(lake_rows, DEC),
        guard(src_rows, DEC),
        guard(row_diff, DEC),
        F.when(failed, F.lit("ERROR")).otherwise(row_sev),
        F.when(failed, F.col("error")).otherwise(n_str),
    )
    checks = F.array(
        row_check,
        key_check("distinct_keys", F.col("lake_distinct"), F.col("source_distinct"), dist_diff, dist_sev),
        key_check("key_sum", F.col("lake_key_sum"), F.col("source_key_sum"), sum_diff, sum_sev),
    )
    return pairs.select("schema_name", "table_name", "key_column", F.inline(checks)).select(*REPORT_COLUMNS)


def side_checks() -> Column:
    """The three graded checks of a row that holds ``lake_`` and ``source_`` rows, distinct and key_sum; NULL counts as 0."""

    def pair(name: str, column: str) -> Column:
        lake, source = (F.coalesce(F.col(f"{side}_{column}").cast(DEC), F.lit(0).cast(DEC)) for side in ("lake", "source"))
        diff = (lake - source).cast(DEC)
        severity = sum_severity(diff) if name == "key_sum" else count_severity(diff)
        return F.struct(
            F.lit(name).alias("check_name"),
            lake.alias("lake_value"),
            source.alias("source_value"),
            diff.alias("diff"),
            severity.alias("severity"),
        )

    return F.array(*[pair(name, column) for name, column in zip(CHECKS, ("rows", "distinct", "key_sum"))])


def reconcile_pairs(
    spark: SparkSession, schemas: DataFrame, images: list[TableImage], graded: bool = False
) -> DataFrame:
    """The report for every schema of ``schemas`` x every table image."""
    if not images:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report_from_metrics(pair_metrics(schemas.select("schema_name"), images), graded=graded)


def schema_list(spark: SparkSession, names: list[str]) -> DataFrame:
    """A one-column schema frame from names given as arguments."""
    return spark.createDataFrame([(n,) for n in names], "schema_name string")


def restrict_schemas(img: TableImage, names: list[str]) -> TableImage:
    """The image with only the rows of the named schemas; the filter reaches the scans."""

    def only(df):
        return None if df is None else df.where(F.col("schema_name").isin(names))

    return replace(img, source=only(img.source), snapshot=only(img.snapshot), changes=only(img.changes))


def reconcile_all(store: ReplicaStore, graded: bool = False) -> DataFrame:
    """Batch run: every site schema x every catalog table."""
    images = [store.image(r["table_name"]) for r in store.catalog_rows()]
    return reconcile_pairs(store.spark, store.schemas(), images, graded=graded)


def reconcile_selected(store: ReplicaStore, schemas, tables, graded: bool = False) -> DataFrame:
    """Only the named schemas x the named tables; lists may be comma-separated text.

    A table missing from the catalog gives ERROR rows; a schema missing from the schema
    list still forms pairs, whose rows are simply empty.
    """
    s = parse_name_list(schemas)
    t = parse_name_list(tables)
    images = [restrict_schemas(store.image(name), s) for name in t]
    return reconcile_pairs(store.spark, schema_list(store.spark, s), images, graded=graded)


def reconcile_table(store: ReplicaStore, schema_name: str, table_name: str, graded: bool = False) -> DataFrame:
    """The three report rows of one schema and table."""
    img = restrict_schemas(store.image(table_name), [schema_name])
    return reconcile_pairs(store.spark, schema_list(store.spark, [schema_name]), [img], graded=graded)


def severity_summary(report: DataFrame) -> DataFrame:
    """Per schema, check and severity: how many report rows, with the severity's rank."""
    rank = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return (
        report.groupBy("schema_name", "check_name", "severity")
        .agg(F.count(F.lit(1)).alias("checks"))
        .withColumn("severity_rank", rank[F.col("severity")].cast("int"))
    )
