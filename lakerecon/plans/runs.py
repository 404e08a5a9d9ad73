"""Report runs: reconcile in bounded batches of tables and append each batch to the store.

A run is identified by its run id. Tables and schemas are planned a batch at a time, so that
neither a catalog of hundreds of tables nor a long schema list becomes one huge plan; a batch
that fails is retried table by table and a table that still fails is reported as ERROR rows, so
the other tables finish. Restarting a run with the same id skips pairs the store already holds
complete and only reads the schemas still missing (the schema filter reaches the Parquet scans).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce
from itertools import batched

from pyspark.sql import functions as F

from lakerecon.plans.reconcile import reconcile_pairs, restrict_schemas, schema_list
from lakerecon.plans.work_list import parse_name_list
from lakerecon.session import path_exists
from lakerecon.sources.images import ReplicaStore, TableImage, with_source_metrics
from lakerecon.sources.report_store import new_run_id, reported_pairs, run_started_at, write_report, write_text_report

# Schemas in one plan; their names become a filter on the scans.
SCHEMAS_AT_ONCE = 1000


def _failed(img: TableImage, err: Exception) -> TableImage:
    return replace(img, error=f"failed: {type(err).__name__}: {err}")


def run_reconcile(
    store: ReplicaStore,
    report_store: str,
    run_id: str | None = None,
    schemas=None,
    tables=None,
    graded: bool = False,
    batch_size: int = 16,
    source_metrics=None,
    text_reports: str | None = None,
) -> str:
    """Reconcile schemas x tables into ``report_store`` under ``run_id``; returns the run id.

    ``schemas`` and ``tables`` default to the site schema list and the whole catalog; they
    may be lists or comma-separated text. ``source_metrics``, a function of (table image,
    schema names) returning per-schema source metrics (see
    ``sources.database.jdbc_source_metrics``), replaces reading source rows. ``text_reports`` names a
    folder that gets the finished run's report as text lines, too.
    """
    spark = store.spark
    run_id = run_id or new_run_id()
    exists = path_exists(spark, report_store)
    started = (run_started_at(spark, report_store, run_id) if exists else None) or datetime.now(timezone.utc).replace(tzinfo=None)
    table_names = [r["table_name"] for r in store.catalog_rows()] if tables is None else parse_name_list(tables)
    for some_tables in batched(table_names, batch_size):
        if schemas is None and not exists and source_metrics is None:
            # A fresh run over the site schema list: every pair is to do, no list is needed.
            _run_batch(store, report_store, run_id, started, [(store.image(t), None) for t in some_tables], graded)
            continue
        names = _site_schemas(store) if schemas is None else parse_name_list(schemas)
        for some_schemas in batched(names, SCHEMAS_AT_ONCE):
            done = _done_pairs(spark, report_store, run_id, some_tables, some_schemas) if exists else set()
            work = []
            for t in some_tables:
                todo = [s for s in some_schemas if (t, s) not in done]
                if todo:
                    work.append((_with_metrics(store.image(t), todo, source_metrics), todo))
            if work:
                _run_batch(store, report_store, run_id, started, work, graded)
    if text_reports:
        write_text_report(spark, report_store, run_id, text_reports)
    return run_id


def _site_schemas(store: ReplicaStore) -> Iterator[str]:
    rows = store.schemas().select("schema_name").distinct().orderBy("schema_name")
    return (r.schema_name for r in rows.toLocalIterator())


def _done_pairs(spark, report_store, run_id, tables, schemas) -> set[tuple[str, str]]:
    """Pairs of the given tables and schemas that the store holds complete."""
    wanted = F.col("table_name").isin(*tables) & F.col("schema_name").isin(*schemas)
    return {(r.table_name, r.schema_name) for r in reported_pairs(spark, report_store, run_id).where(wanted).collect()}


def _with_metrics(img: TableImage, todo, source_metrics) -> TableImage:
    if source_metrics is not None and img.error in (None, "no source data") and img.snapshot is not None:
        try:
            return with_source_metrics(img, source_metrics(img, todo))
        except Exception as e:
            return _failed(img, e)
    return img


def _run_batch(store, report_store, run_id, started, batch, graded) -> None:
    """Write a batch of work; if it fails it is retried table by table, and a table that still
    fails becomes ERROR rows."""
    try:
        _write(store, report_store, run_id, started, batch, graded)
    except Exception:
        for img, todo in batch:
            try:
                _write(store, report_store, run_id, started, [(img, todo)], graded)
            except Exception as e:
                _write(store, report_store, run_id, started, [(_failed(img, e), todo)], graded)


def _write(store, report_store, run_id, started, batch, graded):
    """One write for a batch; tables that need the same schemas share one plan."""
    spark = store.spark
    groups: dict[tuple[str, ...] | None, list[TableImage]] = {}
    for img, todo in batch:
        groups.setdefault(None if todo is None else tuple(todo), []).append(img)
    parts = []
    for todo, imgs in groups.items():
        if todo is None:
            parts.append(reconcile_pairs(spark, store.schemas().select("schema_name"), imgs, graded=graded))
            continue
        names = list(todo)
        parts.append(reconcile_pairs(spark, schema_list(spark, names), [restrict_schemas(i, names) for i in imgs], graded=graded))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    write_report(report, report_store, run_id, started)
