"""Which tables can be key-checked, and the list of (schema, table) pairs to reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.sources.images import key_is_checkable


def classify_keys(catalog: DataFrame, excluded: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per catalog table: keyed = explicit ``keyed`` if set, else key name contains '_ID'
    (case-sensitive) and the table is not excluded; a NULL key name is unkeyed."""
    by_name = F.col("key_column").contains("_ID")
    if excluded:
        by_name = by_name & ~F.col("table_name").isin(list(excluded))
    keyed = F.coalesce(F.col("keyed"), by_name, F.lit(False))
    return catalog.select("table_name", "key_column", keyed.alias("keyed"))


def catalog_entries(catalog_rows, excluded=()) -> list[dict]:
    """Catalog rows as plain dicts with the resolved ``keyed`` flag (driver-side planning)."""
    out = []
    for r in catalog_rows:
        out.append(
            {
                "table_name": r["table_name"],
                "key_column": r["key_column"],
                "keyed": key_is_checkable(r["key_column"], r["keyed"], r["table_name"], excluded),
                "has_source": r["source_data"] is not None,
            }
        )
    return out


def expand_pairs(schemas: DataFrame, entries: list[dict]) -> DataFrame:
    """Every schema row x every entry, as one projection of the schema list.

    The entries are a bounded driver-side list (the catalog), attached to each schema row
    as a literal array and exploded, so the work list needs no join.
    """
    if not entries:
        return schemas.select("schema_name").where(F.lit(False)).select(
            "schema_name",
            F.lit(None).cast("string").alias("table_name"),
            F.lit(None).cast("string").alias("key_column"),
            F.lit(None).cast("boolean").alias("keyed"),
            F.lit(None).cast("boolean").alias("has_source"),
        )
    arr = F.array(
        *[
            F.struct(
                F.lit(e["table_name"]).cast("string").alias("table_name"),
                F.lit(e["key_column"]).cast("string").alias("key_column"),
                F.lit(e["keyed"]).cast("boolean").alias("keyed"),
                F.lit(e["has_source"]).cast("boolean").alias("has_source"),
            )
            for e in entries
        ]
    )
    return schemas.select("schema_name", F.inline(arr))


def build_work_list(schemas: DataFrame, catalog_rows, excluded=()) -> DataFrame:
    """One row per schema x catalog table: schema_name, table_name, key_column, keyed, has_source."""
    return expand_pairs(schemas.select("schema_name"), catalog_entries(catalog_rows, excluded))


def parse_name_list(text: str | list[str] | tuple[str, ...]) -> list[str]:
    """'A,B, A' -> ['A', 'B']: names split on commas, trimmed, each kept once in first order."""
    items = text.split(",") if isinstance(text, str) else list(text)
    seen: dict[str, None] = {}
    for x in items:
        x = x.strip()
        if x:
            seen.setdefault(x, None)
    return list(seen)
