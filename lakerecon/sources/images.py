"""Typed images of replicated tables.

A replica store is a folder of Parquet tables. Two small tables describe the work:
``site_schemas`` (one row per database schema) and ``table_catalog`` (one row per replicated
table, with its key column and the names of the tables that hold its source rows, full-load
rows and change rows). Every data table carries ``schema_name`` first, so one table holds all
schemas of a replicated table; full-load rows add ``file_name`` and ``line_no``, change rows
add ``file_name``, ``line_no`` and the flag ``op``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tells rows whose key has a fractional part; only images with scaled keys have it.
BROKEN_KEY = "_broken_key"

# Columns a full-load or change image adds to the source columns.
LAKE_COLUMNS = ("schema_name", "file_name", "line_no", "op")

WHOLE_NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)


def whole_keys(df: DataFrame | None, key: str) -> DataFrame | None:
    """The frame with a key of scaled decimals as whole numbers; other keys stay as they are.

    Databases give ids such scales where the column has no stated precision. Keys are never rounded: the column
    ``BROKEN_KEY`` tells rows whose key has a fractional part, and reading the key of such a row fails.
    """
    kind = None if df is None else df.schema[key].dataType
    if not isinstance(kind, T.DecimalType) or kind.scale == 0:
        return df
    broken = F.coalesce(F.col(key) % 1 != 0, F.lit(False))
    message = F.concat(F.lit(f"key column {key} holds the fractional value "), F.col(key).cast("string"))
    whole = F.when(broken, F.raise_error(message).cast("decimal(38,0)")).otherwise(F.col(key).cast("decimal(38,0)"))
    return df.withColumns({BROKEN_KEY: broken, key: whole})


def key_is_checkable(key_column: str | None, keyed: bool | None, table_name: str, excluded=()) -> bool:
    """Whether a table's key can be checked for distinct count and key sum.

    An explicit ``keyed`` wins. Otherwise the key name must contain '_ID' (case-sensitive,
    anywhere) and the table must not be excluded by name. A table without a key name is
    never keyed unless ``keyed`` says so.
    """
    if keyed is not None:
        return bool(keyed)
    if key_column is None:
        return False
    return "_ID" in key_column and table_name not in set(excluded)


@dataclass
class TableImage:
    """Source, full-load and change rows of one replicated table, for all schemas.

    ``key`` is the data column matching the catalog's key name (case-insensitive); it is
    None for unkeyed tables. ``error`` explains why the table cannot be checked.
    """

    table_name: str
    key_column: str | None
    keyed: bool
    source: DataFrame | None
    snapshot: DataFrame | None
    changes: DataFrame | None
    key: str | None = None
    columns: list[str] = field(default_factory=list)
    error: str | None = None
    # Source metrics computed where the source lives (schema_name, source_rows,
    # source_distinct, source_key_sum); when set they replace reading source rows.
    source_metrics: DataFrame | None = None

    @property
    def has_source(self) -> bool:
        return self.source is not None or self.source_metrics is not None


class ReplicaStore:
    """Access to a folder of table images: ``{root}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, root: str, excluded: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.excluded = tuple(excluded)
        self._catalog_rows = None
        self._tables: dict[str, DataFrame] = {}
        self._images: dict[str, TableImage] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table image, resolved once per store (listing and footers are read once)."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]

    def schemas(self) -> DataFrame:
        return self.table("site_schemas")

    def catalog(self) -> DataFrame:
        return self.table("table_catalog")

    def catalog_rows(self) -> list:
        """The catalog on the driver, in table order; it drives planning, one branch per table."""
        if self._catalog_rows is None:
            self._catalog_rows = self.catalog().collect()
        return self._catalog_rows

    def catalog_entry(self, table_name: str):
        for r in self.catalog_rows():
            if r["table_name"] == table_name:
                return r
        return None

    def image(self, table_name: str) -> TableImage:
        """Resolve one catalog table to its typed images; problems become ``error``."""
        if table_name not in self._images:
            self._images[table_name] = self._resolve(table_name)
        return self._images[table_name]

    def _resolve(self, table_name: str) -> TableImage:
        r = self.catalog_entry(table_name)
        if r is None:
            return TableImage(table_name, None, False, None, None, None, error="table not in catalog")
        keyed = key_is_checkable(r["key_column"], r["keyed"], table_name, self.excluded)
        img = TableImage(table_name, r["key_column"], keyed, None, None, None)
        try:
            if r["source_data"] is not None:
                img.source = self.table(r["source_data"])
            img.snapshot, img.changes = self.lake_rows(r, img.source)
        except Exception as e:  # a missing or unreadable table fails only this table
            img.error = f"cannot read table images: {type(e).__name__}: {str(e).splitlines()[0]}"
            return img
        typed = img.source if img.source is not None else (img.snapshot if img.snapshot is not None else img.changes)
        if typed is None:
            img.error = "no source data"
            return img
        img.columns = [c for c in typed.columns if c not in LAKE_COLUMNS]
        if img.snapshot is None:
            img.snapshot = empty_image(self.spark, typed, ["schema_name", *img.columns, "file_name", "line_no"])
        if img.changes is None:
            img.changes = empty_image(
                self.spark, typed, ["schema_name", "file_name", "line_no", "op", *img.columns]
            )
        if img.source is None:
            img.error = "no source data"
        if keyed:
            img.key = resolve_column(typed.columns, r["key_column"])
            if img.key is None:
                img.error = f"key column {r['key_column']} not found"
            elif not isinstance(typed.schema[img.key].dataType, WHOLE_NUMBER_TYPES):
                img.error = f"key column {img.key} is not a whole-number type"
            else:
                img.source, img.snapshot, img.changes = (whole_keys(df, img.key) for df in (img.source, img.snapshot, img.changes))
        return img

    def lake_rows(self, entry, source: DataFrame | None) -> tuple[DataFrame | None, DataFrame | None]:
        """Full-load and change rows of a catalog entry, None where it names no table for them."""
        snapshot, changes = (None if entry[c] is None else self.table(entry[c]) for c in ("snapshot_data", "change_data"))
        return snapshot, changes

    def images(self, with_data: bool = True) -> list[TableImage]:
        """Images of every catalog table; with ``with_data`` only those that resolved cleanly."""
        out = [self.image(r["table_name"]) for r in self.catalog_rows()]
        if with_data:
            out = [i for i in out if i.error is None or i.error == "no source data"]
            out = [i for i in out if i.source is not None or i.snapshot is not None]
        return out

    def images_with(self, part: str) -> list[TableImage]:
        """Images of catalog tables whose ``part`` ('source', 'snapshot', 'changes') holds data."""
        col = {"source": "source_data", "snapshot": "snapshot_data", "changes": "change_data"}[part]
        return [self.image(r["table_name"]) for r in self.catalog_rows() if r[col] is not None]


def with_source_metrics(img: TableImage, metrics: DataFrame) -> TableImage:
    """The image with source metrics computed elsewhere (for example pushed into the source
    database); its source rows are then never read."""
    from dataclasses import replace

    error = None if img.error == "no source data" else img.error
    return replace(img, source=None, source_metrics=metrics, error=error)


def resolve_column(columns: list[str], name: str | None) -> str | None:
    """The column whose name equals ``name`` ignoring case."""
    if name is None:
        return None
    low = name.lower()
    for c in columns:
        if c.lower() == low:
            return c
    return None


def empty_image(spark: SparkSession, typed: DataFrame, columns: list[str]) -> DataFrame:
    """An empty frame with the given columns, typed like ``typed`` (missing lake columns added)."""
    extra = {
        "schema_name": T.StringType(),
        "file_name": T.StringType(),
        "line_no": T.LongType(),
        "op": T.StringType(),
    }
    fields = []
    for c in columns:
        if c in typed.columns:
            fields.append(T.StructField(c, typed.schema[c].dataType, True))
        else:
            fields.append(T.StructField(c, extra[c], True))
    return spark.createDataFrame([], T.StructType(fields))
