"""A replica store over raw lake files instead of Parquet images of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakerecon.sources.images import ReplicaStore
from lakerecon.sources.lake_csv import read_change_rows, read_snapshot, source_struct


class LakeFileStore(ReplicaStore):
    """Full loads and change files are read from ``{lake}/{schema}/{TABLE}/``, typed by position.

    ``root`` holds the schema list and the catalog, and source rows where the catalog names them.
    ``column_types``, a function of the table name, gives the source columns of tables whose rows
    stay in the database (see ``sources.database.jdbc_schema``); pass ``source_metrics`` to
    ``run_reconcile`` for those. A table without known columns has no source data. With
    ``multi_line`` off, large files are split between tasks, but no value may hold a line break.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lake: str,
        column_types: Callable[[str], T.StructType | None] | None = None,
        excluded: tuple[str, ...] = (),
        multi_line: bool = True,
    ):
        super().__init__(spark, root, excluded)
        self.lake = lake.rstrip("/")
        self.column_types = column_types
        self.multi_line = multi_line

    def lake_rows(self, entry, source: DataFrame | None) -> tuple[DataFrame | None, DataFrame | None]:
        name = entry["table_name"]
        if source is not None:
            struct = source_struct(source)
        else:
            struct = self.column_types(name) if self.column_types else None
        if struct is None:
            return None, None
        return (
            read_snapshot(self.spark, self.lake, name, struct, multi_line=self.multi_line),
            read_change_rows(self.spark, self.lake, name, struct, multi_line=self.multi_line),
        )
