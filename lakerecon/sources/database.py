"""The source side: column schemas and aggregates, read from a DataFrame or pushed into a
database over JDBC so that only one row per table crosses the wire."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakerecon.sources.images import LAKE_COLUMNS

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_$#]*$")


def check_identifier(name: str) -> str:
    """Names are spliced into SQL text, so only plain identifiers are accepted."""
    if not _IDENT.match(name or ""):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def schema_rows(table_name: str, struct: T.StructType) -> list[tuple]:
    """(table_name, position, column_name, data_type) for each source column, in order."""
    cols = [f for f in struct.fields if f.name not in LAKE_COLUMNS]
    return [(table_name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(cols)]


SCHEMA_LISTING = "table_name string, position int, column_name string, data_type string"


def source_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns and Spark types of each source table, from metadata only (no rows read)."""
    rows = [r for name, df in tables.items() for r in schema_rows(name, df.schema)]
    return spark.createDataFrame(rows, SCHEMA_LISTING)


def jdbc_schema(spark: SparkSession, url: str, schema: str, table: str, properties: dict) -> T.StructType:
    """Column names and types of a database table without fetching rows."""
    name = f"{check_identifier(schema)}.{check_identifier(table)}"
    return spark.read.jdbc(url, f"(SELECT * FROM {name} WHERE 1 = 0) t", properties=properties).schema


def jdbc_key_metrics(
    spark: SparkSession, url: str, schema: str, table: str, key: str | None, properties: dict, sum_type: str = "DECIMAL(31,0)"
) -> DataFrame:
    """Row count, distinct keys and key sum computed inside the database: one row back.

    Without a key only the row count is asked for. Values are read by position and cast,
    since result names and types differ between databases.
    """
    name = f"{check_identifier(schema)}.{check_identifier(table)}"
    if key:
        k = check_identifier(key)
        sql = f"SELECT COUNT(*) AS N_ROWS, COUNT(DISTINCT {k}) AS N_KEYS, SUM(CAST({k} AS {sum_type})) AS KEY_SUM FROM {name}"
    else:
        sql = f"SELECT COUNT(*) AS N_ROWS FROM {name}"
    df = spark.read.format("jdbc").options(url=url, query=sql, **properties).load()
    cols = df.columns
    out = [df[cols[0]].cast("long").alias("row_count")]
    if key:
        out += [df[cols[1]].cast("long").alias("distinct_keys"), df[cols[2]].cast("decimal(38,0)").alias("key_sum")]
    return df.select(*out)


def jdbc_source_metrics(
    spark: SparkSession, url: str, schemas: list[str], table: str, key: str | None, properties: dict, sum_type: str = "DECIMAL(31,0)"
) -> DataFrame:
    """Per-schema source metrics of one table, each computed inside the database.

    One aggregate query per schema returns one row; the result has the columns the report
    expects (schema_name, source_rows, source_distinct, source_key_sum) and can be set as
    ``TableImage.source_metrics`` so that no source rows leave the database.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    parts = []
    for s in schemas:
        m = jdbc_key_metrics(spark, url, s, table, key, properties, sum_type)
        parts.append(
            m.select(
                F.lit(s).alias("schema_name"),
                F.col("row_count").alias("source_rows"),
                (F.col("distinct_keys") if key else F.lit(None).cast("long")).alias("source_distinct"),
                (F.col("key_sum") if key else F.lit(None).cast("decimal(38,0)")).alias("source_key_sum"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
