"""Check raw lake files record by record, before their values are typed.

A typed read turns a damaged value into a NULL that nothing tells from a real one. Here every field is
read as text first. Records without a fault go on with typed values; the others are set aside as
they were written, with all their faults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.sources.lake_csv import SNAPSHOT_GLOB, read_lake_files

RECORD = "_record"
FAULT = "array<struct<fault:string,column_name:string,raw_value:string>>"
TIMESTAMP = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"


def typed_value(text: Column, kind: T.DataType) -> Column:
    """A raw field as a value of its column's type; NULL if it is none, also where a cast would round or trim it."""
    value = text.try_cast(kind)
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(r"^[+-]?\d+$"), value)
    if isinstance(kind, T.DecimalType):
        exact = text.try_cast(T.DecimalType(38, min(38 - kind.precision + kind.scale, kind.scale + 10)))
        return F.when(text.rlike(r"^[+-]?[\d.]+([eE][+-]?\d+)?$") & (value == exact), value)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.when(text.rlike(TIMESTAMP), value)
    return value


def _fields(record: Column) -> Column:
    """Number of fields of a record as written; separators inside quotes don't count."""
    return F.size(F.split(F.regexp_replace(record, '"[^"]*"', ""), ","))


def check_records(spark: SparkSession, root: str, table: str, struct: T.StructType, glob: str = SNAPSHOT_GLOB) -> DataFrame:
    """Every record of a table's files: ``schema_name``, ``file_name``, its fields as text and ``faults``.

    ``struct`` gives the source columns in order. A non-empty field that is no value of its column's type is an
    ``unreadable_value``; fewer fields than columns are a ``missing_field``, more an ``extra_field``. A record
    can have several faults and span several lines. Empty fields are NULL and no fault.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in struct])
    rows = read_lake_files(spark, root, table, text, glob, with_flag=False, record=RECORD)
    fault = lambda kind, name=None, raw=None: F.struct(
        F.lit(kind).alias("fault"), F.lit(name).cast("string").alias("column_name"), F.lit(raw).cast("string").alias("raw_value")
    )
    unreadable = [
        F.when(F.col(f.name).isNotNull() & typed_value(F.col(f.name), f.dataType).isNull(), fault("unreadable_value", f.name, F.col(f.name)))
        for f in struct
    ]
    count = F.when(F.col(RECORD).isNotNull(), _fields(F.col(RECORD)))
    length = F.when(count < len(struct), fault("missing_field")).when(count > len(struct), fault("extra_field"))
    return rows.withColumn("faults", F.array_compact(F.array(*unreadable, length)).cast(FAULT))


def split_records(checked: DataFrame, struct: T.StructType, path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked records once, sound and damaged ones apart, and return both as read back.

    Sound records have typed columns; damaged ones keep their fields as text, their faults and, if their number of
    fields is wrong, the record as written.
    """
    spark, names = checked.sparkSession, ["schema_name", "file_name"]
    sound = F.size("faults") == 0
    typed = F.struct(*[typed_value(F.col(f.name), f.dataType).alias(f.name) for f in struct])
    raw = F.struct(*struct.names, F.col(RECORD).alias("record"), "faults")
    rows = checked.select(*names, F.when(sound, typed).alias("typed"), F.when(~sound, raw).alias("raw"), sound.alias("sound"))
    rows.write.partitionBy("sound").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.where("sound").select(*names, "typed.*"), stored.where("not sound").select(*names, "raw.*")
