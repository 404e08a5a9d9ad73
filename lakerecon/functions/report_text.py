"""Render report rows as comma-separated text report lines, one per check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed pieces of the text report: the separator before the verdict (a space, two tabs,
# ' >> ,') and the verdict labels.
ARROW = ", \t\t >> ,"
OK_LABEL = "- OK -"
EXCEPTION_PREFIX = "- !! EXCEPTION !! - "
EXCEPTION_SUFFIX = " ****EXCEPTION****"
NO_KEY_WARNING = "Warning: No PK detected"


def _num(c: str) -> Column:
    return F.col(c).cast("decimal(38,0)").cast("string")


def verdict_label(severity: Column, check_name: Column) -> Column:
    """'- OK -', or the exception label; only the row-count LOW label ends with a space."""
    trailing = F.when((check_name == "row_count") & (severity == "LOW"), F.lit(" ")).otherwise(F.lit(""))
    return F.when(severity == "OK", F.lit(OK_LABEL)).otherwise(
        F.concat(F.lit(EXCEPTION_PREFIX), severity, F.lit(EXCEPTION_SUFFIX), trailing)
    )


def report_lines(report: DataFrame) -> DataFrame:
    """One text line per report row except ERROR rows: schema_name, table_name, check_name, line."""
    s = F.coalesce(F.col("schema_name"), F.lit(""))
    t = F.coalesce(F.col("table_name"), F.lit(""))
    k = F.coalesce(F.col("key_column"), F.lit(""))
    label = verdict_label(F.col("severity"), F.col("check_name"))
    row_line = F.concat(
        F.lit("**RowCount**,"), s, F.lit(","), t, F.lit(",,base+I-D=DL||DB,"),
        _num("snapshot_rows"), F.lit(",+"), _num("inserts"), F.lit(",-"), _num("deletes"),
        F.lit(",="), _num("lake_value"), F.lit(",||,"), _num("source_value"),
        F.lit(ARROW), F.lit(",cnt_diff = "), _num("diff"), label,
    )

    def keyed_line(title, diff_name):
        return F.concat(
            F.lit(title), s, F.lit(","), t, F.lit(","), k, F.lit(",DL||DB,,,,"),
            _num("lake_value"), F.lit(",||,"), _num("source_value"),
            F.lit(ARROW), F.lit(f",{diff_name} = "), _num("diff"), label,
        )

    def unkeyed_line(title):
        return F.concat(
            F.lit(title), s, F.lit(","), t, F.lit(","), k, F.lit(",DL||DB,,,,0,||,"),
            F.lit(ARROW), F.lit(NO_KEY_WARNING + "0"),
        )

    no_key = F.col("severity") == "NO_KEY"
    check = F.col("check_name")
    line = (
        F.when(check == "row_count", row_line)
        .when((check == "distinct_keys") & no_key, unkeyed_line("**DistinctKeyCount**,"))
        .when(check == "distinct_keys", keyed_line("**DistinctKeyCount**,", "dist_diff"))
        .when((check == "key_sum") & no_key, unkeyed_line("**sumKey**,"))
        .when(check == "key_sum", keyed_line("**sumKey**,", "sum_diff"))
    )
    return report.where(F.col("severity") != "ERROR").select("schema_name", "table_name", "check_name", line.alias("line"))
