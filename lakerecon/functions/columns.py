"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for keys, key sums and differences: whole numbers of up to 38 digits, so that
# sums of 64-bit keys never overflow and never lose precision.
DEC = "decimal(38,0)"

# The three change flags that count. The match is exact: case and padding matter.
VALID_FLAGS = ("I", "U", "D")

# Default grading bounds of the count checks: |diff| up to LOW_LIMIT is LOW, up to
# MEDIUM_LIMIT is MEDIUM, anything larger is HIGH.
LOW_LIMIT = 10
MEDIUM_LIMIT = 30


def zero_if_null(c: Column) -> Column:
    """An empty sum is 0, not NULL."""
    return F.coalesce(c, F.lit(0).cast(DEC))


def exact_number(c: Column) -> Column:
    """Cast a whole-number value to decimal(38,0) so that sums and differences are exact."""
    return c.cast(DEC)


def is_flag(op: Column | str, flag: str) -> Column:
    """True when the change flag equals `flag` exactly; NULL flags never match."""
    op = F.col(op) if isinstance(op, str) else op
    return F.coalesce(op == F.lit(flag), F.lit(False))


def is_valid_flag(op: Column | str = "op") -> Column:
    """True for rows flagged exactly I, U or D."""
    op = F.col(op) if isinstance(op, str) else op
    return F.coalesce(op.isin(*VALID_FLAGS), F.lit(False))


def count_severity(diff: Column, low: int = LOW_LIMIT, medium: int = MEDIUM_LIMIT) -> Column:
    """Grade a count difference: 0 OK, |diff| <= low LOW, <= medium MEDIUM, else HIGH."""
    a = F.abs(diff)
    return (
        F.when(diff.isNull(), F.lit(None).cast("string"))
        .when(diff == 0, "OK")
        .when(a <= low, "LOW")
        .when(a <= medium, "MEDIUM")
        .otherwise("HIGH")
    )


def sum_severity(
    diff: Column,
    count_sev: Column | None = None,
    distinct_sev: Column | None = None,
    graded: bool = False,
) -> Column:
    """Grade a key-sum difference.

    By default any non-zero difference is HIGH. With ``graded=True`` a non-zero difference
    takes the milder of the two count severities: LOW if either count check is LOW, else
    MEDIUM if either is MEDIUM, else HIGH.
    """
    base = F.when(diff.isNull(), F.lit(None).cast("string")).when(diff == 0, "OK")
    if not graded:
        return base.otherwise("HIGH")
    if count_sev is None or distinct_sev is None:
        raise ValueError("graded key-sum severity needs both count severities")
    return (
        base.when((count_sev == "LOW") | (distinct_sev == "LOW"), "LOW")
        .when((count_sev == "MEDIUM") | (distinct_sev == "MEDIUM"), "MEDIUM")
        .otherwise("HIGH")
    )


def change_file_timestamp(file_name: Column | str = "file_name") -> Column:
    """'20180101-060000000.csv' -> '20180101060000000': the name without extension or hyphen.

    The 17-digit string sorts in the same order as the change files must be applied.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.translate(F.substring_index(c, ".", 1), "-", "")


def change_file_time(file_name: Column | str = "file_name") -> Column:
    """The time encoded in a change-file name (yyyyMMdd-HHmmssSSS) as timestamp_ntz.

    The fields are assembled directly into a local timestamp, so no session time zone (and
    no daylight-saving gap) takes part. Names that do not follow the pattern, or encode no
    valid time, give NULL.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name

    def part(start, length):
        return F.substring(c, start, length).cast("int")

    # Fields sit at fixed positions of yyyyMMdd-HHmmssSSS[.ext].
    secs = F.concat(F.substring(c, 14, 2), F.lit("."), F.substring(c, 16, 3)).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), secs)
    return F.when(c.rlike("^[0-9]{8}-[0-9]{9}([.][^.]*)?$"), made)


def change_file_name_at(ts_literal: str) -> str:
    """Change-file name for a 'yyyy-MM-dd HH:mm:ss[.ffffff]' time, truncated to milliseconds.

    Change-file names have a fixed width, so `file_name <= change_file_name_at(t)` selects the
    files written at or before t and can be pushed into the Parquet scan.
    """
    from datetime import datetime

    t = datetime.fromisoformat(ts_literal)
    return t.strftime("%Y%m%d-%H%M%S") + f"{t.microsecond // 1000:03d}.csv"


def whole_quotient(value: Column, width: int) -> Column:
    """floor(value / width) for whole numbers of any size, without rounding through doubles."""
    v, w = value.cast("decimal(38,0)"), F.lit(str(width)).cast("decimal(38,0)")
    return ((v - F.pmod(v, w)) / w).cast("decimal(38,0)")
