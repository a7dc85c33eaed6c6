"""Cleansing applied to a source table before any row rule.

In row mode a table is cleansed in four projections, all in one `select`:
heavy columns are dropped, date and time values become fixed-format text,
binary values are emptied (their presence recorded first), and control
characters are deleted from every string.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.text import col, scrub

# Keywords that mark a column as heavy (large text, XML, attachments) when the
# upper-cased column name contains one of them.  Such columns are left out of
# row profiling.
HEAVY_KEYWORDS = ("DESCRIPCION", "COMENTARIO", "OBSERVACION", "XML", "DATA", "IMG", "FILE")

REASON_COLUMN = "REJECTION_REASON"
PRESENT_PREFIX = "__present__"


@dataclass(frozen=True)
class CleanseOptions:
    heavy_keywords: tuple[str, ...] = HEAVY_KEYWORDS
    drop_heavy: bool = True
    dates_as_text: bool = True
    mask_binary: bool = True
    scrub_text: bool = True


def is_heavy(name: str, keywords=HEAVY_KEYWORDS) -> bool:
    up = name.upper()
    return any(k in up for k in keywords)


def heavy_columns(columns, keywords=HEAVY_KEYWORDS) -> list[str]:
    return [c for c in columns if is_heavy(c, keywords)]


def drop_heavy_columns(df: DataFrame, keywords=HEAVY_KEYWORDS) -> DataFrame:
    """Drop heavy columns; a table left with no column is an error."""
    keep = [c for c in df.columns if not is_heavy(c, keywords)]
    if not keep:
        raise ValueError("every column is heavy; nothing is left to profile")
    return df.select(*[col(c) for c in keep])


def datetime_text(spark: SparkSession, c: Column, dt: T.DataType) -> Column:
    """Date or timestamp as 'yyyy-MM-dd HH:mm:ss' of its UTC wall clock;
    fractions of a second are dropped, not rounded.

    Wall-clock timestamps and dates are cast to text directly, which involves
    no time zone; instants are first moved to their UTC wall clock."""
    if isinstance(dt, T.DateType):
        return F.concat(c.cast("string"), F.lit(" 00:00:00"))
    if isinstance(dt, T.TimestampType):
        # Local time repeats an hour each autumn; time since the epoch doesn't.
        c = F.lit("1970-01-01").cast("timestamp_ntz") + F.lit(timedelta(microseconds=1)) * F.unix_micros(c)
    return F.substring_index(c.cast("string"), ".", 1)


def normalize_types(df: DataFrame) -> DataFrame:
    """Turn date and timestamp columns into fixed-format text."""
    spark = df.sparkSession
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out.append(datetime_text(spark, col(f.name), f.dataType).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def mask_binary(df: DataFrame, keep_presence: bool = True) -> DataFrame:
    """Empty every binary column in place.  With `keep_presence`, a boolean
    `<name>_PRESENT` column records which values were present, so null counts
    and dead-column status judge the original values."""
    out, flags = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BinaryType):
            out.append(F.lit(None).cast("binary").alias(f.name))
            flags.append(col(f.name).isNotNull().alias(f"{f.name}_PRESENT"))
        else:
            out.append(col(f.name))
    return df.select(*out, *(flags if keep_presence else []))


def scrub_control_chars(df: DataFrame) -> DataFrame:
    """Delete control and replacement characters from every string column."""
    return df.select(
        *[
            scrub(col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else col(f.name)
            for f in df.schema.fields
        ]
    )


def cleanse(df: DataFrame, options: CleanseOptions = CleanseOptions()) -> DataFrame:
    """All cleansing steps in one projection.

    The result holds the kept columns in table order, then one hidden boolean
    `__present__<name>` per masked binary column (taken before masking).
    A source column named REJECTION_REASON or like a helper column is rejected
    rather than overwritten.
    """
    if REASON_COLUMN in df.columns:
        raise ValueError(f"source column {REASON_COLUMN} clashes with the reason column")
    taken = [c for c in df.columns if HELPER.fullmatch(c)]
    if taken:
        raise ValueError(f"source columns {taken} clash with helper columns")
    spark = df.sparkSession
    fields = [
        f for f in df.schema.fields
        if not (options.drop_heavy and is_heavy(f.name, options.heavy_keywords))
    ]
    if not fields:
        raise ValueError("every column is heavy; nothing is left to profile")
    out, flags = [], []
    for f in fields:
        c, dt = col(f.name), f.dataType
        if options.dates_as_text and isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = datetime_text(spark, c, dt)
        elif options.mask_binary and isinstance(dt, T.BinaryType):
            flags.append(c.isNotNull().alias(PRESENT_PREFIX + f.name))
            c = F.lit(None).cast("binary")
        elif options.scrub_text and isinstance(dt, T.StringType):
            c = scrub(c)
        out.append(c.alias(f.name))
    return df.select(*out, *flags)


# Helper columns of the row rules; a source column can't have these names.
HELPER = re.compile(PRESENT_PREFIX + r".*|__key_rows|__key\d+|__k\d+|__row_id|__local_reason")


def visible_columns(df: DataFrame) -> list[str]:
    """Columns of a cleansed frame without hidden helper columns (presence
    flags, key counts)."""
    return [c for c in df.columns if not HELPER.fullmatch(c)]


def drop_hidden(df: DataFrame) -> DataFrame:
    return df.select(*[col(c) for c in visible_columns(df)])


def presence_flag(df: DataFrame, name: str) -> str | None:
    flag = PRESENT_PREFIX + name
    return flag if flag in df.columns else None


__all__ = [
    "HEAVY_KEYWORDS", "REASON_COLUMN", "CleanseOptions", "cleanse",
    "drop_heavy_columns", "normalize_types", "mask_binary", "scrub_control_chars",
    "heavy_columns", "is_heavy", "visible_columns", "drop_hidden", "presence_flag",
]
