"""Target-type suggestions for PostgreSQL and MongoDB.

Two mappings exist: one from the type inferred from the data (row mode) and one
from the type declared in the database dictionary (metadata mode).  Both are
small fixed tables, applied as literal map expressions so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared base type -> (PostgreSQL, MongoDB).  Any other base type, such as
# LONG RAW, XMLTYPE or INTERVAL DAY, gets the default pair below.
DECLARED_TYPE_TARGETS = {
    "NUMBER": ("NUMERIC", "NumberLong / Decimal128"),
    "INTEGER": ("BIGINT", "NumberLong"),
    "FLOAT": ("NUMERIC", "Decimal128"),
    "BINARY_FLOAT": ("NUMERIC", "Decimal128"),
    "BINARY_DOUBLE": ("NUMERIC", "Decimal128"),
    "VARCHAR2": ("VARCHAR", "String"),
    "NVARCHAR2": ("VARCHAR", "String"),
    "CHAR": ("CHAR", "String"),
    "NCHAR": ("CHAR", "String"),
    "CLOB": ("TEXT", "String"),
    "NCLOB": ("TEXT", "String"),
    "LONG": ("TEXT", "String"),
    "DATE": ("TIMESTAMP", "ISODate"),
    "TIMESTAMP": ("TIMESTAMP", "ISODate"),
    "BLOB": ("BYTEA", "BinData"),
    "RAW": ("BYTEA", "BinData"),
}
DECLARED_DEFAULT = ("VARCHAR", "String")

# Inferred type label -> (PostgreSQL, MongoDB).  The label is tested by
# substring in this order; the first match wins.
INFERRED_TYPE_TARGETS = [
    ("int", ("BIGINT", "INT8 / NumberLong")),
    ("float", ("NUMERIC", "DOUBLE / Decimal128")),
    ("datetime", ("TIMESTAMP", "DATE / ISODate")),
    ("timestamp", ("TIMESTAMP", "DATE / ISODate")),
    ("object", ("TEXT / VARCHAR", "STRING / Object")),
]
INFERRED_DEFAULT = ("VARCHAR", "MIXED / String")


def base_type(data_type: Column) -> Column:
    """Declared type up to its first '(', upper-cased, nothing else trimmed."""
    return F.upper(F.substring_index(data_type, "(", 1))


def _lookup(key: Column, pairs: dict, pick: int, default: str) -> Column:
    m = F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v[pick]))])
    return F.coalesce(F.element_at(m, key), F.lit(default))


def declared_postgres(data_type: Column) -> Column:
    return _lookup(base_type(data_type), DECLARED_TYPE_TARGETS, 0, DECLARED_DEFAULT[0])


def declared_mongodb(data_type: Column) -> Column:
    return _lookup(base_type(data_type), DECLARED_TYPE_TARGETS, 1, DECLARED_DEFAULT[1])


def _inferred_target(label: Column, pick: int) -> Column:
    low = F.lower(label)
    out = None
    for needle, pair in INFERRED_TYPE_TARGETS:
        cond = low.contains(needle)
        out = F.when(cond, F.lit(pair[pick])) if out is None else out.when(cond, F.lit(pair[pick]))
    return out.otherwise(F.lit(INFERRED_DEFAULT[pick]))


def inferred_postgres(label: Column) -> Column:
    return _inferred_target(label, 0)


def inferred_mongodb(label: Column) -> Column:
    return _inferred_target(label, 1)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) or (
        isinstance(dt, T.DecimalType) and dt.scale == 0
    )


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType)) or (
        isinstance(dt, T.DecimalType) and dt.scale > 0
    )


def inferred_type_label(dt: T.DataType, nulls: Column, rows: Column) -> Column:
    """The type a column-oriented frame library infers for loaded values.

    Text, binary, nested values and any all-null column are 'object'; an
    integer column is 'int64' without nulls and 'float64' with some; floating
    columns are 'float64'; booleans are 'bool' without nulls."""
    all_null = nulls == rows
    if is_integral(dt):
        label = F.when(nulls == 0, F.lit("int64")).otherwise(F.lit("float64"))
    elif is_floating(dt):
        label = F.lit("float64")
    elif isinstance(dt, T.BooleanType):
        label = F.when(nulls == 0, F.lit("bool")).otherwise(F.lit("object"))
    elif isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        label = F.lit("datetime64[ns]")
    elif isinstance(dt, T.DayTimeIntervalType):
        label = F.lit("timedelta64[ns]")
    else:
        label = F.lit("object")
    return F.when(all_null, F.lit("object")).otherwise(label)
