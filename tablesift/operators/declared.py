"""Check the rows of a table against the rules that a dictionary declares.

The declarations of one table are read first; they are few.  Column rules then
take one pass over the table, and each key one count of its values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.text import col
from tablesift.functions.typemap import base_type
from tablesift.operators.frames import union_all

SIZED_TYPES = ("VARCHAR2", "NVARCHAR2", "CHAR", "NCHAR")
KEY_RULES = {"P": "PRIMARY KEY", "U": "UNIQUE"}
SCHEMA = "TABLA string, regla string, objeto string, filas bigint"


@dataclass(frozen=True)
class DeclaredRules:
    """Required columns, the greatest length of text columns in bytes, and keys
    by constraint name as (type, columns)."""

    required: tuple[str, ...]
    lengths: dict[str, int]
    keys: dict[str, tuple[str, tuple[str, ...]]]


def declared_rules(dictionary: DataFrame, cons_cols: DataFrame, tables: list[str]) -> dict[str, DeclaredRules]:
    """The rules of each table.  A column declared several times keeps its
    strictest declaration.  `dictionary` and `cons_cols` hold one owner's rows."""
    sized = F.when(base_type(F.col("data_type")).isin(*SIZED_TYPES), F.col("data_length"))
    columns = (dictionary.where(F.col("table_name").isin(tables)).groupBy("table_name", "column_name")
               .agg(F.bool_or(F.col("nullable") == "N").alias("required"), F.min(sized).alias("length")).collect())
    keys = (cons_cols.where(F.col("table_name").isin(tables) & F.col("constraint_type").isin(*KEY_RULES))
            .groupBy("table_name", "constraint_name", "constraint_type")
            .agg(F.collect_set("column_name").alias("columns")).collect())
    return {t: DeclaredRules(
        tuple(r["column_name"] for r in columns if r["table_name"] == t and r["required"]),
        {r["column_name"]: r["length"] for r in columns if r["table_name"] == t and r["length"] is not None},
        {r["constraint_name"]: (r["constraint_type"], tuple(sorted(r["columns"]))) for r in keys if r["table_name"] == t},
    ) for t in tables}


def _column_breaks(df: DataFrame, rules: DeclaredRules) -> DataFrame | None:
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    checks = [("NOT NULL", c, col(c).isNull()) for c in rules.required if c in df.columns]
    checks += [("LENGTH", c, F.octet_length(col(c)) > n) for c, n in rules.lengths.items() if c in text]
    if not checks:
        return None
    counts = df.agg(*[F.count_if(breaks).alias(f"n{i}") for i, (_, _, breaks) in enumerate(checks)])
    rows = [F.struct(F.lit(rule).alias("regla"), F.lit(c).alias("objeto"), F.col(f"n{i}").alias("filas"))
            for i, (rule, c, _) in enumerate(checks)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _key_breaks(df: DataFrame, name: str, kind: str, key: tuple[str, ...]) -> DataFrame:
    """Rows whose whole key occurs again; for a primary key also those with a
    null in it."""
    parts = [F.col(f"k{i}") for i in range(len(key))]
    groups = df.select(*[col(c).alias(f"k{i}") for i, c in enumerate(key)]).groupBy(*parts).agg(F.count(F.lit(1)).alias("n"))
    empty = F.exists(F.array(*[p.isNull() for p in parts]), lambda missing: missing)
    breaks = F.when(empty, F.lit(kind == "P")).otherwise(F.col("n") > 1)
    return groups.agg(F.coalesce(F.sum(F.when(breaks, F.col("n"))), F.lit(0)).alias("filas")).select(
        F.lit(KEY_RULES[kind]).alias("regla"), F.lit(name).alias("objeto"), "filas")


def rule_breaks(df: DataFrame, tabla: str, rules: DeclaredRules) -> DataFrame:
    """TABLA, regla, objeto, filas: rows that break each rule, possibly none.
    Rules that name a column which `df` lacks are left out."""
    parts = [_key_breaks(df, name, kind, key) for name, (kind, key) in rules.keys.items() if set(key) <= set(df.columns)]
    columns = _column_breaks(df, rules)
    parts += [] if columns is None else [columns]
    if not parts:
        return df.sparkSession.createDataFrame([], SCHEMA)
    return union_all(parts).select(F.lit(tabla).alias("TABLA"), "regla", "objeto", "filas")
