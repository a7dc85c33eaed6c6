"""Audit settings per source table and the lookups they need."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import catalog as cat
from tablesift.operators.rules import RuleSettings
from tablesift.sources.tables import AUDITED_OWNER, SOURCE_TABLES, read_jdbc_table, read_table

# Columns that must not be null, per audited table, in rule order.
REQUIRED_COLUMNS = {
    "OFERENTES": ("NOMBRES", "NUMERO_DOCUMENTO"),
    "VACANTES": ("CARGO",),
}

# Keys to test when a table declares no primary key.
CONFIGURED_KEYS: dict[str, tuple[str, ...]] = {}

MASSIVE_ABOVE = 1_000_000


@dataclass(frozen=True)
class AuditedSchema:
    """The tables of a schema to audit, and what is required of them.

    `sources` maps the catalog name of a table to a dataset of the data root, or
    to the arguments of `read_jdbc_table` for a table of a live database.
    `required` and `keys` hold column names per table; a key counts only where
    the dictionary declares none.  Without an `owner` the dictionary isn't asked.
    With `only_listed`, tables that the table listing lacks are left out."""

    owner: str | None = AUDITED_OWNER
    sources: Mapping[str, str | dict] = field(default_factory=lambda: SOURCE_TABLES)
    required: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: REQUIRED_COLUMNS)
    keys: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: CONFIGURED_KEYS)
    only_listed: bool = False

    @classmethod
    def load(cls, path: str) -> AuditedSchema:
        """Read a JSON file with any of these fields."""
        with open(path, encoding="utf-8") as text:
            return cls(**json.load(text))

    def read(self, spark: SparkSession, root: str, tabla: str) -> DataFrame:
        source = self.sources[tabla]
        return read_table(spark, root, source) if isinstance(source, str) else read_jdbc_table(spark, **source)

    def rules(self, tabla: str, declared: Mapping[str, tuple[str, ...]]) -> RuleSettings:
        return RuleSettings(key=tuple(declared.get(tabla) or self.keys.get(tabla, ())),
                            required=tuple(self.required.get(tabla, ())))


def constraint_columns(spark: SparkSession, root: str, owner: str = AUDITED_OWNER) -> DataFrame:
    return cat.constraint_columns(read_table(spark, root, "dict_constraints"),
                                  read_table(spark, root, "dict_cons_columns"), owner)


def declared_key(spark: SparkSession, root: str, tabla: str, owner: str = AUDITED_OWNER) -> tuple[str, ...]:
    """Primary key columns declared for one table, in position order.  The
    lookup returns one short list to the driver."""
    pk = cat.primary_keys(constraint_columns(spark, root, owner).where(F.col("table_name") == tabla))
    rows = pk.collect()
    if rows and rows[0]["pk_columns"]:
        return tuple(rows[0]["pk_columns"])
    return CONFIGURED_KEYS.get(tabla, ())


def declared_keys(spark: SparkSession, root: str, tables,
                  owner: str | None = AUDITED_OWNER) -> dict[str, tuple[str, ...]]:
    """Declared primary keys of several tables in one lookup; none without an
    owner."""
    tables = list(tables)
    if owner is None:
        return {}
    pk = cat.primary_keys(constraint_columns(spark, root, owner).where(F.col("table_name").isin(tables)))
    found = {r["TABLA"]: tuple(r["pk_columns"]) for r in pk.collect() if r["pk_columns"]}
    return {t: found.get(t, CONFIGURED_KEYS.get(t, ())) for t in tables}


def rule_settings(spark: SparkSession, root: str, tabla: str, key: tuple[str, ...] | None = None) -> RuleSettings:
    key = declared_key(spark, root, tabla) if key is None else key
    return RuleSettings(key=key, required=REQUIRED_COLUMNS.get(tabla, ()))


def sensitive_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensitive_names")


def with_sensitivity(df: DataFrame, sensitive: DataFrame) -> DataFrame:
    """Add SENSIBLE ('SI'/'NO') by exact name match on TABLA, with one left
    join to the distinct listed names."""
    listed = sensitive.select(F.col("table_name").alias("__sname")).distinct().withColumn("__sens", F.lit(True))
    return (df.join(listed, df["TABLA"] == listed["__sname"], "left")
            .withColumn("SENSIBLE", F.when(F.col("__sens"), F.lit("SI")).otherwise(F.lit("NO")))
            .drop("__sname", "__sens"))
