"""Choose between several versions of a row that share one key.

The newest version of a key counts.  Which one that is, and whether others are
as new, comes from one aggregate over the key, the stamps and a hash of the row,
so a key held by many rows arrives as one row per task and no task sorts it.
Only rows whose key may be repeated take part; the others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.functions.text import col
from tablesift.operators.frames import mark_possible, row_hashes
from tablesift.session import checkpoint_root

STATE = "VERSION_STATE"
CURRENT = "CURRENT"  # one row per resolved key
COPIES = "COPIES"  # rows equal to the current version of a repeated key, that row included
SUPERSEDED = "SUPERSEDED"
UNRESOLVED = "UNRESOLVED"


def _row_hash(df: DataFrame, sign: int) -> Column:
    """128 bits over all columns as a struct; the other `sign` reverses their
    order."""
    return F.struct(*[h if sign > 0 else F.bitwise_not(h) for h in row_hashes(df)])


def version_states(df: DataFrame, key: str, newest_by: list[str]) -> DataFrame:
    """The rows plus STATE.  Among the rows of one key the greatest `newest_by`
    wins, null being lowest.  If different rows tie, all rows of the key are
    UNRESOLVED, as are rows without a key.  Rows equal in all columns count as
    one version (null equals null, NaN equals NaN)."""
    if STATE in df.columns:
        raise ValueError(f"source column {STATE} clashes with the state column")
    checkpoint_root(df.sparkSession)
    repeated = (df.select(col(key).alias("k")).where("k is not null").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(F.xxhash64("k")).checkpoint())
    marked = mark_possible(df, F.xxhash64(col(key)), repeated, "__repeated")
    alone = F.when(col(key).isNull(), UNRESOLVED).otherwise(CURRENT)
    single = marked.where("not __repeated").drop("__repeated").withColumn(STATE, alone)
    return single.union(_compared(marked.where("__repeated").drop("__repeated"), key, newest_by))


def _compared(df: DataFrame, key: str, newest_by: list[str]) -> DataFrame:
    """The states of rows found by comparing those of each key."""
    stamps = F.struct(*[F.struct(col(c).isNotNull(), col(c)) for c in newest_by])
    keyed = df.where(col(key).isNotNull())
    newest = (keyed.select(col(key).alias("__k"), F.struct(stamps.alias("at"), _row_hash(df, 1).alias("row")).alias("last"),
                           F.struct(stamps.alias("at"), _row_hash(df, -1).alias("row")).alias("first"))
              .groupBy("__k").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"), F.max("first").alias("first"))
              .where("n > 1"))
    tied = F.exists(F.array("col1", "col2"), lambda half: half["a"] != F.bitwise_not(half["b"]))
    halves = [F.struct(F.col(f"last.row.col{i}").alias("a"), F.col(f"first.row.col{i}").alias("b")).alias(f"col{i}")
              for i in (1, 2)]
    repeated = newest.select("__k", F.col("last.at").alias("__at"), *halves).select("__k", "__at", tied.alias("__tied"))
    state = (F.when(col(key).isNull() | F.col("__tied"), UNRESOLVED).when(F.col("__k").isNull(), CURRENT)
             .when(stamps == F.col("__at"), COPIES).otherwise(SUPERSEDED))
    joined = df.join(repeated, col(key) == F.col("__k"), "left")
    return joined.select(*[col(c) for c in df.columns], state.alias(STATE))


def write_versions(spark: SparkSession, df: DataFrame, key: str, newest_by: list[str], out: str) -> None:
    """Store the rows in the new folder `out`, one partition per state, then add
    one row of each group of copies to the current ones."""
    version_states(df, key, newest_by).write.partitionBy(STATE).parquet(out)
    copies = read_versions(spark, df, out, COPIES).dropDuplicates([key])
    copies.withColumn(STATE, F.lit(CURRENT)).write.mode("append").partitionBy(STATE).parquet(out)


def read_versions(spark: SparkSession, df: DataFrame, out: str, state: str) -> DataFrame:
    """The stored rows in one state, with the columns of `df`."""
    stored = spark.read.schema(df.withColumn(STATE, F.lit("")).schema).parquet(out)
    return stored.where(F.col(STATE) == state).select(*[col(c) for c in df.columns])
