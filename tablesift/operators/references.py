"""References between tables, as foreign keys express them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.functions.text import col
from tablesift.operators.frames import union_all

WORD = 63  # columns per whole number, one bit each


def orphan_rows(df: DataFrame, column: str, referenced: DataFrame, referenced_column: str) -> DataFrame:
    """The rows whose `column` holds a value that the referenced column lacks.

    A null refers to nothing and is no orphan; nulls in the referenced column
    match nothing.  Repeated rows all count.  The row side is the left one of an
    anti join, whose partitions Spark can split, so a common missing value does
    not end up in one task."""
    known = referenced.select(col(referenced_column).alias("__known")).where("__known is not null").distinct()
    return df.where(col(column).isNotNull()).join(known, col(column) == F.col("__known"), "left_anti")


def _column_values(df: DataFrame, first: int, columns: list[str], words: int) -> DataFrame:
    """The values of the columns, each with the bit of its column set."""
    types = dict(df.dtypes)

    def cell(number: int, name: str):
        bits = [F.lit(1 << number % WORD if number // WORD == w else 0).cast("long").alias(f"w{w}") for w in range(words)]
        return F.struct(F.lit(types[name] == "string").alias("is_text"), col(name).cast("string").alias("value"), *bits)

    cells = F.array(*[cell(first + i, name) for i, name in enumerate(columns)])
    return df.select(F.explode(cells).alias("c")).select("c.*").where("value is not null")


def _members(word: Column, start: int, end: int) -> Column:
    """Numbers from `start` to before `end` whose bit is set."""
    return F.filter(F.sequence(F.lit(start), F.lit(end - 1)), lambda i: F.getbit(word, i - start) == 1)


def suggest_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References between columns that the data keeps.

    One row per column (`TABLA`, `COLUMNA`) and column that it could reference
    (`TABLA_REF`, `COLUMNA_REF`): that one has a value in every row and none
    twice, and holds every value of the first, which has at least one.
    `valores` counts the distinct values of the first, `cobertura` is their share
    of the other's, and `mejor` marks the likeliest reference of each column.
    Integers of any width compare by value, text exactly; other types are left
    out, as are tables without rows.

    Each distinct value travels once per task, with the set of columns that hold
    it; the columns are then compared by how many values each set has."""
    kinds = ("tinyint", "smallint", "int", "bigint", "string")
    columns = {t: [c for c, kind in df.dtypes if kind in kinds] for t, df in tables.items()}
    names = [(t, c) for t, found in columns.items() for c in found]
    spark = next(iter(tables.values())).sparkSession
    words = -(-len(names) // WORD)
    parts, first = [], 0
    for t, df in tables.items():
        if columns[t]:
            parts.append(_column_values(df, first, columns[t], words))
            first += len(columns[t])
    if not parts:
        return spark.createDataFrame([], "TABLA string, COLUMNA string, TABLA_REF string, COLUMNA_REF string, "
                                         "valores bigint, cobertura double, mejor boolean")
    sets = [f"w{w}" for w in range(words)]
    held = (union_all(parts).groupBy("is_text", "value").agg(*[F.bit_or(w).alias(w) for w in sets])
            .groupBy(*sets).agg(F.count(F.lit(1)).alias("n")))
    members = F.concat(*[_members(F.col(w), i * WORD, min(len(names), (i + 1) * WORD)) for i, w in enumerate(sets)])
    shared = (held.select("n", members.alias("held")).select("n", "held", F.explode("held").alias("a"))
              .select("n", "a", F.explode("held").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n")))
    rows = union_all([df.agg(F.lit(t).alias("t"), F.count(F.lit(1)).alias("rows")) for t, df in tables.items()])
    known = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(names)], "i int, t string, c string")
    whole = shared.where("a = b").select(F.col("a").alias("i"), F.col("n").alias("valores")).join(known, "i")
    referenced = (whole.join(rows, "t").where("valores = rows")
                  .select(F.col("i").alias("b"), F.col("t").alias("TABLA_REF"), F.col("c").alias("COLUMNA_REF"), "rows"))
    found = (shared.where("a != b").join(referenced, "b")
             .join(whole.select(F.col("i").alias("a"), F.col("t").alias("TABLA"), F.col("c").alias("COLUMNA"), "valores"), "a")
             .where("n = valores").withColumn("cobertura", F.col("valores") / F.col("rows")))
    likeliest = Window.partitionBy("TABLA", "COLUMNA").orderBy(F.desc("cobertura"), "TABLA_REF", "COLUMNA_REF")
    return found.select("TABLA", "COLUMNA", "TABLA_REF", "COLUMNA_REF", "valores", "cobertura",
                        (F.row_number().over(likeliest) == 1).alias("mejor"))
