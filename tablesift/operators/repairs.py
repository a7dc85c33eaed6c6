"""Repairs for text in which accented letters became question marks.

A broken value and its original differ only where the original has a letter
above U+007F.  With every such letter and every `?` replaced by one mark, both
have the same outline.  The question marks of a broken value are then put into
each intact value of that outline, which must give the broken value itself.
So intact values are counted per broken form, and never compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.text import col, has_question_mark

MARK = "?"
WIDE_LETTER = r"[\p{L}&&[^\x00-\x7F]]"


def text_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """COLUMNA, valor, filas: how many rows hold each value that is broken or
    could be an original."""
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMNA"), col(c).cast(T.StringType()).alias("valor"))
                                          for c in columns])).alias("cell")).select("cell.*")
    return (cells.where(has_question_mark(F.col("valor")) | F.col("valor").rlike(WIDE_LETTER))
            .groupBy("COLUMNA", "valor").agg(F.count(F.lit(1)).alias("filas")))


def _outline(value: Column) -> Column:
    return F.regexp_replace(value, WIDE_LETTER, MARK)


def _break_at(value: Column, marks: Column) -> Column:
    """`value` with a question mark wherever `marks` has one."""
    return F.array_join(F.zip_with(F.split(value, ""), F.split(marks, ""),
                                   lambda own, mark: F.when(mark == MARK, mark).otherwise(own)), "")


def suggest_repairs(values: DataFrame) -> DataFrame:
    """For each broken value with an original among the values of its column:
    COLUMNA, valor, filas, candidatos (distinct originals) and sugerencia, the
    original that most rows hold, on a tie the first in code-point order."""
    values = values.withColumn("outline", _outline(F.col("valor")))
    broken = values.where(has_question_mark(F.col("valor")))
    intact = values.where(~has_question_mark(F.col("valor")))
    # Few patterns of question marks share an outline, however many values do.
    marks = broken.select("COLUMNA", "outline", F.regexp_replace("valor", r"(?s)[^?]", ".").alias("marks")).distinct()
    originals = intact.join(marks, ["COLUMNA", "outline"]).select(
        "COLUMNA", _break_at(F.col("valor"), F.col("marks")).alias("broken"), F.col("valor").alias("original"), "filas")
    best = originals.groupBy("COLUMNA", "broken").agg(
        F.count(F.lit(1)).alias("candidatos"), F.min(F.struct(-F.col("filas"), "original")).alias("first"))
    return broken.join(best.withColumnRenamed("broken", "valor"), ["COLUMNA", "valor"]).select(
        "COLUMNA", "valor", "filas", "candidatos", F.col("first.original").alias("sugerencia"))
