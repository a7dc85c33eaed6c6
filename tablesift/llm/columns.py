"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row.

    Catalyst copies an expression into every place that names it; inside a
    higher-order function that would compute it again for every element."""
    return F.transform(F.array(value), body)[0]


def pack(docs: DataFrame) -> DataFrame:
    """All columns of each row in one struct `doc`, so that the names an
    operator adds can't clash with the table's own."""
    return docs.select(F.struct("*").alias("doc"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
