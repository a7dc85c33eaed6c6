"""The plain-text table listing that seeds the audit catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.functions.text import strip


def read_listing_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text listing file as (line_no, value), numbering lines
    from 1 in file order."""
    from tablesift.sources.textlog import read_text_lines
    return read_text_lines(spark, path).select("line_no", "value")


def parse_table_list(listing: DataFrame) -> DataFrame:
    """One table name per meaningful listing line: (line_no, TABLA).

    Each line is stripped; blank lines, lines starting '---' and headers
    starting 'TABLE_NAME' (any case) are dropped; the name is the stripped
    text before the first '|', dropped when empty."""
    s = strip(F.col("value"))
    kept = listing.select("line_no", s.alias("s")).where(
        (F.col("s") != "") & ~F.col("s").startswith("---") & ~F.upper(F.col("s")).startswith("TABLE_NAME"))
    return kept.select(
        F.col("line_no").cast("long").alias("line_no"),
        strip(F.substring_index(F.col("s"), "|", 1)).alias("TABLA"),
    ).where(F.col("TABLA") != "")
