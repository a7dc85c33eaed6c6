"""Plain-text run logs as (file, line_no, value) rows.

Spark's text reader gives no line numbers.  Lines are numbered from the
order of the file splits (`_metadata.file_block_start`) and the row order
inside each split, in two levels so that no task holds a whole file: line
counts per split are summed into split offsets with a window over the
file's split list, and lines are numbered within their split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_text_lines(spark: SparkSession, path: str, strip_cr: bool = False) -> DataFrame:
    """Lines of every text file under `path`: file, line_no (from 1), value.
    With `strip_cr`, a trailing CR of CRLF line ends is removed."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"), "value")
    # Positions come from the scan's fixed split layout, so both uses of
    # `staged` below see the same numbers, also when a task is retried.
    staged = raw
    per_split = staged.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    w = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file", "split", "first",
                               F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    lines = staged.join(offsets, ["file", "split"])
    value = F.regexp_replace("value", "\r$", "") if strip_cr else F.col("value")
    return lines.select("file", (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("long").alias("line_no"),
                        value.alias("value"))
