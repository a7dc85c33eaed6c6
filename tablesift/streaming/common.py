"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.session import hadoop_path_exists
from tablesift.sources.tables import read_table, table_path

BATCH = "batch"
ATTEMPT = "attempt"


def write_batch(df: DataFrame, base: str, batch_id: int) -> str:
    """Write one batch's output into a new attempt folder and return it.  A
    batch replayed after a failure writes another attempt; readers take the
    latest attempt that finished, so nothing is deleted or doubled."""
    from tablesift.sinks.reports import new_version
    path = f"{base}/{BATCH}={batch_id}/{ATTEMPT}={new_version()}"
    df.write.parquet(path)
    return path


def committed_attempts(spark: SparkSession, base: str) -> dict[int, str]:
    """Batch id -> folder of its latest finished attempt (one with a success
    marker) under `base`; a listing of folder names on the driver."""
    if not hadoop_path_exists(spark, base):
        return {}
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for st in fs.globStatus(pattern) or []:
        attempt = st.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        if batch not in found or attempt.getName() > found[batch].rsplit("/", 1)[1]:
            found[batch] = attempt.toString()
    return found


def read_batches(spark: SparkSession, base: str, only=None) -> DataFrame | None:
    """Finished batch outputs under `base` with their batch id, or None.
    `only` restricts the read to some batch ids."""
    attempts = committed_attempts(spark, base)
    if only is not None:
        wanted = set(only)
        attempts = {b: p for b, p in attempts.items() if b in wanted}
    if not attempts:
        return None
    df = spark.read.option("basePath", base).parquet(*[attempts[b] for b in sorted(attempts)])
    return df.withColumn(BATCH, F.col(BATCH).cast("long")).drop(ATTEMPT)


def null_safe_match(left: DataFrame, right: DataFrame, pairs) -> object:
    """Join condition: left[a] <=> right[b] for every (a, b)."""
    return reduce(lambda x, y: x & y, [left[f"`{a}`"].eqNullSafe(right[f"`{b}`"]) for a, b in pairs])


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of `folder` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of
    part files; a single file can only be streamed through its folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = read_table(spark, root, name).schema
    if files.getFileStatus(path).isDirectory():
        return file_stream(spark, table_path(root, name), schema)
    return file_stream(spark, root, schema, glob=f"{name}.parquet")


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over all data available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
