"""Merge stored report summaries into a table of current reports.

Each batch merges its rows into the target by TABLA: a row replaces the
stored one only when its written_at is greater, or equal with a greater
report_id.  The merge keeps the greatest (written_at, report_id) per table,
so applying a batch twice, or rows that repeat, changes nothing.

The target is catalog-sized (one row per audited table).  Every batch writes
a complete new version of it, `target/batch=<b>/attempt=<a>/`; readers take
the latest finished version.  A batch replayed after a stop rewrites its own
version from the previous finished one, so no batch is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.session import new_work_dir
from tablesift.streaming.common import committed_attempts, run_to_end, table_stream, write_batch

TARGET_COLUMNS = ["TABLA", "report_id", "modo", "written_at"]
TARGET_SCHEMA = "TABLA string, report_id bigint, modo string, written_at timestamp_ntz"


def latest_per_table(df: DataFrame) -> DataFrame:
    rank = F.struct("written_at", "report_id")
    best = df.groupBy("TABLA").agg(F.max_by(F.struct("report_id", "modo", "written_at"), rank).alias("r"))
    return best.select("TABLA", "r.report_id", "r.modo", "r.written_at")


def committed_version(spark: SparkSession, state: str, before: int | None = None) -> str | None:
    """Folder of the latest finished target version (below `before`)."""
    attempts = committed_attempts(spark, f"{state}/target")
    ids = [b for b in attempts if before is None or b < before]
    return attempts[max(ids)] if ids else None


def read_target(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return spark.read.parquet(path).select(*TARGET_COLUMNS)


class UpsertBatches:
    def __init__(self, state: str):
        self.state = state.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_target(spark, committed_version(spark, self.state, before=batch_id))
        merged = latest_per_table(previous.unionByName(batch.select(*TARGET_COLUMNS)))
        write_batch(merged, f"{self.state}/target", batch_id)


def current_reports(spark: SparkSession, state: str) -> DataFrame:
    state = state.rstrip("/")
    return read_target(spark, committed_version(spark, state))


def run_upsert_stream(spark: SparkSession, source: DataFrame, state: str) -> None:
    run_to_end(source.writeStream.foreachBatch(UpsertBatches(state)), f"{state.rstrip('/')}/checkpoint")


def upsert_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stored report summaries streamed into the table of current reports."""
    state = new_work_dir(spark, "upsert-reports")
    run_upsert_stream(spark, table_stream(spark, root, "report_summary"), state)
    return current_reports(spark, state)
