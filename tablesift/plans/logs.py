"""Run-log queries: typed events, recovered volume lists and table status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesift.operators import logs as lg
from tablesift.session import checkpoint_root
from tablesift.sources.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "run_log")


def log_events(spark: SparkSession, root: str) -> DataFrame:
    """The lines that matter, parsed once and checkpointed to the shared
    checkpoint folder: later steps read this small set several times
    instead of scanning and parsing every log line again."""
    checkpoint_root(spark)
    return lg.log_events(_lines(spark, root)).checkpoint(eager=True)


def parse_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the run logs."""
    return lg.parse_run_log(_lines(spark, root))


def carry_current_table(spark: SparkSession, root: str) -> DataFrame:
    """Empty-table log lines named after the table being processed."""
    return lg.carry_current_table(lg.typed_events(log_events(spark, root)))


def log_volume_findings(spark: SparkSession, root: str) -> DataFrame:
    """Empty, massive and few-rows lists recovered from logs alone."""
    return lg.volume_findings_from_events(lg.typed_events(log_events(spark, root)))


def table_status_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Latest outcome of every table named in the logs."""
    return lg.table_status_from_events(log_events(spark, root))


def run_times_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, tables, failures and slowest table of every audit run."""
    return lg.run_times(_lines(spark, root), log_events(spark, root))
