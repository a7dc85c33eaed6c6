"""Live volume findings from run-log lines as they arrive.

Lines of a file may arrive split over batches and out of order, so an
empty-table line can arrive before the PROCESANDO line that names it.  Each
batch stores its typed events (the only lines that matter) and recomputes the
findings of the files it touched from all stored events of those files, which
are read from the batches that touched them before.

State, written per batch:

    events/batch=<b>/     typed events of the lines of batch b
    findings/batch=<b>/   findings of every file touched by batch b
    covered/batch=<b>/    the files touched by batch b

The view takes, for each file, the findings of the latest batch that touched
it.  The stored events are the current table of every file across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import logs as lg
from tablesift.session import new_work_dir
from tablesift.streaming.common import BATCH, read_batches, run_to_end, table_stream, write_batch

FINDINGS_SCHEMA = "file string, line_no bigint, lista string, nombre string, registros bigint"


class LogFindingBatches:
    def __init__(self, state: str):
        self.state = state.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events_dir, findings_dir, covered_dir = (f"{self.state}/{n}" for n in ("events", "findings", "covered"))
        mine = spark.read.parquet(write_batch(lg.parse_run_log(batch), events_dir, batch_id))
        touched = spark.read.parquet(write_batch(mine.select("file").distinct(), covered_dir, batch_id))
        # Read only the batches that hold events of the touched files.
        holders = (read_batches(spark, covered_dir).where(F.col(BATCH) <= batch_id)
                   .join(touched, "file", "left_semi").select(BATCH).distinct().collect())
        events = mine
        if holders:
            events = (read_batches(spark, events_dir, only=[r[BATCH] for r in holders])
                      .join(touched, "file", "left_semi").drop(BATCH))
        write_batch(lg.volume_findings_from_events(events), findings_dir, batch_id)


def findings_view(spark: SparkSession, state: str) -> DataFrame:
    state = state.rstrip("/")
    covered = read_batches(spark, f"{state}/covered")
    findings = read_batches(spark, f"{state}/findings")
    if covered is None or findings is None:
        return spark.createDataFrame([], FINDINGS_SCHEMA)
    latest = covered.groupBy("file").agg(F.max(BATCH).alias(BATCH))
    return findings.join(latest, ["file", BATCH], "inner").select("file", "line_no", "lista", "nombre", "registros")


def run_log_findings_stream(spark: SparkSession, source: DataFrame, state: str) -> None:
    run_to_end(source.writeStream.foreachBatch(LogFindingBatches(state)), f"{state.rstrip('/')}/checkpoint")


def stream_log_volume_findings(spark: SparkSession, root: str) -> DataFrame:
    """Run-log lines read as a stream; the live findings once all have arrived."""
    state = new_work_dir(spark, "stream-log-findings")
    run_log_findings_stream(spark, table_stream(spark, root, "run_log"), state)
    return findings_view(spark, state)
