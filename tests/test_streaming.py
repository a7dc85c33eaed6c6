"""Streaming jobs: any batch split and order, stops and restarts, replays."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tablesift.plans.logs import log_volume_findings
from tablesift.plans.master import latest_table_reports
from tablesift.plans.rows import dirty_rows
from tablesift.plans.settings import rule_settings
from tablesift.sources.tables import read_table
from tablesift.streaming import dirty_rows as sq
from tablesift.streaming import log_findings as sl
from tablesift.streaming import upsert as su
from tablesift.streaming.common import file_stream
from tests.sqlcompare import compare, rows_of_spark


def split_into_files(df, folder, parts, seed):
    """Append `parts` random slices of df to `folder`, one write each, and
    return the slices' paths in write order."""
    shuffled = df.withColumn("__r", F.rand(seed))
    bounds = [i / parts for i in range(parts + 1)]
    for lo, hi in zip(bounds, bounds[1:]):
        shuffled.where((F.col("__r") >= lo) & (F.col("__r") < hi)).drop("__r").coalesce(1).write.mode(
            "append").parquet(folder)


def run_in_two_phases(spark, df, run, parts=4, seed=3):
    """Feed df as files in two phases with a stop in between; `run(source,
    state)` drains the stream from its checkpoint."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, state = os.path.join(base, "src"), os.path.join(base, "state")
    half = df.withColumn("__h", F.rand(seed + 1) < 0.5)
    split_into_files(half.where("__h").drop("__h"), src, parts // 2, seed)
    run(file_stream(spark, src, df.schema, max_files_per_trigger=1), state)
    split_into_files(half.where("NOT __h").drop("__h"), src, parts - parts // 2, seed + 2)
    run(file_stream(spark, src, df.schema, max_files_per_trigger=1), state)
    return state


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stream_quarantine_equals_batch_audit(spark, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    raw = read_table(spark, folder, "oferentes")
    settings = rule_settings(spark, folder, "OFERENTES")
    state = run_in_two_phases(spark, raw, lambda s, st: sq.run_quarantine_stream(spark, s, st, settings))
    got = rows_of_spark(sq.quarantine_view(spark, state))
    assert compare(got, rows_of_spark(dirty_rows(spark, folder))) is None


def test_replayed_quarantine_batch_changes_nothing(spark, sf0001):
    raw = read_table(spark, sf0001, "oferentes")
    settings = rule_settings(spark, sf0001, "OFERENTES")
    state = tempfile.mkdtemp(prefix="stream-replay-")
    # Compact the key counts every two batches so both paths are exercised.
    handler = sq.QuarantineBatches(state, settings, compact_every=2)
    parts = raw.randomSplit([0.2, 0.2, 0.2, 0.2, 0.2], seed=11)
    for i, part in enumerate(parts):
        handler(part, i)
    first = rows_of_spark(sq.quarantine_view(spark, state))
    handler(parts[-1], len(parts) - 1)  # the same batch again, as after a failure before its commit
    assert compare(rows_of_spark(sq.quarantine_view(spark, state)), first) is None
    assert compare(first, rows_of_spark(dirty_rows(spark, sf0001))) is None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stream_log_findings_equal_batch(spark, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    lines = read_table(spark, folder, "run_log")
    state = run_in_two_phases(spark, lines, lambda s, st: sl.run_log_findings_stream(spark, s, st), parts=6)
    got = rows_of_spark(sl.findings_view(spark, state))
    assert compare(got, rows_of_spark(log_volume_findings(spark, folder))) is None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_upsert_equals_latest_reports(spark, data):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], data)
    summary = read_table(spark, sf001, "report_summary")
    state = run_in_two_phases(spark, summary, lambda s, st: su.run_upsert_stream(spark, s, st), parts=4)
    got = rows_of_spark(su.current_reports(spark, state))
    expected = rows_of_spark(latest_table_reports(spark, sf001).drop("reports"))
    assert compare(got, expected) is None
    # Merging the same rows again changes nothing.
    handler = su.UpsertBatches(state)
    handler(summary, 10_000)
    assert compare(rows_of_spark(su.current_reports(spark, state)), expected) is None
