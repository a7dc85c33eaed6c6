"""Continuous quarantine of dirty source rows.

Rows arrive in batches, in any order.  Row-local rules (required values,
corrupt text, e-mail format) are decided on arrival.  The duplicate-key rule
depends on rows not yet seen, so a row first seen as clean must enter the
quarantine when a later row repeats its key, and a quarantined row gains the
duplicate reason then.

State, all under one folder and written per batch (each batch attempt in
its own `attempt=` folder, see `streaming.common`):

    rows/batch=<b>/         every cleansed row with a stable row id
                            (batch, position) and its row-local reasons
    keys/batch=<b>/         per key value of batch b: its row count and the
                            id of its first row
    totals/batch=<c>/       every `compact_every` batches, the running count
                            and first row id of every key seen so far
    quarantine/batch=<b>/   quarantine entries decided in batch b

For batch b, the totals of the batch's keys come from the latest compacted
totals plus the key files written since, both joined to these keys before they
are summed up; all keys are grouped only when totals are compacted.  A key seen
exactly once before and repeated now is newly duplicated; its one earlier row is
the key's first row, which is read back from the single batch folder that holds
it.  The quarantine view keeps each row id's latest entry.  Once all rows are
in, it equals the batch audit's dirty rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.functions.text import col
from tablesift.operators import cleanse as cl
from tablesift.operators import rules as ru
from tablesift.session import new_work_dir
from tablesift.sources.tables import SOURCE_TABLES, read_table
from tablesift.streaming.common import (
    BATCH, committed_attempts, null_safe_match, read_batches, run_to_end, table_stream, write_batch,
)

ROW_ID = "__row_id"
LOCAL = "__local_reason"
COMPACT_EVERY = 20


class QuarantineBatches:
    """foreachBatch handler that maintains the quarantine of one table."""

    def __init__(self, state: str, settings: ru.RuleSettings, compact_every: int = COMPACT_EVERY):
        self.state = state.rstrip("/")
        self.settings = settings
        self.key = tuple(settings.key)
        self.compact_every = compact_every

    def _dir(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _key_aliases(self):
        return [f"__k{i}" for i in range(len(self.key))]

    def _history(self, spark: SparkSession, upto: int) -> DataFrame:
        """Counts and first row ids by key in batches <= upto: the latest
        compacted totals before `upto` and the key files after it, so a key can
        have several rows."""
        columns = [*self._key_aliases(), "n", "first"]
        snapshots = committed_attempts(spark, self._dir("totals"))
        done = max((b for b in snapshots if b < upto), default=None)
        since = -1 if done is None else done
        key_files = committed_attempts(spark, self._dir("keys"))
        deltas = read_batches(spark, self._dir("keys"), only=[b for b in key_files if since < b <= upto]).select(*columns)
        return deltas if done is None else deltas.unionByName(spark.read.parquet(snapshots[done]).select(*columns))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleansed = cl.cleanse(batch)
        flags = ru.rule_flags(cleansed, self.settings, key_rows=None)
        visible = cl.visible_columns(cleansed)
        staged = cleansed.select(
            F.struct(F.lit(batch_id).cast("long").alias("b"), F.monotonically_increasing_id().alias("i")).alias(ROW_ID),
            *[col(c) for c in visible], ru.reason_column(flags).alias(LOCAL))
        rows_b = spark.read.parquet(write_batch(staged, self._dir("rows"), batch_id))
        key = list(self.key)
        if not key or any(k not in visible for k in key):
            entries = rows_b.where(F.col(LOCAL) != "").select(
                ROW_ID, *[col(c) for c in visible], F.col(LOCAL).alias(cl.REASON_COLUMN))
            write_batch(entries, self._dir("quarantine"), batch_id)
            return
        aliases = self._key_aliases()
        counts_b = rows_b.groupBy(*[col(k).alias(a) for k, a in zip(key, aliases)]).agg(
            F.count(F.lit(1)).alias("n"), F.min(ROW_ID).alias("first"))
        counts_b = spark.read.parquet(write_batch(counts_b, self._dir("keys"), batch_id))

        history = self._history(spark, batch_id)
        summed = [F.sum("n").alias("n"), F.min("first").alias("first")]
        if (batch_id + 1) % self.compact_every == 0:
            history = spark.read.parquet(
                write_batch(history.groupBy(*aliases).agg(*summed), self._dir("totals"), batch_id))
        # Only this batch's keys are summed up.
        mine = counts_b.select(*[F.col(a).alias(f"__m{a}") for a in aliases], F.col("n").alias("now"))
        totals = (history.join(mine, null_safe_match(history, mine, [(a, f"__m{a}") for a in aliases]), "inner")
                  .groupBy(*aliases).agg(*summed, F.max("now").alias("now"))
                  .withColumn("prev", F.col("n") - F.col("now")))
        dup_token = F.lit(ru.duplicate_token(self.key) + ru.SEPARATOR)

        # Rows of this batch: duplicated keys gain the duplicate reason first.
        t = totals.select(*aliases, F.col("n").alias("total"))
        joined = rows_b.join(t, null_safe_match(rows_b, t, list(zip(key, aliases))), "left")
        reason = F.concat(F.when(F.col("total") > 1, dup_token).otherwise(F.lit("")), F.col(LOCAL))
        current = joined.select(ROW_ID, *[rows_b[f"`{c}`"] for c in visible], reason.alias(cl.REASON_COLUMN)).where(
            F.col(cl.REASON_COLUMN) != "")

        # The one earlier row of each key that becomes duplicated now is the
        # key's first row; read only the batch folders that hold such rows.
        newly = totals.where((F.col("prev") == 1) & (F.col("n") > 1)).select(F.col("first").alias(ROW_ID))
        holders = sorted({r["b"] for r in newly.select(F.col(f"{ROW_ID}.b").alias("b")).distinct().collect()})
        out = current
        if holders:
            earlier = read_batches(spark, self._dir("rows"), only=holders)
            back = earlier.join(newly, ROW_ID, "left_semi").select(
                ROW_ID, *[col(c) for c in visible], F.concat(dup_token, F.col(LOCAL)).alias(cl.REASON_COLUMN))
            out = current.unionByName(back)
        write_batch(out, self._dir("quarantine"), batch_id)


def quarantine_view(spark: SparkSession, state: str) -> DataFrame | None:
    """The current quarantine: each row id's latest entry, row id dropped."""
    entries = read_batches(spark, f"{state.rstrip('/')}/quarantine")
    if entries is None:
        return None
    cols = [c for c in entries.columns if c not in (ROW_ID, BATCH)]
    latest = entries.groupBy(ROW_ID).agg(F.max_by(F.struct(*[col(c) for c in cols]), F.col(BATCH)).alias("r"))
    return latest.select("r.*")


def run_quarantine_stream(spark: SparkSession, source: DataFrame, state: str, settings: ru.RuleSettings) -> None:
    """Drive a streaming source through the quarantine until it is drained."""
    handler = QuarantineBatches(state, settings)
    run_to_end(source.writeStream.foreachBatch(handler), f"{state.rstrip('/')}/checkpoint")


def stream_dirty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Job-seeker rows read as a stream and quarantined continuously; the
    quarantine once every row has arrived."""
    from tablesift.plans.settings import rule_settings
    name = SOURCE_TABLES["OFERENTES"]
    settings = rule_settings(spark, root, "OFERENTES")
    state = new_work_dir(spark, "stream-quarantine")
    source = table_stream(spark, root, name)
    run_quarantine_stream(spark, source, state, settings)
    view = quarantine_view(spark, state)
    if view is None:
        cleansed = cl.drop_hidden(cl.cleanse(read_table(spark, root, name)))
        return cleansed.withColumn(cl.REASON_COLUMN, F.lit("")).limit(0)
    return view
