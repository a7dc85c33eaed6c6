"""Run-log analytics: typed events, volume findings and table status.

Log lines are (file, line_no, value); one file is one run and line_no orders
its lines.  Timestamps in the text are never used for order within a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.functions.text import NON_WHITESPACE_CLASS, strip
from tablesift.operators.asof import DEFAULT_BLOCK, latest_marker, next_marker

# Message patterns, searched anywhere in a line, tested in this order.
# (?d): only LF ends a line, so a trailing CR stays in the captured name and
# is removed by stripping.
PROCESSING_PATTERN = "(?d)PROCESANDO \\d+/\\d+: (.+)$"
MASSIVE_PATTERN = f"TABLA MASIVA: ({NON_WHITESPACE_CLASS}+) \\((\\d+) reg\\)"
FEW_ROWS_PATTERN = f"TABLA CON POCOS REGISTROS: ({NON_WHITESPACE_CLASS}+) \\((\\d+)\\)"
EMPTY_PATTERN = "STATUS: TABLA VAC"

# Block outcome markers, tested in this order.
STATUS_MARKERS = [
    ("ERROR", "[ERROR]"),
    ("MASIVA", "TABLA MASIVA:"),
    ("VACIA", "STATUS: TABLA VAC"),
    ("SKIP", "STATUS: SKIP"),
    ("EXITOSO", "STATUS: EXITOSO"),
]
INCOMPLETE = "INCOMPLETO"
# A run that reached its end says so.
FINISHED = "RESUMEN FINAL: Pipeline completado"

LISTS = {"VACIA": "TABLAS_VACIAS", "MASIVA": "TABLAS_MASIVAS", "POCOS": "TABLAS_POCOS_REGISTROS"}


def log_events(lines: DataFrame) -> DataFrame:
    """The lines that matter, parsed once: every line matching a message
    pattern or holding a status marker, with file, line_no, tipo, nombre,
    registros, ts (the leading 23-character timestamp) and one boolean per
    status marker.  Usually a small share of all lines."""
    v = F.col("value")
    proc = v.rlike(PROCESSING_PATTERN)
    mas = v.rlike(MASSIVE_PATTERN)
    few = v.rlike(FEW_ROWS_PATTERN)
    emp = v.contains(EMPTY_PATTERN)
    tipo = (F.when(proc, F.lit("PROCESANDO")).when(mas, F.lit("MASIVA")).when(few, F.lit("POCOS"))
            .when(emp, F.lit("VACIA")))
    nombre = (F.when(proc, strip(F.regexp_extract(v, PROCESSING_PATTERN, 1)))
              .when(mas, F.regexp_extract(v, MASSIVE_PATTERN, 1))
              .when(few, F.regexp_extract(v, FEW_ROWS_PATTERN, 1)))
    registros = (F.when(proc, F.lit(None).cast("long"))
                 .when(mas, F.regexp_extract(v, MASSIVE_PATTERN, 2).try_cast("long"))
                 .when(few, F.regexp_extract(v, FEW_ROWS_PATTERN, 2).try_cast("long"))
                 .when(emp, F.lit(0).cast("long")))
    flags = [v.contains(marker).alias(f"__{name}") for name, marker in STATUS_MARKERS]
    parsed = lines.select("file", F.col("line_no").cast("long").alias("line_no"), tipo.alias("tipo"),
                          nombre.alias("nombre"), registros.alias("registros"),
                          F.substring(v, 1, 23).alias("ts"), *flags)
    any_flag = F.lit(False)
    for name, _ in STATUS_MARKERS:
        any_flag = any_flag | F.col(f"__{name}")
    return parsed.where(F.col("tipo").isNotNull() | any_flag)


def typed_events(events: DataFrame) -> DataFrame:
    """file, line_no, tipo, nombre, registros of lines matching a pattern."""
    return events.where(F.col("tipo").isNotNull()).select("file", "line_no", "tipo", "nombre", "registros")


def parse_run_log(lines: DataFrame) -> DataFrame:
    """file, line_no, tipo, nombre, registros for lines matching a pattern."""
    return typed_events(log_events(lines))


def carry_current_table(events: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Name each empty-table event after the latest PROCESANDO line before it
    in the same file; events with none are dropped."""
    probes = events.where(F.col("tipo") == "VACIA").select("file", "line_no")
    markers = events.where(F.col("tipo") == "PROCESANDO").select("file", "line_no", "nombre")
    named = latest_marker(probes, markers, "file", "line_no", "nombre", inclusive=False, block=block, out="nombre")
    return named.where(F.col("nombre_order").isNotNull()).select(
        "file", "line_no", "nombre", F.lit(0).cast("long").alias("registros"))


def volume_findings_from_events(events: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """file, line_no, lista, nombre, registros: massive and few-rows events
    plus the named empty-table events."""
    m = F.create_map(*[x for k, val in LISTS.items() for x in (F.lit(k), F.lit(val))])
    direct = events.where(F.col("tipo").isin("MASIVA", "POCOS")).select(
        "file", "line_no", F.element_at(m, F.col("tipo")).alias("lista"), "nombre", "registros")
    empty = carry_current_table(events, block).select(
        "file", "line_no", F.lit(LISTS["VACIA"]).alias("lista"), "nombre", "registros")
    return direct.unionByName(empty)


def block_outcomes(events: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """file, start, nombre, ts, estado: one row per block.  A block is a
    PROCESANDO line and the lines of its file that follow it up to the next
    PROCESANDO line; only lines holding a status marker can change a block's
    status, so only those are assigned to blocks."""
    markers = events.where(F.col("tipo") == "PROCESANDO").select("file", "line_no", "nombre", "ts")
    flagged = events.select("file", "line_no", *[f"__{name}" for name, _ in STATUS_MARKERS])
    owned = latest_marker(flagged, markers, "file", "line_no", "line_no", inclusive=True, block=block, out="start")
    per_block = owned.where(F.col("start").isNotNull()).groupBy("file", "start").agg(
        *[F.max(F.col(f"__{name}").cast("int")).alias(name) for name, _ in STATUS_MARKERS])
    status = None
    for name, _ in STATUS_MARKERS:
        cond = F.col(name) == 1
        status = F.when(cond, F.lit(name)) if status is None else status.when(cond, F.lit(name))
    status = status.otherwise(F.lit(INCOMPLETE))
    return markers.select("file", F.col("line_no").alias("start"), "nombre", "ts").join(
        per_block, ["file", "start"], "left").select("file", "start", "nombre", "ts", status.alias("estado"))


def table_status_from_events(events: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per table name: number of blocks (runs), status of the latest block and
    where that block starts."""
    blocks = block_outcomes(events, block)
    rank = F.struct("ts", "file", "start")
    latest = F.struct(F.col("estado"), F.col("file").alias("last_file"), F.col("start").alias("last_line_no"))
    return blocks.groupBy("nombre").agg(F.count(F.lit(1)).cast("long").alias("runs"),
                                        F.max_by(latest, rank).alias("l")).select(
        "nombre", "runs", "l.estado", "l.last_file", "l.last_line_no")


def table_status_from_logs(lines: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    return table_status_from_events(log_events(lines), block)


def line_time(text: Column) -> Column:
    """The time that a line starts with; null for any other line."""
    stamp = F.regexp_extract(text, r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})", 1)
    return F.translate(stamp, ",", ".").try_cast("timestamp_ntz")


def _seconds(earlier: Column, later: Column) -> Column:
    return (later - earlier).cast("interval second").cast("decimal(18,6)").cast("double")


def run_times(lines: DataFrame, events: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per log file: inicio, fin, tablas (blocks), errores, completo, and
    the longest block's table with its seconds, on a tie the earlier one.

    A block lasts until the next one starts, the last until the file's latest
    time; if one of the two has no time, the block has no duration.  `events` are
    the `log_events` of the lines."""
    runs = lines.groupBy("file").agg(
        F.min(line_time(F.col("value"))).alias("inicio"), F.max(line_time(F.col("value"))).alias("fin"),
        F.coalesce(F.bool_or(F.col("value").contains(FINISHED)), F.lit(False)).alias("completo"))
    blocks = block_outcomes(events, block).withColumn("ts", line_time(F.col("ts"))).withColumnRenamed("start", "line_no")
    starts = blocks.select("file", "line_no", "ts")
    timed = (next_marker(blocks, starts, "file", "line_no", "ts", block, out="next")
             .join(runs.select("file", "fin"), "file")
             .withColumn("until", F.when(F.col("next_order").isNull(), F.col("fin")).otherwise(F.col("next")))
             .withColumn("segundos", _seconds(F.col("ts"), F.col("until"))))
    slowest = F.struct(-F.col("segundos"), "line_no", "nombre", "segundos")
    per_file = timed.groupBy("file").agg(
        F.count(F.lit(1)).alias("tablas"), F.count_if(F.col("estado") == "ERROR").alias("errores"),
        F.min(F.when(F.col("segundos").isNotNull(), slowest)).alias("slowest"))
    none = F.lit(0).cast("long")
    return runs.join(per_file, "file", "left").select(
        "file", "inicio", "fin", F.coalesce("tablas", none).alias("tablas"), F.coalesce("errores", none).alias("errores"),
        "completo", F.col("slowest.nombre").alias("tabla_lenta"), F.col("slowest.segundos").alias("segundos_lenta"))
