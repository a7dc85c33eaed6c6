"""Master-report sections built from stored per-table reports.

Stored reports are rows of a summary dataset (one per report) and of a
column-detail dataset (one per column of a report).  A table audited again
leaves several reports; the latest one stands.  The latest report per table is
found with a grouped `max_by`, which aggregates partially in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.operators.profile import ACTIVE, DEAD

SUMMARY_FIELDS = ["modo", "TOTAL_FILAS_ORACLE", "PESO_ESTIMADO_MB", "FILAS_LIMPIAS", "FILAS_CON_ERROR",
                  "COLUMNAS_TOTALES", "COLUMNAS_MUERTAS", "SENSIBLE", "INDICE_CALIDAD"]

ROW_MODE = "NORMAL"
METADATA_MODE = "MASIVA"

# Outcomes of an attempt at a table.
SUCCEEDED, FAILED, WITHOUT_COLUMNS = "EXITOSO", "ERROR", "SIN_COLUMNAS"

# Fixed notices that stand in an empty CLEAN or DIRTY section of a report.
EMPTY_SECTION_NOTICES = [
    ("CLEAN", "FILAS_LIMPIAS", "Sin registros que cumplan las reglas de integridad"),
    ("DIRTY", "FILAS_CON_ERROR", "No se detectaron errores de integridad ni caracteres corruptos"),
]


def distinct_reports(summary: DataFrame) -> DataFrame:
    """One row per report_id (a report loaded twice counts once)."""
    return summary.dropDuplicates(["report_id"])


def latest_reports(summary: DataFrame, fields=("modo", "written_at")) -> DataFrame:
    """Per TABLA, the report with the greatest written_at, then report_id;
    `reports` counts the distinct reports of that table."""
    fields = list(fields)
    rank = F.struct("written_at", "report_id")
    value = F.struct("report_id", *[F.col(f) for f in fields if f != "report_id"])
    agg = summary.groupBy("TABLA").agg(F.max_by(value, rank).alias("r"),
                                       F.count_distinct("report_id").cast("long").alias("reports"))
    return agg.select("TABLA", "r.*", "reports")


def latest_table_reports(summary: DataFrame) -> DataFrame:
    return latest_reports(summary).select("TABLA", "report_id", "modo", "written_at", "reports")


def general_inventory(summary: DataFrame) -> DataFrame:
    """The stored values of each table's latest report."""
    latest = latest_reports(summary, SUMMARY_FIELDS)
    return latest.select("TABLA", *SUMMARY_FIELDS)


def latest_report_ids(summary: DataFrame, mode: str | None = None) -> DataFrame:
    latest = latest_reports(summary)
    if mode is not None:
        latest = latest.where(F.col("modo") == mode)
    return latest.select("report_id")


def type_catalog(summary: DataFrame, columns: DataFrame) -> DataFrame:
    """Distinct inferred-type triples of the latest row-mode reports, sorted."""
    ids = latest_report_ids(summary, ROW_MODE)
    triples = columns.join(ids, "report_id", "left_semi").select(
        "TIPO_ORACLE_PANDAS", "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB").distinct()
    return triples.orderBy("TIPO_ORACLE_PANDAS", "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB")


def type_catalog_mixed(summary: DataFrame, columns: DataFrame) -> DataFrame:
    """Type catalog over the latest reports of both modes; the inferred type
    column stands in for the declared one when present."""
    ids = latest_report_ids(summary)
    if "TIPO_ORACLE" not in columns.columns:
        columns = columns.withColumn("TIPO_ORACLE", F.lit(None).cast("string"))
    if "TIPO_ORACLE_PANDAS" not in columns.columns:
        columns = columns.withColumn("TIPO_ORACLE_PANDAS", F.lit(None).cast("string"))
    triples = columns.join(ids, "report_id", "left_semi").select(
        F.coalesce("TIPO_ORACLE_PANDAS", "TIPO_ORACLE").alias("TIPO_ORACLE"),
        "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB").distinct()
    return triples.orderBy(F.col("TIPO_ORACLE").asc_nulls_first(), "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB")


def empty_section_notice(summary: DataFrame) -> DataFrame:
    """Fixed notices for empty CLEAN / DIRTY sections of latest row-mode reports."""
    latest = latest_reports(summary, ["modo", "FILAS_LIMPIAS", "FILAS_CON_ERROR"]).where(F.col("modo") == ROW_MODE)
    structs = [F.when(F.col(count) == 0, F.struct(F.lit(section).alias("section"), F.lit(text).alias("INFO")))
               for section, count, text in EMPTY_SECTION_NOTICES]
    return latest.select("TABLA", F.explode(F.array_compact(F.array(*structs))).alias("n")).select("TABLA", "n.*")


def reports_as_of(summary: DataFrame, cutoff: str) -> DataFrame:
    """Reports written strictly before `cutoff` ('yyyy-MM-dd HH:mm:ss', stored
    wall clock); no lower bound."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    return (distinct_reports(summary).where(F.col("written_at") < limit)
            .select("report_id", "TABLA", "modo", "written_at"))


def volume_findings(volume: DataFrame) -> DataFrame:
    """lista, nombre, registros for tables that are not NORMAL."""
    from tablesift.operators.profile import volume_list_name
    return volume.where(F.col("clase") != "NORMAL").select(
        volume_list_name(F.col("clase")).alias("lista"), F.col("TABLA").alias("nombre"), "registros")


def report_changes(summary: DataFrame, columns: DataFrame) -> DataFrame:
    """The last report of each table and mode against the one before it.

    Returns the two report ids, the differences in rows, rejected rows, dead
    columns and quality index (percentage points), and the columns that have lost
    all their values.  Tables with a single report give no row."""
    index = F.regexp_replace("INDICE_CALIDAD", "%", "").try_cast("double").alias("indice")
    reports = distinct_reports(summary).select(
        "TABLA", "modo", F.struct("written_at", "report_id", "TOTAL_FILAS_ORACLE", "FILAS_CON_ERROR", "COLUMNAS_MUERTAS",
                                  index).alias("report"))
    # Report ids differ, so the greatest struct is the latest report.
    last = reports.groupBy("TABLA", "modo").agg(F.max("report").alias("last"))
    earlier = reports.join(last, ["TABLA", "modo"]).where(F.col("report.report_id") != F.col("last.report_id"))
    pairs = earlier.groupBy("TABLA", "modo", "last").agg(F.max("report").alias("previous"))
    states = columns.select("report_id", "COLUMNA", "ESTADO_COLUMNA").distinct()
    was = states.where(F.col("ESTADO_COLUMNA") == ACTIVE).withColumnRenamed("report_id", "was_id")
    now = states.where(F.col("ESTADO_COLUMNA") == DEAD).withColumnRenamed("report_id", "now_id")
    lost = (pairs.select(F.col("last.report_id").alias("now_id"), F.col("previous.report_id").alias("was_id"))
            .join(now.select("now_id", "COLUMNA"), "now_id").join(was.select("was_id", "COLUMNA"), ["was_id", "COLUMNA"])
            .groupBy(F.col("now_id").alias("report_id")).agg(F.sort_array(F.collect_set("COLUMNA")).alias("lost")))
    change = lambda name: F.col(f"last.{name}") - F.col(f"previous.{name}")
    return pairs.withColumn("report_id", F.col("last.report_id")).join(lost, "report_id", "left").select(
        "TABLA", "modo", "report_id", F.col("previous.report_id").alias("previous_report_id"),
        change("TOTAL_FILAS_ORACLE").alias("filas_diff"), change("FILAS_CON_ERROR").alias("errores_diff"),
        change("COLUMNAS_MUERTAS").alias("muertas_diff"), F.round(change("indice"), 2).alias("indice_diff"),
        F.coalesce("lost", F.array().cast("array<string>")).alias("columnas_perdidas"))


def constraints_as_of(summary: DataFrame, constraints: DataFrame, cutoff: str) -> DataFrame:
    """PK, FK, UNIQUE, CHECK, TABLA, report_id: per table the constraint detail
    of its latest report before `cutoff` that has any."""
    detail = constraints.dropDuplicates(["report_id"]).select("report_id", F.struct("PK", "FK", "UNIQUE", "CHECK").alias("detail"))
    found = reports_as_of(summary, cutoff).join(detail, "report_id")
    latest = found.groupBy("TABLA").agg(F.max_by(F.struct("detail.*", "report_id"), F.struct("written_at", "report_id")).alias("r"))
    return latest.select("r.PK", "r.FK", "r.UNIQUE", "r.CHECK", "TABLA", "r.report_id")


def audit_status(status: DataFrame) -> DataFrame:
    """run_id, TABLA, estado, mensaje, intentos: how each table ended in each run.
    The last attempt decides; only an error keeps its message."""
    last = F.max_by(F.struct("estado", "mensaje"), F.struct("written_at", "status_id"))
    ended = status.dropDuplicates(["status_id"]).groupBy("run_id", "TABLA").agg(
        last.alias("last"), F.count(F.lit(1)).alias("intentos"))
    return ended.select("run_id", "TABLA", "last.estado",
                        F.when(F.col("last.estado") == FAILED, F.col("last.mensaje")).alias("mensaje"), "intentos")
