"""Whole-schema audit jobs and report storage.

Row mode audits every catalog table that has rows: cleanse, apply the rules,
store clean and dirty rows, column detail and summary per table, then build
the master report from storage.  Metadata mode stores only summary and column
detail, from declared columns, true-null counts and statistics.

Several tables are audited at a time; the driver sees their names and one row
of metrics each.  A failing table is recorded with its error and the run goes
on.  A resumed run skips tables whose summary (the commit marker) is stored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.operators import catalog as cat
from tablesift.operators import master as ms
from tablesift.operators import profile as pf
from tablesift.operators.frames import union_all
from tablesift.operators.cleanse import visible_columns
from tablesift.plans import profiles as pp
from tablesift.plans.catalog import catalog_names
from tablesift.plans.rows import COLUMN_DETAIL_COLUMNS, SUMMARY_COLUMNS, column_profile, row_audit
from tablesift.plans.settings import (
    MASSIVE_ABOVE,
    AuditedSchema,
    constraint_columns,
    declared_keys,
    sensitive_names,
    with_sensitivity,
)
from tablesift.session import new_work_dir
from tablesift.sinks import reports as rp
from tablesift.sources.tables import SOURCE_TABLES, read_table

log = logging.getLogger(__name__)

SUMMARY_SECTION = "ANALISIS_TECNICO"
DETAIL_SECTION = "DETALLE_COLUMNAS"

# Tables audited at a time: their small writes overlap, while Spark shares the
# executors among the large ones.
TABLES_AT_ONCE = 8

CONSTRAINT_COLUMNS = "table_name string, constraint_name string, constraint_type string, column_name string, position int"

# The schema that the table listing describes.
LISTED_SCHEMA = AuditedSchema(only_listed=True)


def _side_by_side(spark: SparkSession, audit_one: Callable, tables: list[str]) -> list:
    """`audit_one` of every table, in the order of the tables."""
    if not tables:
        return []
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(audit_one), tables))


def _metrics_frame(spark: SparkSession, got: dict, n_cols: int) -> DataFrame:
    """The metrics of one table as a one-row frame."""
    names = ["rows", "bytes", "clean"] + [f"n{i}" for i in range(n_cols)]
    return spark.range(1).select(*[F.lit(got.get(n)).cast("long").alias(n) for n in names])


def _volume(spark: SparkSession, tabla: str, rows: int, massive_above: int) -> DataFrame:
    return spark.range(1).select(F.lit(tabla).alias("TABLA"), F.lit(rows).cast("long").alias("registros"),
                                 pf.volume_class(F.lit(rows), massive_above).alias("clase"))


# --- row mode --------------------------------------------------------------------------

def store_row_report(spark: SparkSession, root: str, store: rp.ReportStore, tabla: str,
                     massive_above: int = MASSIVE_ABOVE, schema: AuditedSchema | None = None,
                     declared: dict | None = None, version: str | None = None) -> str:
    """Audit one table in row mode and store its sections; the summary is
    written last.  Rows are read once: clean and dirty rows are written in one
    pass while the profile metrics are gathered.  `declared` holds the declared
    keys, looked up unless given."""
    schema = schema or AuditedSchema()
    version = version or rp.new_version()
    declared = declared_keys(spark, root, [tabla], schema.owner) if declared is None else declared
    audit = row_audit(spark, root, tabla, schema.read(spark, root, tabla), schema.rules(tabla, declared))
    cols = visible_columns(audit.cleansed)
    got = dict(store.write_rows(audit.annotated, cols, tabla, pf.row_mode_metric_columns(audit.annotated, None, cols),
                                version))
    got["clean"] = got.pop("__clean")
    m = _metrics_frame(spark, got, len(cols))
    notices = [(tabla, section, text) for section, _, text in ms.EMPTY_SECTION_NOTICES
               if got["clean" if section == "CLEAN" else "__dirty"] == 0]
    if notices:
        store.write_section(spark.createDataFrame(notices, rp.NOTICE_SCHEMA), "notices", tabla, version)
    detail = pf.column_detail_rows(audit.cleansed, m, tabla).select(*COLUMN_DETAIL_COLUMNS)
    store.write_section(detail, "columns", tabla, version, rp.COLUMN_DETAIL_SCHEMA)
    store.write_section(_volume(spark, tabla, got["rows"], massive_above), "volume", tabla, version)
    summary = with_sensitivity(pf.summary_row(audit.cleansed, m, tabla), sensitive_names(spark, root)).select(
        *SUMMARY_COLUMNS).withColumn("modo", F.lit(ms.ROW_MODE)).withColumn("written_at", F.localtimestamp())
    store.write_section(summary, "summary", tabla, version, rp.ROW_SUMMARY_SCHEMA)
    return "EXITOSO"


def _names(spark: SparkSession, tables) -> DataFrame:
    return spark.createDataFrame([(t,) for t in tables], "TABLA string")


def _tables_to_audit(spark: SparkSession, root: str, store: rp.ReportStore, schema: AuditedSchema,
                     resume: bool) -> list[str]:
    """The schema's tables, on a resumed run only those without a stored report
    (a short list of names)."""
    names = _names(spark, schema.sources)
    if schema.only_listed:
        names = names.join(catalog_names(spark, root), "TABLA", "left_semi")
    if resume:
        names = cat.pending_tables(names, store.stored_tables())
    return sorted(r["TABLA"] for r in names.collect())


def _declared_detail(spark: SparkSession, root: str, names: DataFrame, owner: str | None) -> DataFrame:
    """Constraint detail of tables, from the dictionary if it knows the owner."""
    known = spark.createDataFrame([], CONSTRAINT_COLUMNS) if owner is None else constraint_columns(spark, root, owner)
    return cat.constraint_detail(names, known)


def _run_audit(spark: SparkSession, root: str, store: rp.ReportStore, schema: AuditedSchema, tables: list[str],
               version: str, audit_one: Callable[[str], str]) -> None:
    """Audit the tables and record how each went.  Their constraint detail is
    written beforehand in one go; it counts once a table's summary is there."""
    if not tables:
        return

    def attempt(tabla: str) -> tuple[str, str, str | None]:
        try:
            return tabla, audit_one(tabla), None
        except Exception as exc:  # one table's failure must not stop the run
            log.error("audit of %s failed: %s", tabla, exc)
            return tabla, "ERROR", str(exc)

    store.write_tables(_declared_detail(spark, root, _names(spark, tables), schema.owner), "constraints", version)
    store.write_status(version, _side_by_side(spark, attempt, tables))


def run_row_audit(spark: SparkSession, root: str, out: str, resume: bool = True, massive_above: int = MASSIVE_ABOVE,
                  schema: AuditedSchema | None = None) -> rp.ReportStore:
    """Row-mode audit of a schema's tables into `out`; returns the store.  The
    default schema is the listed one.  A table that can't be read is recorded as
    failed."""
    store, schema, version = rp.ReportStore(spark, out), schema or LISTED_SCHEMA, rp.new_version()
    tables = _tables_to_audit(spark, root, store, schema, resume)
    declared = declared_keys(spark, root, tables, schema.owner)
    _run_audit(spark, root, store, schema, tables, version, lambda tabla: store_row_report(
        spark, root, store, tabla, massive_above, schema, declared, version))
    write_master_report(spark, root, store, mixed=False, schema=schema)
    return store


def audit_schema_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fresh row-mode audit of every catalog table with rows; one summary row
    per audited table, read back from storage."""
    store = run_row_audit(spark, root, new_work_dir(spark, "audit-rows"), resume=False)
    return store.summaries().select(*SUMMARY_COLUMNS)


# Another schema as settings: its tables by the names of their datasets.
ORDERS_AND_TEXTS = AuditedSchema(
    owner=None, sources={t: t for t in ("customer", "supplier", "part", "orders", "lineitem", "events", "documents", "pages")},
    keys={"customer": ("c_custkey",), "supplier": ("s_suppkey",), "part": ("p_partkey",), "orders": ("o_orderkey",),
          "lineitem": ("l_orderkey", "l_linenumber"), "events": ("event_id",), "documents": ("doc_id",), "pages": ("page_id",)},
    required={"customer": ("c_name",), "supplier": ("s_name",), "part": ("p_name",), "orders": ("o_custkey", "o_orderdate"),
              "lineitem": ("l_partkey",), "events": ("ts",), "documents": ("text",), "pages": ("url",)})


def audit_other_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fresh row-mode audit of a schema given by settings alone; one summary row
    per table with rows, read back from storage."""
    store = run_row_audit(spark, root, new_work_dir(spark, "audit-other"), resume=False, schema=ORDERS_AND_TEXTS)
    return store.summaries().select(*SUMMARY_COLUMNS).where("TOTAL_FILAS_ORACLE > 0")


# --- metadata mode ---------------------------------------------------------------------

def store_metadata_report(spark: SparkSession, root: str, store: rp.ReportStore, tabla: str,
                          massive_above: int = MASSIVE_ABOVE, schema: AuditedSchema | None = None,
                          version: str | None = None) -> str:
    """Audit one table in metadata mode; a table for which the dictionary has
    no column is skipped, which the returned outcome says."""
    schema = schema or AuditedSchema()
    version = version or rp.new_version()
    raw = schema.read(spark, root, tabla)
    dic = pp.declared_columns(spark, root, schema.owner).where(F.col("TABLA") == tabla)
    if dic.isEmpty():
        return "SIN_COLUMNAS"
    # The null counts of every column and the row count come from one
    # aggregate over the table; it is one row per column, kept for reuse.
    counts = pp.table_null_counts({tabla: raw}).persist()
    try:
        detail = pp.metadata_column_detail(spark, root, {tabla: raw}, dic, counts=counts)
        summary = pp.metadata_summary(spark, root, counts, detail, keep_without_columns=False, owner=schema.owner)
        summary = summary.withColumn("modo", F.lit(ms.METADATA_MODE)).withColumn("written_at", F.localtimestamp())
        rows = counts.first()["TOTAL_FILAS"]
        store.write_section(detail.drop("column_id", "TOTAL_FILAS"), "columns", tabla, version, rp.COLUMN_DETAIL_SCHEMA)
        store.write_section(_volume(spark, tabla, rows, massive_above), "volume", tabla, version)
        store.write_section(summary, "summary", tabla, version, rp.ROW_SUMMARY_SCHEMA)
    finally:
        counts.unpersist()
    return "EXITOSO"


def run_metadata_audit(spark: SparkSession, root: str, out: str, resume: bool = True,
                       massive_above: int = MASSIVE_ABOVE, schema: AuditedSchema | None = None) -> rp.ReportStore:
    """Metadata-mode audit of the catalog's tables into `out`."""
    store, schema, version = rp.ReportStore(spark, out), schema or LISTED_SCHEMA, rp.new_version()
    tables = _tables_to_audit(spark, root, store, schema, resume)
    _run_audit(spark, root, store, schema, tables, version, lambda tabla: store_metadata_report(
        spark, root, store, tabla, massive_above, schema, version))
    write_master_report(spark, root, store, mixed=True, schema=schema)
    return store


def audit_schema_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Fresh metadata-mode audit of catalog tables with a source table."""
    store = run_metadata_audit(spark, root, new_work_dir(spark, "audit-metadata"), resume=False)
    return store.summaries().select(*pp.METADATA_SUMMARY_COLUMNS)


# --- master report ---------------------------------------------------------------------

def master_sections(general: DataFrame | None, types: DataFrame, detail: DataFrame | None,
                    volume_lists: DataFrame) -> dict[str, DataFrame]:
    """The sections of a master report.  The general section is left out
    without summaries and both constraint sections without constraint detail;
    the type catalog and the three volume lists are always present."""
    sections: dict[str, DataFrame] = {}
    if general is not None:
        sections[rp.MASTER_GENERAL] = general
    sections[rp.MASTER_TYPES] = types
    if detail is not None:
        sections[rp.MASTER_CONSTRAINTS] = detail
        sections[rp.MASTER_INTEGRITY] = cat.integrity_summary(detail)
    return sections | rp.volume_sections(volume_lists)


def _non_empty(df: DataFrame) -> bool:
    return bool(df.limit(1).collect())


def write_master_report(spark: SparkSession, root: str, store: rp.ReportStore, mixed: bool,
                        schema: AuditedSchema = LISTED_SCHEMA) -> DataFrame:
    """Master report of a store, from its stored reports.  For tables of the
    schema, and listed ones if it has an owner in the dictionary, without one, the dictionary gives the constraints and the statistics the
    volume class.  Damaged report files are skipped and named in the log."""
    for damaged in store.damaged_files().collect():
        log.warning("damaged report file skipped in section %s: %s", damaged["section"], damaged["file"])
    summaries = store.summaries()
    general = summaries.select("TABLA", "modo", *SUMMARY_COLUMNS[1:]) if _non_empty(summaries) else None
    cols = store.column_details()
    if mixed:
        types = cols.select(F.coalesce("TIPO_ORACLE_PANDAS", "TIPO_ORACLE").alias("TIPO_ORACLE"),
                            "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB").distinct().orderBy(
            F.col("TIPO_ORACLE").asc_nulls_first(), "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB")
    else:
        types = cols.select("TIPO_ORACLE_PANDAS", "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB").distinct().orderBy(
            "TIPO_ORACLE_PANDAS", "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB")
    names = _names(spark, [] if schema.only_listed else schema.sources)
    if schema.owner is not None:
        names = names.union(catalog_names(spark, root)).distinct()
    stored_detail = store.read_section("constraints", rp.CONSTRAINT_SCHEMA)
    detail = stored_detail.unionByName(_declared_detail(
        spark, root, names.join(stored_detail.select("TABLA"), "TABLA", "left_anti"), schema.owner))
    detail = detail if _non_empty(detail) else None
    volume = stored_volume = store.read_section("volume", rp.VOLUME_SCHEMA)
    if schema.owner is not None:
        volume = stored_volume.unionByName(pp.volume_classes(spark, root, owner=schema.owner).join(
            names, "TABLA", "left_semi").join(stored_volume.select("TABLA"), "TABLA", "left_anti"))
    lists = ms.volume_findings(volume)
    sections = master_sections(general, types, detail, lists)
    store.write_master(sections)
    return _master_counts(store, list(sections))


def _master_counts(store: rp.ReportStore, names: list[str]) -> DataFrame:
    parts = [store.read_master(n).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(n).alias("section"), "rows") for n in names]
    return union_all(parts)


def _report_master(spark, root, mixed: bool) -> DataFrame:
    summary = read_table(spark, root, "report_summary")
    columns = read_table(spark, root, "report_columns")
    if mixed:
        general = ms.general_inventory(summary)
        types = ms.type_catalog_mixed(summary, columns)
    else:
        normal = ms.latest_reports(summary, ms.SUMMARY_FIELDS).where(F.col("modo") == ms.ROW_MODE)
        general = normal.select("TABLA", *ms.SUMMARY_FIELDS)
        types = ms.type_catalog(summary, columns)
    names = catalog_names(spark, root)
    detail = cat.constraint_detail(names, constraint_columns(spark, root))
    lists = ms.volume_findings(pp.volume_classes(spark, root).join(names, "TABLA", "left_semi"))
    store = rp.ReportStore(spark, new_work_dir(spark, "master-mixed" if mixed else "master"))
    sections = master_sections(general if _non_empty(general) else None, types,
                               detail if _non_empty(detail) else None, lists)
    store.write_master(sections)
    return _master_counts(store, list(sections))


def consolidate_master_report(spark: SparkSession, root: str) -> DataFrame:
    """Row-mode master report from the stored reports: written sections and
    their row counts read back."""
    return _report_master(spark, root, mixed=False)


def consolidate_master_report_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Metadata-mode master report over stored reports of either mode."""
    return _report_master(spark, root, mixed=True)


# --- storage checks and exports ----------------------------------------------------------

def _section_counts(store: rp.ReportStore, tables: list[str], row_mode: bool) -> DataFrame:
    parts = []
    for t in tables:
        if row_mode:
            for section in (rp.CLEAN, rp.DIRTY):
                parts.append(store.read_rows(t, section).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(t).alias("TABLA"), F.lit(section).alias("section"), F.col("rows").cast("long")))
        for section, name in ((DETAIL_SECTION, "columns"), (SUMMARY_SECTION, "summary")):
            schema = rp.COLUMN_DETAIL_SCHEMA if name == "columns" else rp.ROW_SUMMARY_SCHEMA
            parts.append(store.read_section(name, schema).where(F.col("TABLA") == t).agg(
                F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("TABLA"), F.lit(section).alias("section"),
                                                        F.col("rows").cast("long")))
    return union_all(parts)


def store_table_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store every source table's row-mode report and count each section
    read back from storage."""
    store = rp.ReportStore(spark, new_work_dir(spark, "reports-rows"))
    tables = sorted(SOURCE_TABLES)
    _side_by_side(spark, lambda t: store_row_report(spark, root, store, t), tables)
    return _section_counts(store, tables, row_mode=True)


def store_metadata_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store every source table's metadata-mode report under its own root and
    count each section read back."""
    store = rp.ReportStore(spark, new_work_dir(spark, "reports-metadata"))
    tables = sorted(SOURCE_TABLES)
    outcomes = _side_by_side(spark, lambda t: store_metadata_report(spark, root, store, t), tables)
    tables = [t for t, outcome in zip(tables, outcomes, strict=True) if outcome == "EXITOSO"]
    return _section_counts(store, tables, row_mode=False)


# Quotes are doubled, as most tools expect, and edge blanks are kept.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_profiles(df: DataFrame, out: str, max_records_per_file: int = 1_000_000) -> None:
    """Write a profile as CSV (header, UTF-8) and as JSON lines into the new
    folders `out`/csv and `out`/json (an existing folder is an error).  The
    profile is computed once for both."""
    df = df.persist()
    try:
        (df.write.options(**CSV_OPTIONS).option("encoding", "UTF-8")
         .option("maxRecordsPerFile", max_records_per_file).csv(f"{out}/csv"))
        df.write.option("maxRecordsPerFile", max_records_per_file).json(f"{out}/json")
    finally:
        df.unpersist()


def export_column_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Column profiles exported as CSV and JSON; the CSV export read back."""
    prof = column_profile(spark, root)
    out = new_work_dir(spark, "export")
    export_profiles(prof, out)
    return spark.read.schema(prof.schema).options(**CSV_OPTIONS).csv(f"{out}/csv")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file under `folder`: relative path, bytes and SHA-256."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    prefix = folder.rstrip("/") + "/"
    return files.select(
        F.regexp_replace(F.col("path"), r"^file:", "").alias("full"), "length", F.sha2(F.col("content"), 256).alias("sha256")
    ).select(F.substring_index(F.col("full"), prefix, -1).alias("path"), F.col("length").alias("bytes"), "sha256")


def report_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Store the source tables' reports, then list every written file with
    its size and SHA-256 digest."""
    store = rp.ReportStore(spark, new_work_dir(spark, "reports-manifest"))
    _side_by_side(spark, lambda t: store_row_report(spark, root, store, t), sorted(SOURCE_TABLES))
    export_profiles(column_profile(spark, root), store.path("export"))
    return file_manifest(spark, store.root)


# --- recovery from run logs ----------------------------------------------------------------

RECOVERY_CUTOFF = "2025-05-01 00:00:00"


def rebuild_master_report(spark: SparkSession, root: str, out: str, cutoff: str = RECOVERY_CUTOFF) -> DataFrame:
    """Rebuild a lost master report into `out`: the volume lists from the run
    logs and the general section and type catalog from the stored reports
    written strictly before `cutoff`.  Constraint detail cannot be recovered
    from logs and is left out.  Stops when no report qualifies."""
    from tablesift.operators import logs as lg
    from tablesift.plans.logs import log_events
    events = lg.typed_events(log_events(spark, root))
    lists = lg.volume_findings_from_events(events).select("lista", "nombre", "registros")
    summary = read_table(spark, root, "report_summary")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    before = summary.where(F.col("written_at") < limit)
    if not _non_empty(before):
        raise ValueError(f"no stored report was written before {cutoff}")
    general = ms.general_inventory(before)
    types = ms.type_catalog_mixed(before, read_table(spark, root, "report_columns"))
    store = rp.ReportStore(spark, out)
    sections = master_sections(general, types, None, lists)
    store.write_master(sections)
    return _master_counts(store, list(sections))


def rebuild_report_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Recover the master report from logs and pre-cutoff reports into a
    separate location; sections and row counts read back."""
    return rebuild_master_report(spark, root, new_work_dir(spark, "recovered-master"))
