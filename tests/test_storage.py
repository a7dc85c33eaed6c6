"""Report storage: read-back counts, rewrites, resumed runs, failing tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tablesift.plans import audit
from tablesift.plans.rows import table_summary
from tablesift.plans.settings import AuditedSchema
from tablesift.sinks.reports import ReportStore
from tests.sqlcompare import compare, rows_of_spark


def counts(df):
    return {(r["TABLA"], r["section"]): r["rows"] for r in df.collect()}


def test_store_table_reports_counts_match_summary(spark, sf0001):
    got = counts(audit.store_table_reports(spark, sf0001))
    summ = {r["TABLA"]: r for r in table_summary(spark, sf0001).collect()}
    for t, s in summ.items():
        assert got[(t, "CLEAN")] == s["FILAS_LIMPIAS"]
        assert got[(t, "DIRTY")] == s["FILAS_CON_ERROR"]
        assert got[(t, "DETALLE_COLUMNAS")] == s["COLUMNAS_TOTALES"]
        assert got[(t, "ANALISIS_TECNICO")] == 1


def test_rewriting_a_table_replaces_its_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="store-")
    store = ReportStore(spark, out)
    for _ in range(2):
        audit.store_row_report(spark, sf0001, store, "VACANTES")
    got = counts(audit._section_counts(store, ["VACANTES"], row_mode=True))
    assert got[("VACANTES", "ANALISIS_TECNICO")] == 1
    assert got[("VACANTES", "CLEAN")] + got[("VACANTES", "DIRTY")] == spark.read.parquet(
        f"{sf0001}/vacantes.parquet").count()


def test_row_audit_equals_table_summary_and_resume_skips(spark, sf0001):
    out = tempfile.mkdtemp(prefix="audit-")
    store = audit.run_row_audit(spark, sf0001, out, resume=True)
    first = rows_of_spark(store.summaries().select(*table_summary(spark, sf0001).columns))
    assert compare(first, rows_of_spark(table_summary(spark, sf0001))) is None
    stamps = {r["TABLA"]: r["written_at"] for r in store.summaries().collect()}
    store = audit.run_row_audit(spark, sf0001, out, resume=True)
    assert {r["TABLA"]: r["written_at"] for r in store.summaries().collect()} == stamps
    for section in ("CATALOGO_TIPOS_DATOS", "TABLAS_VACIAS", "TABLAS_MASIVAS", "TABLAS_POCOS_REGISTROS"):
        assert store.read_master(section).columns  # always written, typed even when empty


def test_failing_table_is_recorded_and_others_go_on(spark, sf0001, monkeypatch):
    monkeypatch.setattr(audit, "_tables_to_audit", lambda *_: ["BROKEN", "VACANTES"])
    out = tempfile.mkdtemp(prefix="audit-fail-")
    schema = AuditedSchema(sources={"BROKEN": "no_such_table", "VACANTES": "vacantes"})
    store = audit.run_row_audit(spark, sf0001, out, resume=False, schema=schema)
    status = {r["TABLA"]: r["estado"] for r in store.latest_status().collect()}
    assert status == {"BROKEN": "ERROR", "VACANTES": "EXITOSO"}
    assert [r["TABLA"] for r in store.summaries().collect()] == ["VACANTES"]
    assert store.summaries().where(F.col("TABLA") == "BROKEN").count() == 0


def test_metadata_audit_equals_metadata_summary(spark, sf0001):
    from tablesift.plans.profiles import table_summary_metadata
    got = rows_of_spark(audit.audit_schema_metadata(spark, sf0001))
    assert compare(got, rows_of_spark(table_summary_metadata(spark, sf0001))) is None


def test_export_round_trip_keeps_values(spark, sf0001):
    from tablesift.plans.rows import column_profile
    got = rows_of_spark(audit.export_column_profiles(spark, sf0001))
    assert compare(got, rows_of_spark(column_profile(spark, sf0001))) is None
