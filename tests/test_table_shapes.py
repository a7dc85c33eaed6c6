"""Audits of unusual table shapes: wide, all clean, all dirty, empty."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tablesift.operators import cleanse as cl
from tablesift.operators import profile as pf
from tablesift.operators import rules as ru
from tablesift.plans import audit
from tablesift.sinks.reports import ReportStore


def summary_of(df, settings):
    c = cl.cleanse(df)
    joined, flags = ru.flagged(c, settings)
    return pf.summary_row(c, pf.row_mode_metrics(joined, ru.dirty_column(flags)), "T").collect()[0]


def test_wide_table_profiles_every_column(spark):
    n = 120
    cols = [F.when(F.col("id") % (i + 2) == 0, F.lit(None)).otherwise(F.col("id")).alias(f"C{i:03d}") for i in range(n)]
    df = spark.range(0, 500).select(F.col("id").alias("ID"), *cols)
    detail = {r["COLUMNA"]: r["CANTIDAD_NULOS"] for r in
              pf.column_detail_rows(cl.cleanse(df), pf.row_mode_metrics(cl.cleanse(df)), "T").collect()}
    assert len(detail) == n + 1
    for i in range(n):
        assert detail[f"C{i:03d}"] == len([x for x in range(500) if x % (i + 2) == 0])
    s = summary_of(df, ru.RuleSettings(key=("ID",)))
    assert (s["TOTAL_FILAS_ORACLE"], s["FILAS_CON_ERROR"], s["COLUMNAS_TOTALES"]) == (500, 0, n + 1)


def test_all_clean_and_all_dirty(spark):
    # Made-up values for the test.
    clean = spark.createDataFrame([(i, f"name{i}") for i in range(10)], "ID long, NOMBRE string")
    s = summary_of(clean, ru.RuleSettings(key=("ID",), required=("NOMBRE",)))
    assert (s["FILAS_LIMPIAS"], s["FILAS_CON_ERROR"], s["INDICE_CALIDAD"]) == (10, 0, "100.00%")
    dirty = spark.createDataFrame([(1, "a?"), (1, None)], "ID long, NOMBRE string")
    s = summary_of(dirty, ru.RuleSettings(key=("ID",), required=("NOMBRE",)))
    assert (s["FILAS_LIMPIAS"], s["FILAS_CON_ERROR"], s["INDICE_CALIDAD"]) == (0, 2, "0.00%")


def test_empty_table_report_is_stored_typed(spark, monkeypatch):
    from tablesift.sources import tables
    folder = tempfile.mkdtemp(prefix="empty-src-")
    spark.createDataFrame([], "ID_EMPRESA long, CONSECUTIVO long, CARGO string, FOTO binary").write.parquet(
        f"{folder}/vacantes.parquet")
    for name in ("dict_constraints", "dict_cons_columns", "sensitive_names"):
        spark.read.parquet(f"{_data(spark)}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    monkeypatch.setitem(tables.SOURCE_TABLES, "VACANTES", "vacantes")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="empty-store-"))
    audit.store_row_report(spark, folder, store, "VACANTES")
    counts = {(r["TABLA"], r["section"]): r["rows"] for r in audit._section_counts(store, ["VACANTES"], True).collect()}
    assert counts[("VACANTES", "CLEAN")] == 0 and counts[("VACANTES", "DIRTY")] == 0
    assert counts[("VACANTES", "ANALISIS_TECNICO")] == 1
    assert "CARGO" in store.read_rows("VACANTES", "CLEAN").columns
    vol = store.read_section("volume", "TABLA string, registros bigint, clase string").collect()[0]
    assert (vol["registros"], vol["clase"]) == (0, "VACIA")
    assert sorted(r["section"] for r in store.notices().collect()) == ["CLEAN", "DIRTY"]


def _data(spark):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
