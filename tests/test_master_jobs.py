"""Master-report jobs: section counts against the queries they are built
from, recovery rules, and the file manifest against hashes computed here."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesift.operators import master as ms
from tablesift.plans import audit, catalog, logs, master, profiles
from tablesift.sources.tables import read_table


def section_counts(df):
    return {r["section"]: r["rows"] for r in df.collect()}


def by_list(df):
    return {r["lista"]: r["n"] for r in df.groupBy("lista").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_row_mode_master_report(spark, sf001):
    got = section_counts(audit.consolidate_master_report(spark, sf001))
    summary = read_table(spark, sf001, "report_summary")
    normal = ms.latest_reports(summary).where(F.col("modo") == "NORMAL").count()
    assert got["INVENTARIO_GENERAL"] == normal
    assert got["CATALOGO_TIPOS_DATOS"] == master.type_catalog(spark, sf001).count()
    assert got["DETALLE_CONSTRAINTS"] == catalog.constraint_detail(spark, sf001).count()
    assert got["RESUMEN_INTEGRIDAD"] == 4
    lists = by_list(profiles.volume_findings(spark, sf001).join(
        catalog.catalog_names(spark, sf001).withColumnRenamed("TABLA", "nombre"), "nombre", "left_semi"))
    for lista in ("TABLAS_VACIAS", "TABLAS_MASIVAS", "TABLAS_POCOS_REGISTROS"):
        assert got[lista] == lists.get(lista, 0)


def test_mixed_master_report(spark, sf001):
    got = section_counts(audit.consolidate_master_report_mixed(spark, sf001))
    assert got["INVENTARIO_GENERAL"] == master.general_inventory(spark, sf001).count()
    assert got["CATALOGO_TIPOS_DATOS"] == master.type_catalog_mixed(spark, sf001).count()


def test_rebuild_from_logs(spark, sf001):
    got = section_counts(audit.rebuild_report_from_logs(spark, sf001))
    summary = read_table(spark, sf001, "report_summary")
    before = summary.where(F.col("written_at") < F.lit(audit.RECOVERY_CUTOFF).cast("timestamp_ntz"))
    assert got["INVENTARIO_GENERAL"] == before.select("TABLA").distinct().count()
    assert got["CATALOGO_TIPOS_DATOS"] == ms.type_catalog_mixed(before, read_table(spark, sf001, "report_columns")).count()
    assert "DETALLE_CONSTRAINTS" not in got
    lists = by_list(logs.log_volume_findings(spark, sf001))
    for lista in ("TABLAS_VACIAS", "TABLAS_MASIVAS", "TABLAS_POCOS_REGISTROS"):
        assert got[lista] == lists.get(lista, 0)


def test_rebuild_stops_when_no_report_qualifies(spark, sf001):
    with pytest.raises(ValueError):
        audit.rebuild_master_report(spark, sf001, tempfile.mkdtemp(prefix="rebuild-"), cutoff="1900-01-01 00:00:00")


def test_manifest_digests_match_the_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="manifest-")
    spark.range(0, 1000).write.mode("overwrite").parquet(os.path.join(folder, "a"))
    with open(os.path.join(folder, "note.txt"), "w", encoding="utf-8") as fh:
        fh.write("made-up report text for the test\n")
    got = {r["path"]: (r["bytes"], r["sha256"]) for r in audit.file_manifest(spark, folder).collect()}
    expected = {}
    for dirpath, _, files in os.walk(folder):
        for name in files:
            if name.startswith((".", "_")):
                continue
            full = os.path.join(dirpath, name)
            data = open(full, "rb").read()
            expected[os.path.relpath(full, folder)] = (len(data), hashlib.sha256(data).hexdigest())
    assert got == expected
