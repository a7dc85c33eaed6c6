"""Properties that must hold whatever the data layout or run history."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tablesift.operators import cleanse as cl
from tablesift.operators import rules as ru
from tablesift.plans import audit
from tablesift.plans.profiles import column_profile_metadata
from tablesift.plans.rows import SUMMARY_COLUMNS, column_profile, row_audit
from tablesift.plans.settings import rule_settings
from tablesift.sources.tables import read_table
from tests.sqlcompare import compare, rows_of_spark


def test_repartitioning_changes_nothing(spark, sf001):
    raw = read_table(spark, sf001, "oferentes")
    settings = rule_settings(spark, sf001, "OFERENTES")
    base = rows_of_spark(cl.drop_hidden(ru.annotate(cl.cleanse(raw), settings)))
    for layout in (raw.repartition(11), raw.repartition(3, "ID_MUNICIPIO"), raw.coalesce(1)):
        got = rows_of_spark(cl.drop_hidden(ru.annotate(cl.cleanse(layout), settings)))
        assert compare(got, base) is None


def test_both_modes_agree_on_null_counts(spark, sf001):
    rows_mode = {(r["TABLA"], r["COLUMNA"]): (r["CANTIDAD_NULOS"], r["TIPO_ORACLE_PANDAS"])
                 for r in column_profile(spark, sf001).collect()}
    meta = {(r["TABLA"], r["COLUMNA"]): r["CANTIDAD_NULOS"] for r in column_profile_metadata(spark, sf001).collect()}
    assert rows_mode
    for key, (n, label) in rows_mode.items():
        if label == "float64" and key in meta:
            assert n >= meta[key]  # row mode also counts NaN
        elif key in meta:
            assert n == meta[key], key


def test_resumed_run_equals_fresh_run(spark, sf0001, monkeypatch):
    fresh = audit.run_row_audit(spark, sf0001, tempfile.mkdtemp(prefix="fresh-"), resume=False)
    out = tempfile.mkdtemp(prefix="resumed-")
    pending = audit._tables_to_audit
    with monkeypatch.context() as stopped:  # a run stopped after its first table
        stopped.setattr(audit, "_tables_to_audit", lambda *args: pending(*args)[:1])
        audit.run_row_audit(spark, sf0001, out, resume=True)
    resumed = audit.run_row_audit(spark, sf0001, out, resume=True)
    assert compare(rows_of_spark(resumed.summaries().select(*SUMMARY_COLUMNS)),
                   rows_of_spark(fresh.summaries().select(*SUMMARY_COLUMNS))) is None
    for section in ("CATALOGO_TIPOS_DATOS", "DETALLE_CONSTRAINTS", "TABLAS_VACIAS", "TABLAS_MASIVAS"):
        assert compare(rows_of_spark(resumed.read_master(section)), rows_of_spark(fresh.read_master(section))) is None


def test_clean_plus_dirty_is_the_input(spark, sf001):
    a = row_audit(spark, sf001, "VACANTES").annotated
    visible = cl.drop_hidden(a)
    clean = ru.clean_rows(visible)
    dirty = ru.dirty_rows(visible).drop(ru.REASON_COLUMN)
    both = rows_of_spark(clean.unionByName(dirty))
    assert compare(both, rows_of_spark(visible.drop(ru.REASON_COLUMN))) is None
    assert ru.dirty_rows(visible).where(~F.col(ru.REASON_COLUMN).endswith(" | ")).count() == 0
