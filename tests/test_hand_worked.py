"""Queries over a small made-up schema, against rows worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tablesift.plans import audit, catalog, master, profiles, rows
from tablesift.plans.settings import AuditedSchema
from tablesift.session import new_work_dir
from tablesift.sinks import reports as rp

DAY = datetime(2025, 1, 2)
REPORT = ("report_id long, TABLA string, modo string, TOTAL_FILAS_ORACLE long, PESO_ESTIMADO_MB double, "
          "FILAS_LIMPIAS long, FILAS_CON_ERROR long, COLUMNAS_TOTALES long, COLUMNAS_MUERTAS long, SENSIBLE string, "
          "INDICE_CALIDAD string, written_at timestamp_ntz")
COLUMNS = "report_id long, COLUMNA string, TIPO_ORACLE_PANDAS string, SUGERENCIA_POSTGRES string, SUGERENCIA_MONGODB string"

# Made-up rows for the test.
TABLES = {
    "oferentes": ("ID_OFERENTE long, NOMBRES string, NUMERO_DOCUMENTO string, EMAIL string", [
        (1, "Ana", "7", "ana@x.com"), (2, "Zoé", "8", "zoe@X.COM"), (2, "", None, "bad"), (3, None, "9", None)]),
    "vacantes": ("ID_EMPRESA long, CONSECUTIVO long, CARGO string", [
        (10, 1, "Cook"), (10, 2, None), (10, 2, "Chef?"), (None, 1, "Aide")]),
    "cursos": ("CODIGO long, TITULO string", [(1, "Uno"), (1, "Dos"), (2, None)]),
    "table_listing": ("line_no long, value string", [
        (1, "TABLE_NAME | X"), (2, "-----"), (3, "OFERENTES | 4"), (4, "ARCHIVO"), (5, "CURSOS"), (6, "")]),
    "dict_columns": ("owner string, table_name string, column_id int, column_name string, data_type string, "
                     "data_length int, nullable string", [
        ("EMPLEO", "OFERENTES", 1, "ID_OFERENTE", "NUMBER", 22, "N"), ("EMPLEO", "OFERENTES", 2, "PASO", "VARCHAR2(9)", 9, "Y"),
        ("EMPLEO", "DATOS", 1, "DOC_XML", "XMLTYPE", 1, "Y"), ("OTRO", "DATOS", 1, "N", "NUMBER", 22, "Y"),
        ("OTRO", "DATOS", 1, "N", "NUMBER", 22, "Y")]),
    "dict_constraints": ("owner string, constraint_name string, constraint_type string, table_name string, status string, "
                         "r_constraint_name string", [
        ("EMPLEO", "PK_O", "P", "OFERENTES", "ENABLED", None), ("EMPLEO", "PK_V", "P", "VACANTES", "ENABLED", None),
        ("ESCUELA", "PK_C", "P", "CURSOS", "ENABLED", None)]),
    "dict_cons_columns": ("owner string, constraint_name string, table_name string, column_name string, position int", [
        ("EMPLEO", "PK_O", "OFERENTES", "ID_OFERENTE", 1), ("EMPLEO", "PK_V", "VACANTES", "ID_EMPRESA", 1),
        ("EMPLEO", "PK_V", "VACANTES", "CONSECUTIVO", 2), ("ESCUELA", "PK_C", "CURSOS", "CODIGO", 1)]),
    "table_stats": ("owner string, table_name string, num_rows long, avg_row_len long, last_analyzed timestamp_ntz", [
        ("EMPLEO", "OFERENTES", 3, 1 << 20, DAY), ("EMPLEO", "ARCHIVO", 0, None, DAY)]),
    "sensitive_names": ("table_name string, category string", [("CURSOS", "x")]),
    "report_summary": (REPORT, [
        (1, "OFERENTES", "NORMAL", 4, 0.0, 4, 0, 4, 0, "NO", "100.00%", DAY),
        (2, "OFERENTES", "NORMAL", 4, 0.0, 0, 4, 4, 0, "NO", "0.00%", datetime(2025, 1, 3))]),
    "report_columns": (COLUMNS, [(2, "B", "object", "TEXT", "String"), (2, "A", "int64", "BIGINT", "NumberLong"),
                                 (1, "A", "bool", "BOOL", "Bool")]),
}


def store_tables(spark, changed=None):
    root = new_work_dir(spark, "hand-worked")
    for name, (schema, data) in (TABLES | (changed or {})).items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def root(spark):
    return store_tables(spark)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


EXPECTED = [
    (profiles.column_length_profile, [
        ("OFERENTES", "EMAIL", 3, 9, 7.0, 9, 0), ("OFERENTES", "NOMBRES", 0, 3, 2.0, 4, 1),
        ("OFERENTES", "NUMERO_DOCUMENTO", 1, 1, 1.0, 1, 0), ("VACANTES", "CARGO", 4, 5, 13 / 3, 5, 0)]),
    (profiles.stale_statistics, [("OFERENTES", 4, 3, DAY, 1), ("VACANTES", 4, None, None, None)]),
    (profiles.schema_drift, [
        ("OFERENTES", "EMAIL", False, True, None), ("OFERENTES", "ID_OFERENTE", True, True, 1),
        ("OFERENTES", "NOMBRES", False, True, None), ("OFERENTES", "NUMERO_DOCUMENTO", False, True, None),
        ("OFERENTES", "PASO", True, False, 2), ("VACANTES", "CARGO", False, True, None),
        ("VACANTES", "CONSECUTIVO", False, True, None), ("VACANTES", "ID_EMPRESA", False, True, None)]),
    (profiles.volume_findings, [("TABLAS_POCOS_REGISTROS", "OFERENTES", 3), ("TABLAS_VACIAS", "ARCHIVO", 0)]),
    (catalog.resume_pending_tables, [("ARCHIVO",), ("CURSOS",)]),
    (catalog.heavy_column_flags, [
        ("EMPLEO", "DATOS", "DOC_XML", True, True), ("EMPLEO", "OFERENTES", "ID_OFERENTE", False, False),
        ("EMPLEO", "OFERENTES", "PASO", False, False), ("OTRO", "DATOS", "N", False, False)]),
    (catalog.catalog_dictionary_diff, [
        ("ARCHIVO", True, False), ("CURSOS", True, False), ("DATOS", False, True)]),
    (catalog.migration_size_by_destination, [("MONGODB", 2, 0.0, 0), ("POSTGRESQL", 1, 3.0, 3)]),
    (catalog.declared_type_counts, [
        ("EMPLEO", "NUMBER", 1, 1), ("EMPLEO", "VARCHAR2", 1, 1), ("EMPLEO", "XMLTYPE", 1, 1), ("OTRO", "NUMBER", 1, 1)]),
    (catalog.integrity_summary, [
        ("CHECK", 0, "Validaciones de dominio de datos"),
        ("FOREIGN KEY (FK)", 0, "Relaciones de integridad referencial"),
        ("PRIMARY KEY (PK)", 1, "Identificadores únicos de tabla"), ("UNIQUE", 0, "Restricciones de unicidad")]),
    (master.empty_section_notice, [("OFERENTES", "CLEAN")]),
    (master.type_catalog, [("int64", "BIGINT", "NumberLong"), ("object", "TEXT", "String")]),
    (rows.rejection_reason_counts, [
        ("DUPLICADO_EN_PK_ID_OFERENTE", 2, 50.0), ("FORMATO_EMAIL_INVALIDO_EN_EMAIL", 1, 25.0),
        ("NULO_EN_CAMPO_OBLIGATORIO_NOMBRES", 1, 25.0), ("NULO_EN_CAMPO_OBLIGATORIO_NUMERO_DOCUMENTO", 1, 25.0)]),
    (rows.quality_by_employer, [(10, 3, 2, "33.33%"), (None, 1, 0, "100.00%")]),
    (rows.email_domain_profile, [("OFERENTES", "EMAIL", "x.com", 2, 2 / 3 * 100), ("OFERENTES", "EMAIL", None, 1, 1 / 3 * 100)]),
]


@pytest.mark.parametrize(("query", "expected"), EXPECTED, ids=[q.__name__ for q, _ in EXPECTED])
def test_hand_worked_rows(spark, root, query, expected):
    found = query(spark, root)
    if query is master.empty_section_notice:
        found = found.select("TABLA", "section")
    assert rows_of(found) == sorted(expected, key=str)


def test_size_from_data(spark):
    root = store_tables(spark, {
        "oferentes": ("ID long, T string, FOTO binary", [(1, "a" * (3 * (1 << 19) - 16), b"1234"), (None, None, None)]),
        "vacantes": ("ID long", [])})
    assert rows_of(rows.size_from_data(spark, root)) == [("OFERENTES", 1.5), ("VACANTES", 0.0)]


def test_sections_are_left_out_or_kept_when_empty(spark):
    root = store_tables(spark, {"report_summary": (REPORT, []), "report_columns": (COLUMNS, []),
                                "table_listing": ("line_no long, value string", []),
                                "table_stats": (TABLES["table_stats"][0], [])})
    for query in (master.general_inventory, master.type_catalog, catalog.integrity_summary, profiles.volume_findings):
        found = query(spark, root)
        assert found.columns and found.count() == 0


def test_another_schema_is_audited_from_its_settings(spark, root):
    settings = new_work_dir(spark, "settings")
    spark.createDataFrame([(json.dumps({"owner": "ESCUELA", "sources": {"CURSOS": "cursos"},
                                        "required": {"CURSOS": ["TITULO"]}}),)], "value string").coalesce(1).write.text(settings)
    path = spark.read.text(settings).inputFiles()[0].removeprefix("file://")
    store = audit.run_row_audit(spark, root, new_work_dir(spark, "audit"), schema=AuditedSchema.load(path))
    found = store.summaries().select("TABLA", "TOTAL_FILAS_ORACLE", "FILAS_LIMPIAS", "SENSIBLE", "INDICE_CALIDAD")
    assert rows_of(found) == [("CURSOS", 3, 0, "SI", "0.00%")]
    assert rows_of(store.read_rows("CURSOS", "DIRTY").select("TITULO", "REJECTION_REASON")) == [
        ("Dos", "DUPLICADO_EN_PK_CODIGO | "), ("Uno", "DUPLICADO_EN_PK_CODIGO | "),
        (None, "NULO_EN_CAMPO_OBLIGATORIO_TITULO | ")]
    assert {r["TABLA"]: r["PK"] for r in store.read_master(rp.MASTER_CONSTRAINTS).collect()} == {
        "CURSOS": "CODIGO", "ARCHIVO": "N/A", "OFERENTES": "N/A"}


def test_damaged_report_files_are_named(spark, root):
    store = rp.ReportStore(spark, new_work_dir(spark, "damaged"))
    for tabla in ("OFERENTES", "VACANTES"):
        audit.store_row_report(spark, root, store, tabla)
    assert store.damaged_files().count() == 0
    folder = store.path("columns", "TABLA=OFERENTES", f"run={store.committed_version('OFERENTES')}")
    file = spark.read.parquet(folder).inputFiles()[0].removeprefix("file://")
    with open(file, "wb") as out:
        out.write(b"deliberately damaged for the test")
    with open(file.replace("/part-", "/.part-") + ".crc", "wb") as out:
        out.write(b"")
    assert [(r["section"], r["file"].endswith(file)) for r in store.damaged_files().collect()] == [("columns", True)]
    assert {r["TABLA"] for r in store.column_details().collect()} == {"VACANTES"}
