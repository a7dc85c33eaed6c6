"""Row rules and cleansing on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesift.functions.text import scrub
from tablesift.operators import cleanse as cl
from tablesift.operators import profile as pf
from tablesift.operators import rules as ru

EDGE_SCHEMA = "ID long, NOMBRE string, CORREO string, FAX string, FOTO binary, OBSERVACION string"
# Made-up people and addresses for the test.
EDGE_ROWS = [
    (1, "Ana", "ana@example.com", None, b"x", "?"),
    (2, "Mu?oz", "m@example.com", None, b"x", "?"),
    (2, "Luis", None, None, b"x", "?"),
    (3, None, "bad", None, b"x", "?"),
    (4, "Eva\x07", "eva@example.com\n", None, b"x", "?"),
    (5, "Jos�", "j?@example.com", None, b"x", "?"),
    (None, "Sol", "sol@example.com\r", None, b"x", "?"),
    (None, "\x01", None, None, b"x", "?"),
]
EDGE_REASONS = {
    1: "",
    2: "DUPLICADO_EN_PK_ID | CARACTER_CORRUPTO_EN_NOMBRE | ",
    3: "DUPLICADO_EN_PK_ID | ",
    4: "NULO_EN_CAMPO_OBLIGATORIO_NOMBRE | FORMATO_EMAIL_INVALIDO_EN_CORREO | ",
    5: "",
    6: "CARACTER_CORRUPTO_EN_CORREO | FORMATO_EMAIL_INVALIDO_EN_CORREO | ",
    7: "DUPLICADO_EN_PK_ID | FORMATO_EMAIL_INVALIDO_EN_CORREO | ",
    8: "DUPLICADO_EN_PK_ID | ",
}
SETTINGS = ru.RuleSettings(key=("ID",), required=("NOMBRE",))


def edge_frame(spark):
    rows = [r + (i + 1,) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, EDGE_SCHEMA + ", ROWNUM int")


def annotate_edge(spark):
    # ROWNUM is a number column, so it takes part in no text rule.
    return ru.annotate(cl.cleanse(edge_frame(spark)), SETTINGS)


def test_reasons_follow_rule_order(spark):
    got = {r["ROWNUM"]: r["REJECTION_REASON"] for r in annotate_edge(spark).collect()}
    assert got == EDGE_REASONS


def test_cleansing_drops_heavy_masks_binary_and_scrubs(spark):
    c = cl.cleanse(edge_frame(spark).drop("ROWNUM"))
    assert cl.visible_columns(c) == ["ID", "NOMBRE", "CORREO", "FAX", "FOTO"]
    rows = c.orderBy(F.col("NOMBRE").asc_nulls_first()).collect()
    assert all(r["FOTO"] is None for r in rows)
    assert all(r["__present__FOTO"] for r in rows)
    names = sorted([r["NOMBRE"] for r in rows if r["NOMBRE"] is not None])
    assert "" in names and "Eva" in names and "Jos" in names


def test_summary_of_edge_table(spark):
    c = cl.cleanse(edge_frame(spark).drop("ROWNUM"))
    joined, flags = ru.flagged(c, SETTINGS)
    m = pf.row_mode_metrics(joined, ru.dirty_column(flags))
    s = pf.summary_row(c, m, "T").collect()[0]
    assert (s["TOTAL_FILAS_ORACLE"], s["FILAS_LIMPIAS"], s["FILAS_CON_ERROR"]) == (8, 2, 6)
    assert s["INDICE_CALIDAD"] == "25.00%"
    assert s["COLUMNAS_TOTALES"] == 5
    assert s["COLUMNAS_MUERTAS"] == 1  # FAX only: FOTO had bytes before masking
    detail = {r["COLUMNA"]: r for r in pf.column_detail_rows(c, pf.row_mode_metrics(c), "T").collect()}
    assert detail["ID"]["TIPO_ORACLE_PANDAS"] == "float64"
    assert detail["FAX"]["ESTADO_COLUMNA"] == "MUERTA (BORRAR)"
    assert detail["FOTO"]["ESTADO_COLUMNA"] == "ACTIVA"


def test_clean_and_dirty_split_is_a_partition(spark):
    a = annotate_edge(spark)
    clean = ru.clean_rows(a)
    dirty = ru.dirty_rows(a)
    assert ru.REASON_COLUMN not in clean.columns
    assert clean.count() + dirty.count() == a.count()
    assert clean.unionByName(dirty.drop(ru.REASON_COLUMN)).exceptAll(a.drop(ru.REASON_COLUMN)).count() == 0


def test_composite_key_tests_whole_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (1, 1, "d"), (None, 5, "e"), (None, 5, "f")],
        "E long, C long, X string")
    a = ru.annotate(cl.cleanse(df), ru.RuleSettings(key=("E", "C")))
    got = sorted((r["X"], r["REJECTION_REASON"]) for r in a.collect())
    token = "DUPLICADO_EN_PK_E,C | "
    assert got == [("a", token), ("b", ""), ("c", ""), ("d", token), ("e", token), ("f", token)]


def test_nan_in_required_float_column_counts_as_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5), (3, None)], "ID long, V double")
    a = ru.annotate(cl.cleanse(df), ru.RuleSettings(required=("V",)))
    got = {r["ID"]: r["REJECTION_REASON"] for r in a.collect()}
    assert got == {1: "NULO_EN_CAMPO_OBLIGATORIO_V | ", 2: "", 3: "NULO_EN_CAMPO_OBLIGATORIO_V | "}


def test_email_pattern_edges(spark):
    # Made-up addresses for the test.
    values = {"a@b.co": False, "a@b.co\n": False, "a@b.co\r": True, "a@b.co ": True, "A@B.CO": False,
              "ñ@b.co": True, "a@@b.co": True, "a@b": True, "a@b.c": True, "a@b.co\n\n": True}
    df = spark.createDataFrame([(k,) for k in values], "EMAIL string")
    got = {r["EMAIL"]: r["bad"] for r in df.select("EMAIL", ru.is_invalid_email(F.col("EMAIL")).alias("bad")).collect()}
    assert got == values


def test_numeric_email_named_column_always_fails(spark):
    df = spark.createDataFrame([(1, 123), (2, None)], "ID long, CORREO_ID long")
    a = ru.annotate(cl.cleanse(df), ru.RuleSettings())
    got = {r["ID"]: r["REJECTION_REASON"] for r in a.collect()}
    assert got == {1: "FORMATO_EMAIL_INVALIDO_EN_CORREO_ID | ", 2: ""}


def test_reason_column_name_clash_is_an_error(spark):
    df = spark.createDataFrame([(1, "x")], "ID long, REJECTION_REASON string")
    try:
        cl.cleanse(df)
    except ValueError:
        return
    raise AssertionError("expected a clash error")


def test_all_heavy_columns_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "DESCRIPCION_LARGA string")
    try:
        cl.cleanse(df)
    except ValueError:
        return
    raise AssertionError("expected an error for a table with only heavy columns")


def test_dates_become_fixed_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(9999, 12, 31), dt.datetime(1900, 1, 1, 0, 0, 0, 999999), dt.date(2024, 2, 29))],
        "A timestamp_ntz, B timestamp_ntz, C date")
    r = cl.normalize_types(df).collect()[0]
    assert (r["A"], r["B"], r["C"]) == ("9999-12-31 00:00:00", "1900-01-01 00:00:00", "2024-02-29 00:00:00")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x2FF) | st.just("�"),
                        max_size=12), min_size=1, max_size=8))
def test_scrub_is_idempotent_and_keeps_other_characters(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = [r[0] for r in df.select(scrub(F.col("s"))).collect()]
    twice = [r[0] for r in df.select(scrub(scrub(F.col("s")))).collect()]
    assert once == twice
    banned = set(range(0, 9)) | {11, 12} | set(range(14, 32)) | {0xFFFD}
    assert once == ["".join(ch for ch in v if ord(ch) not in banned) for v in values]
