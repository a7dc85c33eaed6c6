"""Getting rows ready for the target database, on small made-up tables."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablesift.operators import declared as dc
from tablesift.operators import versions as vs
from tablesift.operators.frames import mark_possible
from tablesift.operators.references import orphan_rows
from tablesift.operators.repairs import suggest_repairs, text_values
from tablesift.plans import audit
from tablesift.session import new_work_dir
from tablesift.sources.tables import read_table

OLD, NEW = datetime(2025, 1, 1), datetime(2025, 2, 1)
NAN = float("nan")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_the_newest_version_of_each_key_is_kept(spark):
    rows = [
        (1, OLD, NEW, "only", 1.0),
        (2, OLD, None, "old", 1.0), (2, NEW, OLD, "new", NAN), (2, NEW, OLD, "new", NAN),  # copies are one version
        (3, NEW, OLD, "a", 1.0), (3, NEW, OLD, None, 1.0), (3, OLD, NEW, "c", 1.0),  # two newest versions
        (4, None, None, "no dates", None), (4, None, OLD, "some date", None),
        (5, NEW, None, None, 1.0), (5, NEW, None, "x", None),  # the same values in other columns
        (None, NEW, NEW, "no key", 1.0)]
    df = spark.createDataFrame(rows, "id long, changed timestamp_ntz, made timestamp_ntz, name string, pay double")
    out = new_work_dir(spark, "versions")
    vs.write_versions(spark, df.repartition(5), "id", ["changed", "made"], out)
    names = lambda state: rows_of(vs.read_versions(spark, df, out, state).select("id", "name"))
    assert names(vs.CURRENT) == [(1, "only"), (2, "new"), (4, "some date")]
    assert names(vs.SUPERSEDED) == [(2, "old"), (4, "no dates")]
    assert names(vs.UNRESOLVED) == [(3, "a"), (3, "c"), (3, None), (5, "x"), (5, None), (None, "no key")]
    kept = vs.read_versions(spark, df, out, vs.CURRENT)
    again = new_work_dir(spark, "versions")
    vs.write_versions(spark, kept, "id", ["changed", "made"], again)
    assert str(rows_of(vs.read_versions(spark, kept, again, vs.CURRENT))) == str(rows_of(kept))  # as text, NaN equals NaN
    empty = new_work_dir(spark, "versions")
    vs.write_versions(spark, df.limit(0), "id", ["changed", "made"], empty)
    assert vs.read_versions(spark, df, empty, vs.CURRENT).count() == 0


def test_rows_with_other_keys_need_not_travel(spark):
    df, keys = spark.range(20_000).withColumn("a b", F.lit("x")), spark.range(0, 20_000, 100).select(F.xxhash64("id"))
    marked = mark_possible(df, F.xxhash64("id"), keys, "mark")
    assert marked.columns == ["id", "a b", "mark"] and marked.count() == 20_000
    found = {r["id"] for r in marked.where("mark").collect()}
    assert {*range(0, 20_000, 100)} <= found and len(found) < 3000
    assert mark_possible(df, F.xxhash64("id"), keys.limit(0), "mark").where("mark").isEmpty()


def test_repairs_equal_brute_force(spark):
    letters = ["N", "Ñ", "?", "É", "😀", "日"]
    values = ["".join(v) for v in itertools.product(letters, repeat=3)] + ["MU?OZ", "MUÑOZ", "PERE?", "PEREZ", "?", "", None]
    values += ["MUÑOZ", "ÑÑÑ", "???", "L1\n?", "L1\nÉ"]
    df = spark.createDataFrame([(v, "x") for v in values], "name string, valor string")
    found = {r["valor"]: (r["filas"], r["candidatos"], r["sugerencia"])
             for r in suggest_repairs(text_values(df, ["name", "valor"])).collect()}
    wide = lambda c: ord(c) > 127 and unicodedata.category(c)[0] == "L"
    texts, want = [v for v in values if v is not None], {}
    for broken in {v for v in texts if "?" in v}:
        fits = [v for v in texts if "?" not in v and len(v) == len(broken)
                and all(a == b or (a == "?" and wide(b)) for a, b in zip(broken, v, strict=True))]
        if fits:
            want[broken] = (texts.count(broken), len(set(fits)), min(fits, key=lambda v: (-fits.count(v), v)))
    assert found == want and found["MU?OZ"] == (1, 1, "MUÑOZ") and "PERE?" not in found


def test_declared_rules_count_breaking_rows(spark):
    dictionary = spark.createDataFrame(
        [("T", "id", "NUMBER", 22, "N"), ("T", "code", "varchar2(4)", 4, "Y"), ("T", "code", "VARCHAR2(2)", 2, "N"),
         ("T", "gone", "CHAR(1)", 1, "N"), ("T", "note", "CLOB", 1, "Y")],
        "table_name string, column_name string, data_type string, data_length int, nullable string")
    keys = spark.createDataFrame(
        [("T", "PK", "P", "id"), ("T", "PK", "P", "code"), ("T", "UQ", "U", "code"), ("T", "LOST", "U", "gone"),
         ("T", "LOST", "U", "id"), ("T", "CK", "C", "id")],
        "table_name string, constraint_name string, constraint_type string, column_name string")
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "é", "long"), (2, "éa", ""), (None, "a", None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "id long, code string, note string")
    rules = dc.declared_rules(dictionary, keys, ["T", "UNKNOWN"])
    assert rows_of(dc.rule_breaks(df, "T", rules["T"])) == [
        ("T", "LENGTH", "code", 1), ("T", "NOT NULL", "code", 2), ("T", "NOT NULL", "id", 3),
        ("T", "PRIMARY KEY", "PK", 5), ("T", "UNIQUE", "UQ", 3)]
    assert {r[3] for r in rows_of(dc.rule_breaks(df.limit(0), "T", rules["T"]))} == {0}
    assert dc.rule_breaks(df, "UNKNOWN", rules["UNKNOWN"]).count() == 0


def test_orphans_are_rows_with_an_unknown_reference(spark):
    rows = spark.createDataFrame([(1, 10), (2, 11), (2, 11), (3, None), (4, 12)], "id long, place long")
    known = spark.createDataFrame([(10, "a"), (10, "b"), (None, "c")], "place long, name string")
    assert rows_of(orphan_rows(rows, "place", known, "place")) == [(2, 11), (2, 11), (4, 12)]
    assert orphan_rows(rows, "place", known.limit(0), "place").count() == 4


HEAVY = ("DESCRIPCION", "COMENTARIO", "OBSERVACION", "XML", "DATA", "IMG", "FILE")
ADDRESS = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?")


def dirty_rows_by_hand(df, key, required):
    """Dirty rows of a table, counted row by row in Python."""
    kept = [c for c in df.columns if not any(word in c.upper() for word in HEAVY)]
    rows = [r.asDict() for r in df.collect()]
    keys = [tuple(r[c] for c in key) for r in rows]
    held = Counter(keys)
    clean = lambda v: re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffd]", "", v) if isinstance(v, str) else v
    mail = [c for c in kept if "EMAIL" in c.upper() or "CORREO" in c.upper()]
    return sum(held[k] > 1 or any(r[c] is None for c in required) or any(isinstance(r[c], str) and "?" in r[c] for c in kept)
               or any(r[c] is not None and not ADDRESS.fullmatch(str(clean(r[c]))) for c in mail)
               for r, k in zip(rows, keys, strict=True))


def test_a_schema_given_by_settings_is_audited_whole(spark, sf0001):
    schema = audit.ORDERS_AND_TEXTS
    found = {r["TABLA"]: r for r in audit.audit_other_schema(spark, sf0001).collect()}
    assert set(found) == set(schema.sources)
    for tabla in schema.sources:
        df, row = read_table(spark, sf0001, tabla), found[tabla]
        assert row["FILAS_CON_ERROR"] == dirty_rows_by_hand(df, schema.keys[tabla], schema.required[tabla])
        assert row["FILAS_LIMPIAS"] + row["FILAS_CON_ERROR"] == row["TOTAL_FILAS_ORACLE"] == df.count()


def test_a_missing_table_is_recorded_as_failed(spark, sf0001):
    schema = audit.AuditedSchema(owner=None, sources={"nation": "nation", "absent": "absent"}, keys={}, required={})
    store = audit.run_row_audit(spark, sf0001, new_work_dir(spark, "audit"), schema=schema)
    status = {r["TABLA"]: r for r in store.latest_status().collect()}
    assert status["nation"]["estado"] == "EXITOSO" and status["nation"]["mensaje"] is None
    assert status["absent"]["estado"] == "ERROR" and "absent" in status["absent"]["mensaje"]
    assert rows_of(store.read_master("DETALLE_CONSTRAINTS").select("TABLA", "PK")) == [("absent", "N/A"), ("nation", "N/A")]
    assert store.statuses().select(F.count_distinct("run_id"), F.count_distinct("status_id")).first()[:] == (1, 2)


def test_a_clashing_column_name_is_refused(spark):
    with pytest.raises(ValueError, match=vs.STATE):
        vs.version_states(spark.createDataFrame([(1, 2)], f"id long, {vs.STATE} long"), "id", ["id"])
