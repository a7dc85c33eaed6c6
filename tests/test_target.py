"""Planning a migration, on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablesift.operators import load_order as order
from tablesift.operators import references
from tablesift.operators.definitions import table_definitions, write_script
from tablesift.operators.load_order import declared_references, load_order
from tablesift.operators.migrated import changed_keys
from tablesift.session import new_work_dir

NAN = float("nan")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_changed_keys_are_found(spark):
    schema = "id long, name string, pay double, photo binary, side int"
    same = [(1, "a", NAN, b"x", 1), (None, None, None, None, 1), (2, "twice", 0.0, b"", 1), (2, "twice", 0.0, b"", 1)]
    source = [*same, (3, "a ", 1.0, None, 1), (4, "gone", 1.0, None, 1), (5, "once", 1.0, None, 1),
              (6, "a", 1.0, None, 1), (6, "b", 2.0, None, 1), (7, "a", None, b"", 1), (7, "a", None, b"", 1), (7, "b", None, b"", 1)]
    copy = [*same[::-1], (3, "a", 1.0, b"", 1), (-4, "gone", 1.0, None, 1), (5, "once", 1.0, None, 1), (5, "once", 1.0, None, 1),
            (6, "a", 2.0, None, 1), (6, "b", 1.0, None, 1), (7, "a", None, b"", 1), (7, "b", None, b"", 1), (7, "b", None, b"", 1)]
    left, right = spark.createDataFrame(source, schema), spark.createDataFrame(copy, schema)
    assert rows_of(changed_keys(left, right, ["id"])) == [
        (-4, 0, 1, None), (3, 1, 1, ["name", "photo"]), (4, 1, 0, None), (5, 1, 2, None), (6, 2, 2, []), (7, 3, 3, ["name"])]
    assert changed_keys(left, left.repartition(3), ["id"]).isEmpty()
    assert changed_keys(left, left.limit(0), ["id", "name"]).count() == left.select("id", "name").distinct().count()
    with pytest.raises(ValueError, match="pay"):
        changed_keys(left, right.withColumn("pay", F.col("pay").cast("string")), ["id"])


def test_references_that_the_data_keeps(spark, monkeypatch):
    towns = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, `the name` string")
    people = spark.createDataFrame([(1, 2, "a", None), (2, 2, "1", None), (4, None, "a", None)],
                                   "id long, town long, code string, never string")
    tables = {"towns": towns, "people": people, "empty": towns.limit(0), "other": spark.range(2).select(F.lit(0.5).alias("x"))}
    want = [("people", "town", "people", "id", 1, 1 / 3, True), ("people", "town", "towns", "id", 1, 1 / 3, False)]
    assert rows_of(references.suggest_references(tables)) == want
    monkeypatch.setattr(references, "WORD", 2)  # sets of columns that need several numbers
    assert rows_of(references.suggest_references(tables | {"people": people.union(people.limit(0))})) == want
    names = spark.createDataFrame([("a", 1), ("a", 3)], "town string, id smallint")
    assert rows_of(references.suggest_references({"towns": towns, "names": names})) == [
        ("names", "id", "towns", "id", 2, 2 / 3, True), ("names", "town", "towns", "the name", 1, 1 / 3, True)]
    assert references.suggest_references({"other": tables["other"]}).isEmpty()


def test_paths_skip_tables_that_none_references(spark, monkeypatch):
    paths, seen = order._paths, []
    monkeypatch.setattr(order, "_paths", lambda links, *more, **named: seen.append(links.count()) or paths(links, *more, **named))
    refs = [("b", "a"), ("c", "b")] + [(f"t{i}", "abc"[i % 3]) for i in range(90)]
    tables = spark.createDataFrame([(t,) for t in [*"abc", *[f"t{i}" for i in range(90)]]], "TABLA string")
    found = {r["TABLA"]: r["nivel"] for r in load_order(tables, spark.createDataFrame(refs, "TABLA string, TABLA_REF string")).collect()}
    assert found == {"a": 0, "b": 1, "c": 2} | {f"t{i}": i % 3 + 1 for i in range(90)}
    assert seen == [2, 2]


def test_load_order_with_circles(spark):
    refs = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("a", "d"), ("d", "d"), ("a", "b"), ("e", "a"), ("x", "y"), ("y", "x"),
            ("d", "unknown")]
    tables = spark.createDataFrame([(t,) for t in "abcdexyz"], "TABLA string")
    found = rows_of(load_order(tables, spark.createDataFrame(refs, "TABLA string, TABLA_REF string")))
    assert found == [("a", 2, "a"), ("b", 1, "b"), ("c", 1, "b"), ("d", 0, "d"), ("e", 3, "e"), ("x", 0, "x"), ("y", 0, "x"),
                     ("z", 0, "z")]
    chain = [(f"t{i:02}", f"t{i - 1:02}") for i in range(1, 20)]
    tables = spark.createDataFrame([(f"t{i:02}",) for i in range(20)], "TABLA string")
    found = load_order(tables, spark.createDataFrame(chain, "TABLA string, TABLA_REF string"))
    assert [r["nivel"] for r in found.orderBy("TABLA").collect()] == list(range(20))
    declared = spark.createDataFrame([("PK_A", "P", "A", None), ("FK_B", "R", "B", "PK_A"), ("FK_C", "R", "C", "PK_LOST")],
                                     "constraint_name string, constraint_type string, table_name string, r_constraint_name string")
    assert rows_of(declared_references(declared)) == [("B", "A")]


def test_definitions_of_target_tables(spark):
    dictionary = spark.createDataFrame(
        [("T", 2, 'the "x"', "CHAR(4)", 4, "Y"), ("T", 1, "id", "NUMBER(5)", 22, "N"), ("T", 1, "id", "NUMBER(5)", 22, "N"),
         ("T", 3, "id", "CLOB", 9, "Y"), ("U", 1, "only", "DATE", 7, None)],
        "table_name string, column_id int, column_name string, data_type string, data_length int, nullable string")
    keys = spark.createDataFrame(
        [("T", "PK", "P", "id", 2), ("T", "PK", "P", 'the "x"', 1), ("T", "U2", "U", "id", 1), ("T", "U1", "U", 'the "x"', 1),
         ("T", "LOST", "U", "gone", 1), ("U", "PK_U", "P", "gone", 1)],
        "table_name string, constraint_name string, constraint_type string, column_name string, position int")
    names = spark.createDataFrame([("T",), ("U",), ("NO_COLUMNS",)], "TABLA string")
    found = table_definitions(names, dictionary, keys)
    assert rows_of(found) == [
        ("T", 'CREATE TABLE "T" ("id" NUMERIC NOT NULL, "the ""x""" CHAR(4), PRIMARY KEY ("the ""x""", "id"), '
              'UNIQUE ("the ""x"""), UNIQUE ("id"))'),
        ("U", 'CREATE TABLE "U" ("only" TIMESTAMP)')]
    out = new_work_dir(spark, "script")
    write_script(found, out)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == sorted(r["definicion"] + ";" for r in found.collect())
