"""Profiles, rounding, type inference and volume classes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesift.functions.numbers import percent_text, round2
from tablesift.functions.typemap import declared_mongodb, declared_postgres
from tablesift.operators import profile as pf


def test_percent_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 5), (5, 5), (1, 8), (3, 8)], "p long, t long")
    got = [r[0] for r in df.select(percent_text(F.col("p"), F.col("t"))).collect()]
    assert got == ["3.12%", "33.33%", "66.67%", "0.00%", "100.00%", "12.50%", "37.50%"]


def test_size_from_stats_example(spark):
    df = spark.createDataFrame([(120, 2_000_000), (None, 10), (10, None)], "a long, n long")
    got = [r[0] for r in df.select(pf.size_from_stats(F.col("a"), F.col("n"))).collect()]
    assert got == [228.88, 0.0, 0.0]


def test_round2_matches_correct_rounding(spark):
    xs = [2.675, 0.125, 1.005, 2.5, 0.0049999, 1234567.895]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [float(f"{x:.2f}") for x in xs]


def test_volume_class_boundaries(spark):
    counts = [0, 1, 99, 100, 1_000_000, 1_000_001]
    df = spark.createDataFrame([(c,) for c in counts], "n long")
    got = [r[0] for r in df.select(pf.volume_class(F.col("n"))).collect()]
    assert got == ["VACIA", "POCOS_REGISTROS", "POCOS_REGISTROS", "NORMAL", "NORMAL", "MASIVA"]


def test_declared_type_mapping(spark):
    types = ["NUMBER", "varchar2(30)", "TIMESTAMP(6) WITH TIME ZONE", "LONG RAW", "XMLTYPE",
             "INTERVAL DAY(2) TO SECOND(6)", "BLOB", "CHAR(1)", "BINARY_DOUBLE", "INTEGER", "CLOB"]
    df = spark.createDataFrame([(t,) for t in types], "t string")
    got = [(r[0], r[1]) for r in df.select(declared_postgres(F.col("t")), declared_mongodb(F.col("t"))).collect()]
    assert got == [("NUMERIC", "NumberLong / Decimal128"), ("VARCHAR", "String"), ("TIMESTAMP", "ISODate"),
                   ("VARCHAR", "String"), ("VARCHAR", "String"), ("VARCHAR", "String"), ("BYTEA", "BinData"),
                   ("CHAR", "String"), ("NUMERIC", "Decimal128"), ("BIGINT", "NumberLong"), ("TEXT", "String")]


def test_inferred_types(spark):
    df = spark.createDataFrame([(1, 1, None, 1.0, True, None, "a"), (2, None, None, 2.0, True, None, "b")],
                               "A long, B long, C long, D double, E boolean, F boolean, G string")
    detail = {r["COLUMNA"]: (r["TIPO_ORACLE_PANDAS"], r["SUGERENCIA_POSTGRES"])
              for r in pf.column_detail_rows(df, pf.row_mode_metrics(df), "T").collect()}
    assert detail == {"A": ("int64", "BIGINT"), "B": ("float64", "NUMERIC"), "C": ("object", "TEXT / VARCHAR"),
                      "D": ("float64", "NUMERIC"), "E": ("bool", "VARCHAR"), "F": ("object", "TEXT / VARCHAR"),
                      "G": ("object", "TEXT / VARCHAR")}


def test_duplicate_key_groups_move_no_cells(spark, capsys):
    df = spark.createDataFrame([(1, "a", [None, "x"]), (1, "a", ["x", None]), (2, "b", None)], "K long, note string, tags array<string>")
    found = pf.duplicate_key_groups(df, "K")
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2)]
    found.explain("formatted")
    moved = [step.split("Arguments")[0] for step in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in step]
    assert moved and not any("note" in step or "tags" in step for step in moved)


def test_duplicate_key_groups_counts_versions(spark):
    df = spark.createDataFrame(
        [(1, "a", float("nan")), (1, "a", float("nan")), (1, "b", 1.0), (2, "x", 1.0), (None, "n", 1.0),
         (None, "n", 1.0)], "K long, V string, D double")
    got = sorted((r["K"] if r["K"] is not None else -1, r["rows"], r["versions"])
                 for r in pf.duplicate_key_groups(df, "K").collect())
    assert got == [(-1, 2, 1), (1, 3, 2)]


def test_approx_cardinality_is_close_and_zero_for_all_null(spark):
    df = spark.range(0, 20000).select(F.col("id"), (F.col("id") % 7).alias("m"),
                                      F.lit(None).cast("string").alias("z"), F.col("id").cast("string").alias("s"))
    got = {r["COLUMNA"]: r["approx_distinct"] for r in pf.approx_cardinality(df).collect()}
    assert got["m"] == 7 and got["z"] == 0
    assert abs(got["id"] - 20000) / 20000 < 0.05 and abs(got["s"] - 20000) / 20000 < 0.05


def test_length_quantiles_within_rank_error(spark):
    words = ["x" * (i % 50 + 1) for i in range(1000)] + [None] * 10
    df = spark.createDataFrame([(w,) for w in words], "s string")
    r = pf.approx_length_quantiles(df).collect()[0]
    lens = sorted(len(w) for w in words if w is not None)
    import math
    n = len(lens)
    for q, got in ((0.5, r["p50_len"]), (0.95, r["p95_len"])):
        pos = math.ceil(q * n)
        tol = math.ceil(0.01 * n)
        allowed = {lens[i - 1] for i in range(max(1, pos - tol), min(n, pos + tol) + 1)}
        assert got in allowed


def test_key_candidates(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0, None), (2, "b", float("nan"), "x"), (3, "b", 2.0, "y")], "ID long, S string, D double, N string")
    got = sorted(r["COLUMNA"] for r in pf.key_candidates(df, "T").collect())
    assert got == ["D", "ID"]
    assert pf.key_candidates(df.limit(0), "T").count() == 0


def test_approx_queries_meet_their_bounds_on_the_source_table(spark, sf001):
    import math

    from tablesift.plans import profiles
    from tablesift.sources.tables import read_table
    exact = {r["COLUMNA"]: r["distinct_values"] for r in profiles.column_cardinality(spark, sf001).collect()
             if r["TABLA"] == "OFERENTES"}
    approx = {r["COLUMNA"]: r["approx_distinct"] for r in profiles.approx_column_cardinality(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        assert (approx[c] == 0) if n == 0 else abs(approx[c] - n) <= 0.05 * n, (c, n, approx[c])

    raw = read_table(spark, sf001, "oferentes")
    got = {r["COLUMNA"]: (r["p50_len"], r["p95_len"]) for r in profiles.approx_text_length_quantiles(spark, sf001).collect()}
    for c, (p50, p95) in got.items():
        lens = sorted(r[0] for r in raw.select(F.char_length(c)).where(F.col(c).isNotNull()).collect())
        n = len(lens)
        for q, value in ((0.5, p50), (0.95, p95)):
            pos, tol = math.ceil(q * n), math.ceil(0.01 * n)
            allowed = {lens[i - 1] for i in range(max(1, pos - tol), min(n, pos + tol) + 1)}
            assert value in allowed, (c, q, value)
    assert "FAX" not in got  # no non-null value
