"""Catalog, constraints, run logs and stored reports on small built tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tablesift.operators import catalog as cat
from tablesift.operators import logs as lg
from tablesift.operators import master as ms
from tablesift.operators.asof import latest_marker
from tablesift.sources.listing import parse_table_list

# Made-up constraints for the test, including a same-named one of another owner.
CONSTRAINTS = [
    ("APP", "customer", "PK_CUSTOMER", "P", ["c_custkey"]),
    ("APP", "customer", "UQ_CUSTOMER", "U", ["c_name"]),
    ("APP", "orders", "PK_ORDERS", "P", ["o_orderkey"]),
    ("APP", "orders", "FK_ORDERS", "R", ["o_custkey"]),
    ("APP", "conversations", "PK_CONV", "P", ["conv_id", "turn"]),
    ("APP", "part", "CK_PART_1", "C", ["p_size"]),
    ("APP", "part", "CK_PART_2", "C", ["p_retailprice"]),
    ("APP", "events", "RO_EVENTS", "O", ["event_id"]),
    ("OTHER", "customer", "PK_CUSTOMER", "P", ["legacy_id"]),
]


def constraint_frames(spark):
    cons = spark.createDataFrame([(o, t, n, k) for o, t, n, k, _ in CONSTRAINTS],
                                 "owner string, table_name string, constraint_name string, constraint_type string")
    cols = []
    for o, t, n, k, cs in CONSTRAINTS:
        for i, c in enumerate(cs):
            cols.append((o, n, t, c, None if k == "C" else i + 1))
    cc = spark.createDataFrame(cols, "owner string, constraint_name string, table_name string, column_name string, position int")
    return cons, cc


def test_constraint_detail_and_integrity(spark):
    cons, cc = constraint_frames(spark)
    joined = cat.constraint_columns(cons, cc, "APP")
    names = spark.createDataFrame([(t,) for t in ["customer", "orders", "conversations", "part", "events", "empty"]],
                                  "TABLA string")
    detail = {r["TABLA"]: (r["PK"], r["FK"], r["UNIQUE"], r["CHECK"]) for r in cat.constraint_detail(names, joined).collect()}
    assert detail["conversations"][0] == "turn"
    assert detail["part"][3] == "p_retailprice"
    assert detail["events"] == ("N/A",) * 4
    assert detail["empty"] == ("N/A",) * 4
    assert "legacy_id" not in {v for row in detail.values() for v in row}
    summary = {r["TIPO_RESTRICCION"]: r["TOTAL_ENCONTRADAS"] for r in cat.integrity_summary(cat.constraint_detail(names, joined)).collect()}
    assert summary == {"PRIMARY KEY (PK)": 3, "FOREIGN KEY (FK)": 1, "UNIQUE": 1, "CHECK": 1}
    dest = {r["TABLA"]: r["destino_sugerido"] for r in cat.suggest_destination(names, cons, "APP").collect()}
    assert {t for t, d in dest.items() if d == "POSTGRESQL"} == {"customer", "orders", "conversations"}
    pks = {r["TABLA"]: r["pk_columns"] for r in cat.resolve_primary_key(names, joined).collect()}
    assert pks["conversations"] == ["conv_id", "turn"] and pks["events"] is None


def test_integrity_summary_of_empty_catalog_has_no_rows(spark):
    cons, cc = constraint_frames(spark)
    names = spark.createDataFrame([], "TABLA string")
    assert cat.integrity_summary(cat.constraint_detail(names, cat.constraint_columns(cons, cc, "APP"))).count() == 0


def test_listing_parse(spark):
    # A made-up table listing with headers, separators, counts and padding.
    lines = ["table_name | rows", "-----------------", "  customer | 1500", "", "orders", "| orphan",
             "IDX$TEXT$K", "orders", "\t \r", "TABLE_NAME", "  spaced　"]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = [r["TABLA"] for r in parse_table_list(df).orderBy("line_no").collect()]
    assert got == ["customer", "orders", "IDX$TEXT$K", "orders", "spaced"]
    sens = spark.createDataFrame([("orders", None), ("ORDERS", "x"), ("orders", "y")], "table_name string, category string")
    cons = spark.createDataFrame([("EMPLEO", "orders", "PK_O", "P")],
                                 "owner string, table_name string, constraint_name string, constraint_type string")
    catalog = cat.build_catalog(parse_table_list(df), cons, sens, "EMPLEO")
    assert catalog.count() == 4
    totals = cat.catalog_totals(parse_table_list(df), catalog).collect()[0].asDict()
    assert totals == {"listed_names": 5, "distinct_tables": 4, "sensitive_listed": 2, "sensitive_tables": 1,
                      "postgres_tables": 1, "mongodb_tables": 3}


# Made-up audit run logs for the test: an empty-table line before any table,
# a trailing CR, a replacement character in place of an accented letter.
LOG_A = [
    "2024-01-01 08:00:00,000 [INFO] STATUS: TABLA VACÍA. Registrando...",
    "2024-01-01 08:00:01,000 [INFO]  PROCESANDO 1/4: staging",
    "2024-01-01 08:00:01,000 [INFO] STATUS: TABLA VACÍA. Registrando...",
    "2024-01-01 08:00:02,000 [INFO]  PROCESANDO 2/4: lineitem",
    "2024-01-01 08:00:03,000 [WARNING] TABLA MASIVA: lineitem (6000000 reg). Alimentando objeto y saltando...",
    "2024-01-01 08:00:04,000 [INFO]  PROCESANDO 3/4: region\r",
    "2024-01-01 08:00:04,000 [INFO] TABLA CON POCOS REGISTROS: region (5)",
    "2024-01-01 08:00:05,000 [INFO]  PROCESANDO 4/4: orders",
    "2024-01-01 08:00:05,000 [INFO] STATUS: SKIP (Archivo Excel ya existe)",
]
LOG_B = [
    "2024-01-02 08:00:00,000 [INFO] STATUS: TABLA VAC�A. Registrando...",
    "2024-01-02 08:00:01,000 [INFO]  PROCESANDO 1/1: region",
    "2024-01-02 08:00:02,000 [ERROR] Error extrayendo region",
]


def log_frame(spark):
    rows = [("a.log", i + 1, v) for i, v in enumerate(LOG_A)] + [("b.log", i + 1, v) for i, v in enumerate(LOG_B)]
    return spark.createDataFrame(rows, "file string, line_no long, value string")


def test_log_findings_and_carry(spark):
    events = lg.parse_run_log(log_frame(spark))
    got = sorted((r["lista"], r["nombre"], r["registros"], r["file"]) for r in lg.volume_findings_from_events(events).collect())
    assert got == [("TABLAS_MASIVAS", "lineitem", 6000000, "a.log"), ("TABLAS_POCOS_REGISTROS", "region", 5, "a.log"),
                   ("TABLAS_VACIAS", "staging", 0, "a.log")]
    names = {r["nombre"] for r in events.where(F.col("tipo") == "PROCESANDO").collect()}
    assert "region" in names  # the trailing CR is stripped


def test_table_status_from_logs(spark):
    got = {r["nombre"]: (r["runs"], r["estado"], r["last_file"]) for r in lg.table_status_from_logs(log_frame(spark)).collect()}
    assert got["staging"] == (1, "VACIA", "a.log")
    assert got["lineitem"] == (1, "MASIVA", "a.log")
    assert got["orders"] == (1, "SKIP", "a.log")
    assert got["region"] == (2, "ERROR", "b.log")


def test_latest_marker_matches_brute_force_across_blocks(spark):
    rnd = random.Random(7)
    markers, probes = [], []
    for f in ("x", "y", "z"):
        for line in range(1, 400):
            u = rnd.random()
            if u < 0.08:
                markers.append((f, line, f"{f}{line}"))
            elif u < 0.3:
                probes.append((f, line))
    m = spark.createDataFrame(markers, "file string, line_no long, name string")
    p = spark.createDataFrame(probes, "file string, line_no long")
    for inclusive in (False, True):
        got = {(r["file"], r["line_no"]): r["name"] for r in
               latest_marker(p, m, "file", "line_no", "name", inclusive=inclusive, block=16, out="name").collect()}
        for f, line in probes:
            cands = [(ln, n) for ff, ln, n in markers if ff == f and (ln <= line if inclusive else ln < line)]
            expected = max(cands)[1] if cands else None
            assert got[(f, line)] == expected


def report_frame(spark):
    cut = dt.datetime(2025, 5, 1)
    sec = dt.timedelta(seconds=1)
    rows = [
        (1, "A", "NORMAL", cut - sec), (2, "A", "MASIVA", cut), (3, "B", "NORMAL", cut + sec),
        (4, "B", "NORMAL", cut + sec), (4, "B", "NORMAL", cut + sec), (5, "C", "NORMAL", cut - 10 * sec),
    ]
    return spark.createDataFrame(rows, "report_id long, TABLA string, modo string, written_at timestamp_ntz")


def test_latest_reports_and_cutoff(spark):
    df = report_frame(spark)
    latest = {r["TABLA"]: (r["report_id"], r["reports"]) for r in ms.latest_table_reports(df).collect()}
    assert latest == {"A": (2, 2), "B": (4, 2), "C": (5, 1)}
    before = sorted(r["report_id"] for r in ms.reports_as_of(df, "2025-05-01 00:00:00").collect())
    assert before == [1, 5]


def test_text_logs_get_line_numbers_per_file(spark, tmp_path):
    from tablesift.sources.textlog import read_text_lines
    a = [f"2024-01-01 08:00:{i % 60:02d},000 [INFO] line {i}" for i in range(3000)]
    b = ["first", "second", "third"]
    (tmp_path / "a.log").write_text("\n".join(a) + "\n")
    (tmp_path / "b.log").write_bytes(("\r\n".join(b) + "\r\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(tmp_path), strip_cr=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file"].rsplit("/", 1)[1], {})[r["line_no"]] = r["value"]
    assert by_file["a.log"] == {i + 1: v for i, v in enumerate(a)}
    assert by_file["b.log"] == {1: "first", 2: "second", 3: "third"}


def test_listing_file_is_read_in_order(spark, tmp_path):
    from tablesift.sources.listing import read_listing_text
    lines = ["TABLE_NAME", "----------", "  A | 1", "B", "", "C$X"]
    (tmp_path / "tablas.txt").write_text("\n".join(lines) + "\n")
    got = [r["TABLA"] for r in parse_table_list(read_listing_text(spark, str(tmp_path / "tablas.txt"))).orderBy("line_no").collect()]
    assert got == ["A", "B", "C$X"]


def test_text_log_files_give_the_same_findings_as_the_log_table(spark, sf0001, tmp_path):
    import os

    from tablesift.sources.tables import read_table
    from tablesift.sources.textlog import read_text_lines
    table = read_table(spark, sf0001, "run_log")
    rows = table.orderBy("file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(r["value"])
    names = {}
    for i, (f, values) in enumerate(sorted(by_file.items())):
        name = f"run{i}.log"
        names[name] = f
        end = "\r\n" if i == 0 else "\n"
        (tmp_path / name).write_bytes((end.join(values) + end).encode("utf-8"))
    text = read_text_lines(spark, str(tmp_path), strip_cr=True)
    text = text.withColumn("file", F.element_at(F.create_map(*[x for k, v in names.items()
                                                                for x in (F.lit(k), F.lit(v))]),
                                                F.element_at(F.split("file", "/"), -1)))
    from_text = sorted(tuple(r) for r in lg.volume_findings_from_events(lg.parse_run_log(text)).collect())
    from_table = sorted(tuple(r) for r in lg.volume_findings_from_events(lg.parse_run_log(table)).collect())
    assert from_text == from_table
    assert os.listdir(tmp_path)
