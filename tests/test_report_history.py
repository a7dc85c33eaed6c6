"""Stored reports, audit runs and run logs over time, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from tablesift.operators import asof
from tablesift.operators import logs as lg
from tablesift.operators import master as ms
from tablesift.plans.master import restore_constraints
from tablesift.session import new_work_dir
from tablesift.sources.textlog import read_text_lines

SUMMARY = ("report_id long, TABLA string, modo string, TOTAL_FILAS_ORACLE long, FILAS_CON_ERROR long, COLUMNAS_MUERTAS long, "
           "INDICE_CALIDAD string, written_at timestamp_ntz")


def day(n):
    return datetime(2025, 1, n)


REPORTS = [
    (1, "A", "NORMAL", 10, 5, 0, "50.00%", day(1)), (2, "A", "NORMAL", 12, 3, 1, "75.00%", day(3)),
    (2, "A", "NORMAL", 12, 3, 1, "75.00%", day(3)), (3, "A", "NORMAL", 99, 9, 9, "1.10%", day(2)),
    (4, "A", "MASIVA", 10, None, 0, "90.00%", day(4)), (5, "B", "MASIVA", 1, None, 2, "33.30%", day(5)),
    (6, "B", "MASIVA", 4, None, 2, "33.33%", day(5)), (7, "C", "NORMAL", 1, 0, 0, "100.00%", day(1))]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_the_last_two_reports_are_compared(spark):
    dead, active = "MUERTA (BORRAR)", "ACTIVA"
    columns = spark.createDataFrame(
        [(3, "Z", active), (3, "É", active), (3, "K", dead), (3, "L", active), (2, "Z", dead), (2, "É", dead), (2, "K", dead),
         (2, "L", active), (2, "NEW", dead), (1, "L", dead)], "report_id long, COLUMNA string, ESTADO_COLUMNA string")
    found = ms.report_changes(spark.createDataFrame(REPORTS, SUMMARY), columns)
    assert rows_of(found) == [("A", "NORMAL", 2, 3, -87, -6, -8, 73.9, ["Z", "É"]), ("B", "MASIVA", 6, 5, 3, None, 0, 0.03, [])]


def test_constraint_sections_come_from_the_latest_report_with_detail(spark):
    summary = spark.createDataFrame(REPORTS, SUMMARY)
    detail = spark.createDataFrame([(1, "ID", "N/A", "N/A", "N/A", "A"), (3, "KEY", "N/A", "U", "N/A", "A"), (7, "N/A", "F", "N/A", "C", "C")],
                                   "report_id long, PK string, FK string, `UNIQUE` string, `CHECK` string, TABLA string")
    store = restore_constraints(spark, summary, detail, new_work_dir(spark, "restored"), "2025-01-03 00:00:00")
    assert rows_of(store.read_master("DETALLE_CONSTRAINTS")) == [("KEY", "N/A", "U", "N/A", "A", 3), ("N/A", "F", "N/A", "C", "C", 7)]
    assert {r[0]: r[1] for r in store.read_master("RESUMEN_INTEGRIDAD").collect()} == {
        "PRIMARY KEY (PK)": 1, "FOREIGN KEY (FK)": 1, "UNIQUE": 1, "CHECK": 1}
    none = restore_constraints(spark, summary, detail, new_work_dir(spark, "restored"), "2025-01-01 00:00:00")
    assert none.master_version() is None


def test_the_last_attempt_decides(spark):
    text = " made-up error\n\nsecond line "
    status = spark.createDataFrame(
        [(1, 7, "A", "ERROR", text, day(1)), (2, 7, "A", "EXITOSO", "ignored", day(1)), (3, 7, "B", "EXITOSO", None, day(1)),
         (4, 7, "B", "ERROR", text, day(2)), (4, 7, "B", "ERROR", text, day(2)), (5, 8, "A", "SIN_COLUMNAS", None, day(3)),
         (6, 8, "a", "ERROR", None, day(3))],
        "status_id long, run_id long, TABLA string, estado string, mensaje string, written_at timestamp_ntz")
    assert rows_of(ms.audit_status(status)) == sorted(
        [(7, "A", "EXITOSO", None, 2), (7, "B", "ERROR", text, 2), (8, "A", "SIN_COLUMNAS", None, 1), (8, "a", "ERROR", None, 1)], key=str)


LOGS = {
    "a": ["2025-03-01 10:00:00,000 [INFO] start", "2025-03-01 10:00:01,500 [INFO] PROCESANDO 1/3: ONE",
          "2025-03-01 10:00:02,000 [ERROR] made-up failure", "2025-03-01 10:00:03,750 [INFO] PROCESANDO 2/3: TWO",
          "no time", "2025-03-01 10:00:06,000 [INFO] PROCESANDO 3/3: THREE",
          "2025-03-01 10:00:07,001 [INFO] RESUMEN FINAL: Pipeline completado"],
    "b": ["PROCESANDO 1/2: UNTIMED", "2025-03-30 02:30:00,000 PROCESANDO 2/2: LAST"],
    "c": ["nothing", "2025-13-01 10:00:00,000 no such month"],
}
RUNS = [("a", datetime(2025, 3, 1, 10), datetime(2025, 3, 1, 10, 0, 7, 1000), 3, 1, True, "ONE", 2.25),
        ("b", datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 30, 2, 30), 2, 0, False, "LAST", 0.0),
        ("c", None, None, 0, 0, False, None, None)]


def test_run_times(spark):
    for block, end in ((1 << 20, ""), (2, "\r")):
        lines = spark.createDataFrame([(f, i + 1, v + end) for f, log in LOGS.items() for i, v in enumerate(log)],
                                      "file string, line_no long, value string")
        assert rows_of(lg.run_times(lines, lg.log_events(lines), block)) == RUNS


def test_run_times_of_text_files(spark):
    folder = new_work_dir(spark, "logs")
    for name, log in LOGS.items():
        spark.createDataFrame([(v,) for v in log], "value string").coalesce(1).write.text(f"{folder}/{name}")
    lines = read_text_lines(spark, f"{folder}/*")
    found = {r["file"].split("/")[-2]: tuple(r)[1:] for r in lg.run_times(lines, lg.log_events(lines)).collect()}
    assert found == {name: tuple(run) for name, *run in RUNS}


def test_next_marker_looks_ahead_over_blocks(spark):
    probes = spark.createDataFrame([("f", i) for i in range(12)], "g string, o long")
    markers = spark.createDataFrame([("f", 3, "x"), ("f", 9, None), ("g", 11, "y")], "g string, o long, v string")
    want = [("f", i, *(("x", 3) if i < 3 else (None, 9) if i < 9 else (None, None))) for i in range(12)]
    for block in (1, 4, 100):
        assert rows_of(asof.next_marker(probes, markers, "g", "o", "v", block)) == sorted(want, key=str)
