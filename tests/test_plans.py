"""Physical-plan checks: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

import re

from tablesift.plans import catalog, profiles, rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_audit_has_no_python_and_prunes_heavy_columns(spark, sf0001):
    for df in (rows.rejection_reasons(spark, sf0001), rows.table_summary(spark, sf0001),
               rows.quality_by_municipality(spark, sf0001), profiles.column_cardinality(spark, sf0001),
               catalog.build_table_catalog(spark, sf0001)):
        text = plan_text(df)
        assert not any(n in text for n in PYTHON_NODES), text
    text = plan_text(rows.rejection_reasons(spark, sf0001))
    assert "OBSERVACIONES" not in text and "HOJA_VIDA_XML" not in text


def test_date_window_is_pushed_into_the_scan(spark, sf0001):
    text = plan_text(rows.extract_by_date_range(spark, sf0001))
    assert "PushedFilters" in text and "FECHA_REGISTRO" in text.split("PushedFilters")[1][:400]


def test_null_counts_scan_once_per_table(spark, sf0001):
    text = plan_text(profiles.column_null_counts(spark, sf0001))
    assert text.count("FileScan parquet") == 2


def _final_plan(df) -> str:
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_metadata_summary_reads_each_table_once(spark, sf0001):
    text = _final_plan(profiles.table_summary_metadata(spark, sf0001))
    assert len(re.findall(r"FileScan parquet \[ID_OFERENTE#", text)) == 1
    assert len(re.findall(r"FileScan parquet \[ID_EMPRESA#", text)) == 1


def test_row_summary_reads_rows_once_plus_the_key_column(spark, sf0001):
    text = _final_plan(rows.table_summary(spark, sf0001))
    # one full read for the profile, one key-only read for the repeated keys
    assert len(re.findall(r"FileScan parquet \[ID_OFERENTE#\d+L,TIPO_DOCUMENTO", text)) == 1
    assert len(re.findall(r"FileScan parquet \[ID_OFERENTE#\d+L\]", text)) == 1
    assert "FileScan parquet []" not in text


def test_row_pass_runs_in_whole_stage_code_generation(spark, sf0001):
    text = _final_plan(rows.table_summary(spark, sf0001))
    partial = [line for line in text.splitlines() if "HashAggregate(keys=[], functions=[partial_count(1)" in line]
    assert partial and all("*(" in line for line in partial)
    joins = [line for line in text.splitlines() if "HashJoin" in line or "SortMergeJoin" in line]
    assert joins and all("*(" in line for line in joins)
