"""The command line runs queries and jobs against a data root."""

from __future__ import annotations

import os
import tempfile

from tablesift.__main__ import main
from tablesift.plans.rows import table_summary
from tests.sqlcompare import compare, rows_of_spark


def test_query_to_a_new_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    assert main(["query", "table_summary", sf0001, "--out", out]) == 0
    assert compare(rows_of_spark(spark.read.parquet(out)), rows_of_spark(table_summary(spark, sf0001))) is None


def test_catalog_command_writes_the_catalog(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "catalog")
    assert main(["catalog", sf0001, out]) == 0
    assert spark.read.parquet(out).columns == ["TABLA", "descripcion", "destino_sugerido", "sensible"]


def test_status_command_shows_each_table(spark, sf0001, capsys):
    from tablesift.plans import audit
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "rows")
    audit.run_row_audit(spark, sf0001, out, resume=False)
    assert main(["status", out]) == 0
    text = capsys.readouterr().out
    assert "OFERENTES" in text and "VACANTES" in text and "EXITOSO" in text
