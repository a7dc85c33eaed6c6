"""Values, columns and part files that must not get lost on the way."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesift.operators import cleanse, profile
from tablesift.plans.audit import CSV_OPTIONS
from tablesift.session import new_work_dir
from tablesift.sources.tables import read_table
from tablesift.streaming.log_findings import stream_log_volume_findings
from tablesift.streaming.upsert import upsert_latest_reports


def test_dates_before_christ_keep_their_seconds(spark):
    df = spark.sql("select timestamp_ntz'-0044-03-15 10:20:30.5' as a, timestamp'2024-01-02 03:04:05.9Z' as b")
    row = cleanse.normalize_types(df).first()
    assert (row["a"], row["b"]) == ("-0044-03-15 10:20:30", "2024-01-02 03:04:05")


def test_instants_in_a_repeated_hour_stay_apart(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.range(2).select(F.timestamp_seconds(F.lit(1729987200) + F.col("id") * 3600).alias("t"))
        assert [r["t"] for r in cleanse.normalize_types(df).collect()] == ["2024-10-27 00:00:00", "2024-10-27 01:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_columns_with_leading_underscores_are_kept(spark):
    df = spark.createDataFrame([(1, "a")], "ID long, __NOTE string")
    assert cleanse.visible_columns(cleanse.cleanse(df)) == ["ID", "__NOTE"]


def test_sketch_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("S",), ("N",), (None,)], "A string")
    assert "3" in str(profile.approx_cardinality(df).collect())


def test_csv_keeps_blanks_and_quotes(spark):
    out = new_work_dir(spark, "csv") + "/t"
    df = spark.createDataFrame([(' LEAD', 'say "hi"')], "a string, b string")
    df.write.options(**CSV_OPTIONS).csv(out)
    assert spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(out).collect() == df.collect()
    assert 'say ""hi""' in "".join(r["value"] for r in spark.read.text(out).collect())


def test_streams_read_tables_of_several_files(spark, sf0001):
    root = new_work_dir(spark, "parts")
    for name in ("run_log", "report_summary"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    for query in (stream_log_volume_findings, upsert_latest_reports):
        rows = [sorted(map(str, query(spark, at).collect())) for at in (sf0001, root)]
        assert rows[0] and rows[0] == rows[1]
