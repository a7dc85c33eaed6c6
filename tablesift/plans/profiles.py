"""Raw-table profiles and the metadata-mode audit (declared columns, true-null
counts, statistics), which reads no row rules and has no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesift.functions import typemap
from tablesift.functions.numbers import percent_text
from tablesift.operators import catalog as cat
from tablesift.operators import master as ms
from tablesift.operators import profile as pf
from tablesift.operators.frames import union_all
from tablesift.plans.settings import MASSIVE_ABOVE, sensitive_names, with_sensitivity
from tablesift.sinks import reports as rp
from tablesift.sources.tables import AUDITED_OWNER, SOURCE_TABLES, read_table

# Tables sampled by the approximate profiles: the largest source table.
LARGEST_SOURCE = "OFERENTES"



def _sources(spark, root):
    return [(t, read_table(spark, root, SOURCE_TABLES[t])) for t in sorted(SOURCE_TABLES)]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of each source table (an unreadable table fails)."""
    return union_all([pf.row_count(df, t) for t, df in _sources(spark, root)])


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """True-null count of every column of each source table, one pass each."""
    return union_all([pf.null_counts(df, t) for t, df in _sources(spark, root)]).drop("pos")


def dead_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns wholly null in source tables that have rows."""
    return pf.dead_columns(union_all([pf.null_counts(df, t) for t, df in _sources(spark, root)]))


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct and non-null values per column of each source table."""
    return union_all([pf.column_cardinality(df, t) for t, df in _sources(spark, root)])


def key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each source table that could serve as a single-column key:
    a value in every row and no value twice.  Proposes keys for tables whose
    declared key is missing or fails the duplicate rule."""
    return union_all([pf.key_candidates(df, t) for t, df in _sources(spark, root)])


def column_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text length profile per string column of each source table."""
    return union_all([pf.length_profile(df, t) for t, df in _sources(spark, root)])


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per column of the largest table; relative
    standard error about 0.8% per estimate."""
    return pf.approx_cardinality(read_table(spark, root, SOURCE_TABLES[LARGEST_SOURCE]), lg_config_k=14)


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th-percentile text length per column of the
    largest table."""
    return pf.approx_length_quantiles(read_table(spark, root, SOURCE_TABLES[LARGEST_SOURCE]), accuracy=10000)


def _stats(spark, root, owner=AUDITED_OWNER):
    return cat.stats_of_owner(read_table(spark, root, "table_stats"), owner)


def stale_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exact counts of source tables against their stored statistics."""
    counts = table_row_counts(spark, root)
    st = _stats(spark, root).select(F.col("table_name").alias("TABLA"), "num_rows", "last_analyzed")
    return counts.join(st, "TABLA", "left").select(
        "TABLA", "registros", "num_rows", "last_analyzed", (F.col("registros") - F.col("num_rows")).alias("diff"))


def size_from_stats(spark: SparkSession, root: str) -> DataFrame:
    """MiB of every dictionary table from average row length x row count."""
    st = read_table(spark, root, "table_stats").dropDuplicates(["owner", "table_name"])
    return st.select("owner", "table_name",
                     pf.size_from_stats(F.col("avg_row_len"), F.col("num_rows")).alias("PESO_ESTIMADO_MB"))


def volume_classes(spark: SparkSession, root: str, massive_above: int = MASSIVE_ABOVE,
                   owner: str = AUDITED_OWNER) -> DataFrame:
    st = _stats(spark, root, owner).where(F.col("num_rows").isNotNull())
    return st.select(F.col("table_name").alias("TABLA"), F.col("num_rows").alias("registros"),
                     pf.volume_class(F.col("num_rows"), massive_above).alias("clase"))


def classify_volume(spark: SparkSession, root: str) -> DataFrame:
    """Empty, few-rows, normal or massive per table of the audited owner."""
    return volume_classes(spark, root)


def volume_findings(spark: SparkSession, root: str) -> DataFrame:
    """The empty, massive and few-rows lists, stored as three sections of a
    master report and read back."""
    sections = rp.volume_sections(ms.volume_findings(volume_classes(spark, root)))
    store = rp.store_sections(spark, sections)
    return union_all([store.read_master(name).select(F.lit(name).alias("lista"), "nombre", "registros")
                      for name in sections])


# --- metadata mode -------------------------------------------------------------------

def declared_columns(spark: SparkSession, root: str, owner: str = AUDITED_OWNER) -> DataFrame:
    return cat.describe_columns(read_table(spark, root, "dict_columns"), owner)


def table_null_counts(tables: dict) -> DataFrame:
    """True-null counts of every column of each table, one aggregate per
    table: TABLA, COLUMNA, CANTIDAD_NULOS, TOTAL_FILAS, pos."""
    return union_all([pf.null_counts(df, t) for t, df in sorted(tables.items())])


def metadata_column_detail(spark: SparkSession, root: str, tables: dict | None = None,
                           dictionary: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Declared columns of each table with true-null counts over the whole
    table (all columns counted in one pass per table)."""
    tables = dict(_sources(spark, root)) if tables is None else tables
    dic = declared_columns(spark, root) if dictionary is None else dictionary
    counts = table_null_counts(tables) if counts is None else counts
    names = list(tables)
    d = dic.where(F.col("TABLA").isin(names))
    # Every count row carries its table's row count; a declared column absent
    # from the data takes it from its table's other columns (a window over
    # one table's declared columns), so the aggregate is referenced once.
    j = d.join(counts.select("TABLA", "COLUMNA", "CANTIDAD_NULOS", "TOTAL_FILAS"), ["TABLA", "COLUMNA"], "left")
    j = j.withColumn("TOTAL_FILAS", F.max("TOTAL_FILAS").over(Window.partitionBy("TABLA")))
    total = F.coalesce(F.col("TOTAL_FILAS"), F.lit(0))
    dead = (total > 0) & (F.col("CANTIDAD_NULOS") == total)
    return j.select(
        "TABLA", "COLUMNA", "TIPO_ORACLE",
        typemap.declared_postgres(F.col("TIPO_ORACLE")).alias("SUGERENCIA_POSTGRES"),
        typemap.declared_mongodb(F.col("TIPO_ORACLE")).alias("SUGERENCIA_MONGODB"),
        "NULLABLE_ORACLE", "CANTIDAD_NULOS",
        F.when(total > 0, percent_text(F.col("CANTIDAD_NULOS"), total)).otherwise(F.lit("N/A")).alias("PORCENTAJE_NULOS"),
        F.when(dead, F.lit(pf.DEAD)).otherwise(F.lit(pf.ACTIVE)).alias("ESTADO_COLUMNA"),
        "column_id", F.col("TOTAL_FILAS"))


def column_profile_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata-mode column detail of each source table."""
    return metadata_column_detail(spark, root).drop("column_id", "TOTAL_FILAS")


METADATA_SUMMARY_COLUMNS = ["TABLA", "TOTAL_FILAS_ORACLE", "PESO_ESTIMADO_MB", "COLUMNAS_TOTALES",
                            "COLUMNAS_MUERTAS", "SENSIBLE", "INDICE_CALIDAD"]


def metadata_summary(spark: SparkSession, root: str, counts: DataFrame, detail: DataFrame,
                     keep_without_columns: bool = True, owner: str = AUDITED_OWNER) -> DataFrame:
    """Metadata-mode summary from the tables' null-count aggregate (which
    also carries the row count, so no second scan) and their column detail."""
    rows = counts.select("TABLA", F.col("TOTAL_FILAS").alias("registros")).distinct()
    per = detail.groupBy("TABLA").agg(F.count(F.lit(1)).alias("cols"),
                                      F.count_if(F.col("ESTADO_COLUMNA") == pf.DEAD).alias("dead"))
    st = _stats(spark, root, owner).select(F.col("table_name").alias("TABLA"), "avg_row_len")
    j = rows.join(per, "TABLA", "left" if keep_without_columns else "inner").join(st, "TABLA", "left")
    cols = F.coalesce(F.col("cols"), F.lit(0))
    dead = F.coalesce(F.col("dead"), F.lit(0))
    quality = F.when(cols > 0, percent_text(cols - dead, cols)).otherwise(F.lit("0.00%"))
    out = j.select(
        "TABLA", F.col("registros").cast("long").alias("TOTAL_FILAS_ORACLE"),
        pf.size_from_stats(F.col("avg_row_len"), F.col("registros")).alias("PESO_ESTIMADO_MB"),
        cols.cast("long").alias("COLUMNAS_TOTALES"), dead.cast("long").alias("COLUMNAS_MUERTAS"),
        quality.alias("INDICE_CALIDAD"))
    return with_sensitivity(out, sensitive_names(spark, root)).select(*METADATA_SUMMARY_COLUMNS)


def table_summary_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata-mode summary of each source table."""
    tables = dict(_sources(spark, root))
    counts = table_null_counts(tables)
    return metadata_summary(spark, root, counts, metadata_column_detail(spark, root, tables, counts=counts))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns against the columns present in each table's data."""
    dic = read_table(spark, root, "dict_columns").where(F.col("owner") == AUDITED_OWNER)
    declared = dic.groupBy(F.col("table_name").alias("TABLA"), F.col("column_name").alias("COLUMNA")).agg(
        F.min("column_id").cast("int").alias("column_id"))
    present = spark.createDataFrame(
        [(t, c) for t, df in _sources(spark, root) for c in df.columns], "TABLA string, COLUMNA string")
    tables = list(SOURCE_TABLES)
    d = declared.where(F.col("TABLA").isin(tables)).withColumn("in_dictionary", F.lit(True))
    p = present.withColumn("in_data", F.lit(True))
    j = d.join(p, ["TABLA", "COLUMNA"], "full_outer")
    return j.select("TABLA", "COLUMNA", F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
                    F.coalesce("in_data", F.lit(False)).alias("in_data"), "column_id")
