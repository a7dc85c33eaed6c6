"""Profiles of a table: counts, nulls, dead columns, sizes and column detail.

Every per-table profile is one global aggregate over the table (one scan,
partial aggregation in each task) whose single result row is then unpivoted
into one row per column with `explode` of an array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions import typemap
from tablesift.functions.numbers import mib, percent_text
from tablesift.functions.text import col
from tablesift.operators.cleanse import HELPER, PRESENT_PREFIX, REASON_COLUMN, visible_columns
from tablesift.operators.frames import row_hashes

DEAD = "MUERTA (BORRAR)"
ACTIVE = "ACTIVA"

FIXED_WIDTH_TYPES = (
    T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType,
    T.DayTimeIntervalType, T.YearMonthIntervalType,
)
FIXED_WIDTH_BYTES = 8


# --- row counts and volume classes -------------------------------------------------

def row_count(df: DataFrame, tabla: str) -> DataFrame:
    """Exact row count of one table: TABLA, registros."""
    return df.agg(F.count(F.lit(1)).alias("registros")).select(
        F.lit(tabla).alias("TABLA"), F.col("registros"))


def volume_class(rows: Column, massive_above: int = 1_000_000, few_below: int = 100) -> Column:
    """VACIA for 0, POCOS_REGISTROS for 1..few_below-1, MASIVA above
    `massive_above`, else NORMAL."""
    return (
        F.when(rows == 0, F.lit("VACIA"))
        .when(rows < few_below, F.lit("POCOS_REGISTROS"))
        .when(rows > massive_above, F.lit("MASIVA"))
        .otherwise(F.lit("NORMAL"))
    )


VOLUME_LISTS = {"VACIA": "TABLAS_VACIAS", "MASIVA": "TABLAS_MASIVAS", "POCOS_REGISTROS": "TABLAS_POCOS_REGISTROS"}


def volume_list_name(clase: Column) -> Column:
    m = F.create_map(*[x for k, v in VOLUME_LISTS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, clase)


# --- row-mode metrics over a cleansed frame ----------------------------------------

def _row_mode_null(df: DataFrame, name: str) -> Column:
    flag = PRESENT_PREFIX + name
    if flag in df.columns:
        return ~F.col(flag)
    dt = df.schema[name].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return col(name).isNull() | F.isnan(col(name))
    return col(name).isNull()


def row_bytes(df: DataFrame) -> Column:
    """Estimated bytes of one cleansed row: 8 per fixed-width cell, the UTF-8
    length of each non-null string, JSON length of nested values; masked
    binary and null strings count 0."""
    fixed = 0
    parts = []
    for f in df.schema.fields:
        if HELPER.fullmatch(f.name) or f.name == REASON_COLUMN:
            continue
        dt = f.dataType
        if isinstance(dt, FIXED_WIDTH_TYPES):
            fixed += FIXED_WIDTH_BYTES
        elif isinstance(dt, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(col(f.name)), F.lit(0)))
        elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(col(f.name))), F.lit(0)))
        else:
            parts.append(F.coalesce(F.octet_length(col(f.name).cast("string")), F.lit(0)))
    total = F.lit(fixed).cast("long")
    for p in parts:
        total = total + p.cast("long")
    return total


def row_mode_metric_columns(df: DataFrame, dirty: Column | None = None, columns=None) -> list[Column]:
    """Aggregate columns of the row-mode profile: rows, bytes, clean (when a
    dirty condition is given) and n<i>, the null count of the i-th profiled
    column (NaN counted as null, binary judged before masking)."""
    cols = visible_columns(df) if columns is None else columns
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")]
    if dirty is not None:
        aggs.append(F.count_if(~dirty).alias("clean"))
    aggs += [F.count_if(_row_mode_null(df, c)).alias(f"n{i}") for i, c in enumerate(cols)]
    return aggs


def row_mode_metrics(df: DataFrame, dirty: Column | None = None) -> DataFrame:
    """One-row aggregate of `row_mode_metric_columns` over a cleansed frame."""
    return df.agg(*row_mode_metric_columns(df, dirty))


def column_detail_rows(df: DataFrame, metrics: DataFrame, tabla: str) -> DataFrame:
    """Row-mode column detail from `row_mode_metrics`: one row per column."""
    cols = visible_columns(df)
    rows = F.col("rows")
    structs = []
    for i, name in enumerate(cols):
        nulls = F.col(f"n{i}")
        label = typemap.inferred_type_label(df.schema[name].dataType, nulls, rows)
        structs.append(F.struct(
            F.lit(i).alias("pos"),
            F.lit(name).alias("COLUMNA"),
            label.alias("TIPO_ORACLE_PANDAS"),
            nulls.alias("CANTIDAD_NULOS"),
        ))
    base = metrics.select(rows, F.explode(F.array(*structs)).alias("c")).select("rows", "c.*")
    return base.select(
        F.lit(tabla).alias("TABLA"),
        "COLUMNA",
        "TIPO_ORACLE_PANDAS",
        typemap.inferred_postgres(F.col("TIPO_ORACLE_PANDAS")).alias("SUGERENCIA_POSTGRES"),
        typemap.inferred_mongodb(F.col("TIPO_ORACLE_PANDAS")).alias("SUGERENCIA_MONGODB"),
        F.col("CANTIDAD_NULOS").cast("long").alias("CANTIDAD_NULOS"),
        percent_text(F.col("CANTIDAD_NULOS"), F.col("rows")).alias("PORCENTAJE_NULOS"),
        F.when(F.col("CANTIDAD_NULOS") == F.col("rows"), F.lit(DEAD)).otherwise(F.lit(ACTIVE)).alias("ESTADO_COLUMNA"),
        "pos",
    )


def summary_row(df: DataFrame, metrics: DataFrame, tabla: str) -> DataFrame:
    """Row-mode summary (ANALISIS_TECNICO) from `row_mode_metrics` with clean;
    SENSIBLE is added by the caller from the sensitive-table list."""
    cols = visible_columns(df)
    dead = F.lit(0)
    for i in range(len(cols)):
        dead = dead + F.when((F.col("rows") > 0) & (F.col(f"n{i}") == F.col("rows")), 1).otherwise(0)
    return metrics.select(
        F.lit(tabla).alias("TABLA"),
        F.col("rows").cast("long").alias("TOTAL_FILAS_ORACLE"),
        mib(F.coalesce(F.col("bytes"), F.lit(0))).alias("PESO_ESTIMADO_MB"),
        F.col("clean").cast("long").alias("FILAS_LIMPIAS"),
        (F.col("rows") - F.col("clean")).cast("long").alias("FILAS_CON_ERROR"),
        F.lit(len(cols)).cast("long").alias("COLUMNAS_TOTALES"),
        dead.cast("long").alias("COLUMNAS_MUERTAS"),
        F.coalesce(percent_text(F.col("clean"), F.col("rows")), F.lit("0.00%")).alias("INDICE_CALIDAD"),
    )


# --- raw-table profiles ------------------------------------------------------------

def null_counts(df: DataFrame, tabla: str) -> DataFrame:
    """True-null count of every column in one pass (NaN is a value):
    TABLA, COLUMNA, CANTIDAD_NULOS, TOTAL_FILAS, pos."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        (F.count(F.lit(1)) - F.count(col(c))).alias(f"n{i}") for i, c in enumerate(cols)]
    m = df.agg(*aggs)
    structs = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("COLUMNA"), F.col(f"n{i}").alias("CANTIDAD_NULOS"))
               for i, c in enumerate(cols)]
    return m.select(F.col("rows"), F.explode(F.array(*structs)).alias("c")).select(
        F.lit(tabla).alias("TABLA"), "c.COLUMNA", F.col("c.CANTIDAD_NULOS").cast("long").alias("CANTIDAD_NULOS"),
        F.col("rows").cast("long").alias("TOTAL_FILAS"), "c.pos")


def dead_columns(counts: DataFrame) -> DataFrame:
    """Columns wholly null in a table that has rows (from `null_counts`)."""
    return counts.where((F.col("TOTAL_FILAS") > 0) & (F.col("CANTIDAD_NULOS") == F.col("TOTAL_FILAS"))).select(
        "TABLA", "COLUMNA", F.lit(DEAD).alias("ESTADO_COLUMNA"))


def _distinct_key(name: str, dt: T.DataType) -> Column:
    """Bytes that are equal for two values exactly when the values are equal as
    grouping keys: NaN is one value, -0.0 is 0.0, and other types count by their
    exact text.  From 32 bytes on, a value is replaced by its SHA-256 digest, so
    photos and documents never travel; shorter ones can't equal a digest."""
    c = col(name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        c = F.to_json(c)
    elif not isinstance(dt, T.BinaryType):
        c = c.cast("string")
    return F.when(F.octet_length(c) < 32, c.cast("binary")).otherwise(F.unhex(F.sha2(c.cast("binary"), 256)))


def column_cardinality(df: DataFrame, tabla: str) -> DataFrame:
    """Exact distinct non-null values and non-null values of every column.

    Every non-null cell becomes a narrow (column, value) pair; pairs are
    grouped (repeated values collapse in each task before the shuffle) and
    then counted per column.  NaN values group together, binary values
    compare by bytes."""
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame([], "TABLA string, COLUMNA string, distinct_values long, non_null long")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _distinct_key(f.name, f.dataType).alias("v")) for i, f in enumerate(fields)
    ])).alias("p")).select("p.i", "p.v").where(F.col("v").isNotNull())
    counts = pairs.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n")).groupBy("i").agg(
        F.count(F.lit(1)).alias("d"), F.sum("n").alias("v"))
    names = column_positions(df, fields)
    every = names.join(counts, "i", "left")
    return every.select(F.lit(tabla).alias("TABLA"), "COLUMNA",
                        F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("distinct_values"),
                        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("non_null"))


def key_candidates(df: DataFrame, tabla: str) -> DataFrame:
    """TABLA, COLUMNA, registros for columns with a value in every row and
    no value twice (a table with rows only).  Nulls are counted first, so only
    columns without any have their values compared."""
    counts = null_counts(df, tabla).collect()
    full = [r["COLUMNA"] for r in counts if r["CANTIDAD_NULOS"] == 0 < r["TOTAL_FILAS"]]
    rows = F.lit(counts[0]["TOTAL_FILAS"] if counts else 0).cast("long")
    return column_cardinality(df.select(*[col(c) for c in full]), tabla).where(F.col("distinct_values") == rows).select(
        "TABLA", "COLUMNA", rows.alias("registros"))


def column_positions(df: DataFrame, fields) -> DataFrame:
    """(i, COLUMNA) for the columns of `df`, from its schema."""
    return df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "i int, COLUMNA string")


def _sketch_key(name: str, dt: T.DataType) -> Column:
    """A value the HLL sketch accepts that keeps distinct values distinct:
    integers as they are, other types as text (NaN is one value; -0.0 and 0.0
    are one value, as they compare equal).  The sketch skips empty strings, so
    text and binary get a character in front."""
    c = col(name)
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.concat(F.lit("="), F.hex(c) if isinstance(dt, T.BinaryType) else c)
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def approx_cardinality(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column in one pass, from one
    HyperLogLog sketch per column with 2^lg_config_k buckets (relative
    standard error about 1.04 / sqrt(2^lg_config_k), 0.8% at 14; small
    cardinalities are counted exactly).  Sketches merge across tasks, so the
    pass needs no shuffle of values."""
    fields = df.schema.fields
    m = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(f.name, f.dataType), lg_config_k)).alias(f"a{i}")
                 for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("COLUMNA"), F.col(f"a{i}").cast("double").alias("approx_distinct"))
               for i, f in enumerate(fields)]
    return m.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def length_profile(df: DataFrame, tabla: str) -> DataFrame:
    """Per string column: min, max and mean length in code points, largest
    UTF-8 byte length and count of empty strings (non-null values only)."""
    cols = string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        n = F.char_length(col(c))
        aggs += [F.min(n).alias(f"mn{i}"), F.max(n).alias(f"mx{i}"), F.avg(n).alias(f"av{i}"),
                 F.max(F.octet_length(col(c))).alias(f"mb{i}"), F.count_if(col(c) == "").alias(f"e{i}")]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "TABLA string, COLUMNA string, min_len bigint, max_len bigint, avg_len double, max_bytes bigint, empty_values bigint")
    m = df.agg(*aggs)
    structs = [F.struct(
        F.lit(c).alias("COLUMNA"), F.col(f"mn{i}").cast("long").alias("min_len"),
        F.col(f"mx{i}").cast("long").alias("max_len"), F.col(f"av{i}").cast("double").alias("avg_len"),
        F.col(f"mb{i}").cast("long").alias("max_bytes"), F.col(f"e{i}").cast("long").alias("empty_values"))
        for i, c in enumerate(cols)]
    return m.select(F.explode(F.array(*structs)).alias("c")).select(F.lit(tabla).alias("TABLA"), "c.*")


def approx_length_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of text length per string
    column with at least one non-null value; rank error is at most
    1/accuracy of the non-null values."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "COLUMNA string, p50_len bigint, p95_len bigint")
    m = df.agg(*[F.percentile_approx(F.char_length(col(c)), [0.5, 0.95], accuracy).alias(f"q{i}")
                 for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("COLUMNA"), F.col(f"q{i}")[0].cast("long").alias("p50_len"),
                        F.col(f"q{i}")[1].cast("long").alias("p95_len")) for i, c in enumerate(cols)]
    return m.select(F.explode(F.array(*structs)).alias("c")).select("c.*").where(F.col("p50_len").isNotNull())


def duplicate_key_groups(df: DataFrame, key: str) -> DataFrame:
    """Repeated key values: group size and number of distinct full rows.

    Instead of the rows, 128-bit hashes of all their columns travel (null equals
    null, NaN equals NaN).  Grouping by key and hash first spreads a hot key over
    many tasks; the distinct versions are then counted per key with partial
    aggregation."""
    halves = [h.alias(name) for h, name in zip(row_hashes(df), ("__h1", "__h2"), strict=True)]
    versions = df.select(col(key).alias("__k"), *halves).groupBy("__k", "__h1", "__h2").agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("__k")
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("rows") >= 2)
        .withColumnRenamed("__k", key)
    )


def size_from_stats(avg_row_len: Column, rows: Column) -> Column:
    """MiB from an average row length and a row count; nulls count as 0."""
    return mib(F.coalesce(avg_row_len, F.lit(0)).cast("double") * F.coalesce(rows, F.lit(0)).cast("double"))


__all__ = [
    "DEAD", "ACTIVE", "row_count", "volume_class", "volume_list_name", "row_bytes", "row_mode_metrics",
    "column_detail_rows", "summary_row", "null_counts", "dead_columns", "column_cardinality",
    "approx_cardinality", "length_profile", "approx_length_quantiles", "duplicate_key_groups",
    "size_from_stats",
]
