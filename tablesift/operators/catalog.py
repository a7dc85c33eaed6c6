"""The audit catalog and the declared constraints of its tables.

The catalog, dictionary and constraint frames are metadata: their size grows
with the number of tables and columns of a schema, not with table rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesift.functions import typemap
from tablesift.operators.cleanse import HEAVY_KEYWORDS
from tablesift.operators.profile import size_from_stats

DESCRIPTION_PREFIX = "Inventario tecnico de la tabla "
POSTGRES = "POSTGRESQL"
MONGODB = "MONGODB"
NOT_APPLICABLE = "N/A"

# Constraint kinds shown per table: (dictionary type, report column).
CONSTRAINT_KINDS = [("P", "PK"), ("R", "FK"), ("U", "UNIQUE"), ("C", "CHECK")]

# Integrity totals: (report column, kind label, fixed description).
INTEGRITY_KINDS = [
    ("PK", "PRIMARY KEY (PK)", "Identificadores únicos de tabla"),
    ("FK", "FOREIGN KEY (FK)", "Relaciones de integridad referencial"),
    ("UNIQUE", "UNIQUE", "Restricciones de unicidad"),
    ("CHECK", "CHECK", "Validaciones de dominio de datos"),
]


def catalog_names(parsed: DataFrame) -> DataFrame:
    """Distinct table names of a parsed listing: TABLA."""
    return parsed.select("TABLA").distinct()


def related_tables(constraints: DataFrame, owner: str) -> DataFrame:
    """Tables of `owner` with a primary or foreign key (any status)."""
    return (constraints.where((F.col("owner") == owner) & F.col("constraint_type").isin("P", "R"))
            .select(F.col("table_name").alias("TABLA")).distinct())


def suggest_destination(names: DataFrame, constraints: DataFrame, owner: str) -> DataFrame:
    """TABLA, destino_sugerido: POSTGRESQL for tables in declared relations."""
    rel = related_tables(constraints, owner).withColumn("__rel", F.lit(True))
    return names.join(rel, "TABLA", "left").select(
        "TABLA", F.when(F.col("__rel"), F.lit(POSTGRES)).otherwise(F.lit(MONGODB)).alias("destino_sugerido"))


def flag_sensitive(names: DataFrame, sensitive: DataFrame) -> DataFrame:
    """TABLA, sensible: exact, case-sensitive membership in the supplied list."""
    listed = sensitive.select(F.col("table_name").alias("TABLA")).distinct().withColumn("__s", F.lit(True))
    return names.join(listed, "TABLA", "left").select("TABLA", F.coalesce(F.col("__s"), F.lit(False)).alias("sensible"))


def build_catalog(parsed: DataFrame, constraints: DataFrame, sensitive: DataFrame, owner: str) -> DataFrame:
    """One entry per listed table: TABLA, descripcion, destino_sugerido, sensible."""
    names = catalog_names(parsed)
    dest = suggest_destination(names, constraints, owner)
    sens = flag_sensitive(names, sensitive)
    return dest.join(sens, "TABLA").select(
        "TABLA", F.concat(F.lit(DESCRIPTION_PREFIX), F.col("TABLA")).alias("descripcion"),
        "destino_sugerido", "sensible")


def catalog_totals(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Totals logged when the catalog is built (one row)."""
    lines = parsed.join(catalog.select("TABLA", "sensible", "destino_sugerido"), "TABLA", "left")
    return lines.agg(
        F.count(F.lit(1)).cast("long").alias("listed_names"),
        F.count_distinct("TABLA").cast("long").alias("distinct_tables"),
        F.count_if(F.col("sensible")).cast("long").alias("sensitive_listed"),
        F.count_distinct(F.when(F.col("sensible"), F.col("TABLA"))).cast("long").alias("sensitive_tables"),
        F.count_distinct(F.when(F.col("destino_sugerido") == POSTGRES, F.col("TABLA"))).cast("long").alias("postgres_tables"),
        F.count_distinct(F.when(F.col("destino_sugerido") == MONGODB, F.col("TABLA"))).cast("long").alias("mongodb_tables"),
    )


def constraint_columns(constraints: DataFrame, cons_columns: DataFrame, owner: str) -> DataFrame:
    """Constraints of `owner` joined to their columns on owner and name."""
    c = constraints.where(F.col("owner") == owner).select(
        "owner", "constraint_name", "constraint_type", "table_name").distinct()
    cc = cons_columns.where(F.col("owner") == owner).select(
        "owner", "constraint_name", "column_name", "position").distinct()
    return c.join(cc, ["owner", "constraint_name"], "inner").select(
        "owner", "table_name", "constraint_name", "constraint_type", "column_name",
        F.col("position").cast("int").alias("position"))


def constraint_detail(names: DataFrame, cons_cols: DataFrame) -> DataFrame:
    """PK, FK, UNIQUE, CHECK, TABLA: per catalog table, the column of the last
    row of each kind by (constraint_name, position), nulls first; N/A when the
    table has none of that kind."""
    order = F.struct(F.col("constraint_name"), F.col("position"), F.col("column_name"))
    per_kind = []
    for code, name in CONSTRAINT_KINDS:
        is_kind = F.col("constraint_type") == code
        per_kind.append(F.max_by(F.when(is_kind, F.col("column_name")), F.when(is_kind, order)).alias(name))
    kinds = cons_cols.groupBy(F.col("table_name").alias("TABLA")).agg(*per_kind)
    joined = names.join(kinds, "TABLA", "left")
    return joined.select(*[F.coalesce(F.col(n), F.lit(NOT_APPLICABLE)).alias(n) for _, n in CONSTRAINT_KINDS], "TABLA")


def integrity_summary(detail: DataFrame) -> DataFrame:
    """How many tables declare each constraint kind; no rows for no tables."""
    m = detail.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col(c) != NOT_APPLICABLE).alias(c) for c, _, _ in INTEGRITY_KINDS])
    structs = [F.struct(F.lit(label).alias("TIPO_RESTRICCION"), F.col(c).cast("long").alias("TOTAL_ENCONTRADAS"),
                        F.lit(desc).alias("DESCRIPCION")) for c, label, desc in INTEGRITY_KINDS]
    return m.where(F.col("n") > 0).select(F.explode(F.array(*structs)).alias("k")).select("k.*")


def primary_keys(cons_cols: DataFrame) -> DataFrame:
    """TABLA, pk_columns: the declared primary key columns in position order."""
    pk = cons_cols.where(F.col("constraint_type") == "P")
    return pk.groupBy(F.col("table_name").alias("TABLA")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("constraint_name", "position", "column_name"))),
                    lambda x: x["column_name"]).alias("pk_columns"))


def resolve_primary_key(names: DataFrame, cons_cols: DataFrame) -> DataFrame:
    return names.join(primary_keys(cons_cols), "TABLA", "left").select("TABLA", "pk_columns")


def describe_columns(dictionary: DataFrame, owner: str) -> DataFrame:
    """Declared columns of the owner's tables in declared order."""
    return (dictionary.where(F.col("owner") == owner)
            .select(F.col("table_name").alias("TABLA"), "column_id", F.col("column_name").alias("COLUMNA"),
                    F.col("data_type").alias("TIPO_ORACLE"), F.col("nullable").alias("NULLABLE_ORACLE"))
            .dropDuplicates(["TABLA", "column_id"]))


def map_declared_types(dictionary: DataFrame) -> DataFrame:
    d = dictionary.select("owner", "table_name", "column_id", "column_name", "data_type").dropDuplicates(
        ["owner", "table_name", "column_id"])
    return d.select("owner", "table_name", "column_id", "column_name", "data_type",
                    typemap.declared_postgres(F.col("data_type")).alias("SUGERENCIA_POSTGRES"),
                    typemap.declared_mongodb(F.col("data_type")).alias("SUGERENCIA_MONGODB"))


def declared_type_counts(dictionary: DataFrame) -> DataFrame:
    d = dictionary.select("owner", "table_name", "column_id", "data_type").dropDuplicates(
        ["owner", "table_name", "column_id"])
    return d.groupBy("owner", typemap.base_type(F.col("data_type")).alias("base_type")).agg(
        F.count(F.lit(1)).cast("long").alias("columns"), F.count_distinct("table_name").cast("long").alias("tables"))


def heavy_column_flags(dictionary: DataFrame, keywords=HEAVY_KEYWORDS) -> DataFrame:
    d = dictionary.select("owner", "table_name", "column_name").distinct()
    up = F.upper(F.col("column_name"))
    heavy = F.lit(False)
    for k in keywords:
        heavy = heavy | up.contains(k)
    d = d.withColumn("heavy", heavy)
    w = Window.partitionBy("owner", "table_name")
    return d.withColumn("no_column_left", F.min(F.col("heavy").cast("int")).over(w) == 1)


def catalog_dictionary_diff(names: DataFrame, dictionary: DataFrame, owner: str) -> DataFrame:
    dic = dictionary.where(F.col("owner") == owner).select(F.col("table_name").alias("TABLA")).distinct()
    a = names.withColumn("in_catalog", F.lit(True))
    b = dic.withColumn("in_dictionary", F.lit(True))
    j = a.join(b, "TABLA", "full_outer")
    return j.select("TABLA", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary")).where(
        ~(F.col("in_catalog") & F.col("in_dictionary")))


def stats_of_owner(stats: DataFrame, owner: str) -> DataFrame:
    return stats.where(F.col("owner") == owner).dropDuplicates(["owner", "table_name"])


def migration_size_by_destination(catalog: DataFrame, stats: DataFrame, owner: str) -> DataFrame:
    s = stats_of_owner(stats, owner).select(
        F.col("table_name").alias("TABLA"), "num_rows",
        size_from_stats(F.col("avg_row_len"), F.col("num_rows")).alias("mb"))
    j = catalog.select("TABLA", "destino_sugerido").join(s, "TABLA", "left")
    return j.groupBy("destino_sugerido").agg(
        F.count(F.lit(1)).cast("long").alias("tables"),
        F.sum(F.coalesce(F.col("mb"), F.lit(0.0))).cast("double").alias("PESO_ESTIMADO_MB"),
        F.sum(F.coalesce(F.col("num_rows"), F.lit(0))).cast("long").alias("filas"))


def pending_tables(names: DataFrame, stored_tables: DataFrame) -> DataFrame:
    """Catalog tables with no stored report (whatever its mode or stamp)."""
    done = stored_tables.select("TABLA").distinct()
    return names.select("TABLA").join(done, "TABLA", "left_anti")
