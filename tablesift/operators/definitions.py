"""Table definitions for the PostgreSQL side of a migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.functions import typemap
from tablesift.operators.catalog import primary_keys


def _quoted(name: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def _key(kind: str, columns: Column) -> Column:
    return F.concat(F.lit(f"{kind} ("), F.array_join(F.transform(columns, _quoted), ", "), F.lit(")"))


def _column_items(dictionary: DataFrame) -> DataFrame:
    """TABLA, names, items: the columns of each table in declared order.  A name
    declared several times keeps its first declaration."""
    target = typemap.declared_postgres(F.col("data_type"))
    # A bare CHAR holds a single character.
    sized = F.when(target == "CHAR", F.concat(target, F.lit("("), F.col("data_length").cast("long"), F.lit(")")))
    item = F.concat(_quoted(F.col("column_name")), F.lit(" "), F.coalesce(sized, target),
                    F.when(F.col("nullable") == "N", F.lit(" NOT NULL")).otherwise(F.lit("")))
    columns = (dictionary.groupBy(F.col("table_name").alias("TABLA"), "column_name")
               .agg(F.min(F.struct("column_id", item.alias("item"))).alias("first"))
               .groupBy("TABLA").agg(F.array_sort(F.collect_list(F.struct("first", "column_name"))).alias("c")))
    return columns.select("TABLA", F.col("c.column_name").alias("names"), F.col("c.first.item").alias("items"))


def _unique_keys(cons_cols: DataFrame) -> DataFrame:
    """TABLA, unique_keys: the columns of each unique constraint, by its name."""
    keys = (cons_cols.where(F.col("constraint_type") == "U")
            .groupBy(F.col("table_name").alias("TABLA"), "constraint_name")
            .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("c")))
    return keys.groupBy("TABLA").agg(
        F.array_sort(F.collect_list(F.struct("constraint_name", F.col("c.column_name").alias("key"))))["key"]
        .alias("unique_keys"))


def table_definitions(names: DataFrame, dictionary: DataFrame, cons_cols: DataFrame) -> DataFrame:
    """TABLA, definicion: a CREATE TABLE statement with types, required columns,
    the primary key and unique keys.

    `names` holds the tables to define; `dictionary` and `cons_cols` hold one
    owner's rows.  Tables without declared columns are left out, as are keys that
    name a column which the table lacks.  Names keep their case."""
    known = lambda key: F.size(F.array_except(key, "names")) == 0
    keys = F.concat(
        F.when(F.col("pk_columns").isNotNull() & known(F.col("pk_columns")), F.array(_key("PRIMARY KEY", F.col("pk_columns"))))
        .otherwise(F.array()),
        F.transform(F.filter(F.coalesce("unique_keys", F.array()), known), lambda key: _key("UNIQUE", key)))
    return (names.select("TABLA").join(_column_items(dictionary), "TABLA")
            .join(primary_keys(cons_cols), "TABLA", "left").join(_unique_keys(cons_cols), "TABLA", "left")
            .select("TABLA", F.concat(F.lit("CREATE TABLE "), _quoted(F.col("TABLA")), F.lit(" ("),
                                      F.array_join(F.concat("items", keys), ", "), F.lit(")")).alias("definicion")))


def write_script(definitions: DataFrame, out: str) -> None:
    """Write the statements as text files in the new folder `out`, each ended by
    a semicolon.  No statement needs another, so the files may run in any order."""
    definitions.select(F.concat("definicion", F.lit(";"))).write.text(out)
