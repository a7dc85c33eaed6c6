"""The order in which related tables can be loaded.

Paths between tables are found by joining the paths known so far with themselves,
so the number of rounds grows with the logarithm of the longest chain.  Most tables
of a schema are referenced by no other.  No path leads through these, so their
place follows from the tables that they reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.session import checkpoint_root


def declared_references(constraints: DataFrame) -> DataFrame:
    """TABLA, TABLA_REF: tables with a foreign key and the tables that declare
    the constraints which these keys name.  `constraints` holds one owner's rows."""
    keys = constraints.select(F.col("constraint_name").alias("r_constraint_name"), F.col("table_name").alias("TABLA_REF"))
    return (constraints.where("constraint_type = 'R'").join(keys, "r_constraint_name")
            .select(F.col("table_name").alias("TABLA"), "TABLA_REF").distinct())


def _paths(links: DataFrame, longest: int | None = None) -> DataFrame:
    """a, b, steps: every pair of ends of a path, and the length of the longest
    path between them.  Lengths stop at `longest`, which circles need."""
    steps = F.col("steps") if longest is None else F.least("steps", F.lit(longest))
    paths = links.toDF("a", "b").where("a != b").distinct().withColumn("steps", F.lit(1).cast("long")).checkpoint()
    before = None
    while (state := paths.agg(F.count(F.lit(1)), F.sum("steps")).first()) != before:
        before = state
        onward = paths.toDF("b", "c", "more")
        joined = paths.join(onward, "b").select("a", F.col("c").alias("b"), (F.col("steps") + F.col("more")).alias("steps"))
        paths = (paths.union(joined).withColumn("steps", steps).groupBy("a", "b").agg(F.max("steps").alias("steps"))
                 .checkpoint())
    return paths


def _inner(links: DataFrame, a: str, b: str) -> DataFrame:
    """The links from tables that are themselves referenced."""
    return links.join(links.select(F.col(b).alias(a)).distinct(), a, "left_semi").select(a, b)


def load_order(tables: DataFrame, references: DataFrame) -> DataFrame:
    """TABLA, nivel, grupo for each row of `tables` (TABLA, distinct).

    `references` holds TABLA and TABLA_REF.  Tables that reference each other in
    a circle form one group, named by its first table; they need loading
    together, with their keys off.  A group that references no other has level 0,
    any other one more than the highest level that it references, so loading by
    level puts every table after those that it needs.  References to a table
    itself, repeated ones and ones from or to tables not in `tables` count for
    nothing."""
    checkpoint_root(tables.sparkSession)
    links = (references.where("TABLA != TABLA_REF").join(tables, "TABLA", "left_semi")
             .join(tables.select(F.col("TABLA").alias("TABLA_REF")), "TABLA_REF", "left_semi")
             .select("TABLA", "TABLA_REF").distinct().checkpoint())
    reached = _paths(_inner(links, "TABLA", "TABLA_REF"), longest=1).select("a", "b")
    circles = (reached.join(reached.toDF("b", "a"), ["a", "b"]).groupBy(F.col("a").alias("TABLA"))
               .agg(F.min("b").alias("least")))
    groups = (tables.join(circles, "TABLA", "left")
              .select("TABLA", F.least("TABLA", "least").alias("grupo")).checkpoint())
    of = lambda table, group: groups.select(F.col("TABLA").alias(table), F.col("grupo").alias(group))
    between = (links.join(of("TABLA", "g"), "TABLA").join(of("TABLA_REF", "h"), "TABLA_REF")
               .where("g != h").select("g", "h").distinct().checkpoint())
    below = _paths(_inner(between, "g", "h")).groupBy(F.col("a").alias("h")).agg(F.max("steps").alias("below"))
    levels = (between.join(below, "h", "left").groupBy(F.col("g").alias("grupo"))
              .agg(F.max(F.coalesce("below", F.lit(0)) + 1).alias("nivel")))
    return groups.join(levels, "grupo", "left").select("TABLA", F.coalesce("nivel", F.lit(0).cast("long")).alias("nivel"), "grupo")
