"""tablesift: a Spark-native audit of relational tables before a migration.

The library cleanses source tables, splits their rows into clean and rejected
sets with the reasons for each rejection, profiles nulls, dead columns and
size, catalogs declared constraints, suggests PostgreSQL and MongoDB target
types, and rolls the findings up into a schema-wide master report that can be
resumed or rebuilt from run logs.  Every step is a DataFrame operation, so the
same checks run on a table of any size.
"""

__version__ = "0.1.0"
