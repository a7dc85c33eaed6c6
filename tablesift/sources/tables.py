"""Reading the tables of a data root.

A data root is a folder that holds one Parquet dataset per table, named
`<table>.parquet`.  Source tables are addressed by their upper-case catalog
name; `SOURCE_TABLES` maps the audited owner's names to dataset names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Catalog name of each source table held as a dataset in the data root.
SOURCE_TABLES = {"OFERENTES": "oferentes", "VACANTES": "vacantes"}

# Owner (schema) whose tables are audited.
AUDITED_OWNER = "EMPLEO"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one dataset of the data root with its own schema."""
    return spark.read.parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = 30000) -> DataFrame:
    """Read a table of a live database in parallel slices of a numeric or
    date column; rows stream in `fetch_size` batches per slice."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
