"""Catalog queries: the table listing, destinations, sensitivity and the
declared constraints and columns of the audited owner."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablesift.operators import catalog as cat
from tablesift.session import new_work_dir
from tablesift.plans.settings import constraint_columns as _constraint_columns
from tablesift.sinks import reports as rp
from tablesift.sources.listing import parse_table_list as _parse
from tablesift.sources.tables import AUDITED_OWNER, read_table


def parse_table_list(spark: SparkSession, root: str) -> DataFrame:
    """One table name per meaningful line of the listing: line_no, TABLA."""
    return _parse(read_table(spark, root, "table_listing"))


def catalog_names(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_names(parse_table_list(spark, root))


log = logging.getLogger(__name__)


def catalog_of(spark: SparkSession, root: str) -> DataFrame:
    """The audit catalog as a lazy plan: one entry per listed table."""
    return cat.build_catalog(parse_table_list(spark, root), read_table(spark, root, "dict_constraints"),
                             read_table(spark, root, "sensitive_names"), AUDITED_OWNER)


def write_catalog(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the catalog, store it as a table in the new folder `out` (an
    existing folder is an error), log its totals and return the stored table."""
    catalog = catalog_of(spark, root)
    catalog.write.parquet(out)
    stored = spark.read.parquet(out)
    totals = cat.catalog_totals(parse_table_list(spark, root), stored).collect()[0].asDict()
    log.info("catalog built: %s", ", ".join(f"{k}={v}" for k, v in totals.items()))
    return stored


def build_table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The audit catalog, stored as a table and read back."""
    return write_catalog(spark, root, new_work_dir(spark, "catalog"))


def catalog_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts reported when the catalog is built."""
    return cat.catalog_totals(parse_table_list(spark, root), catalog_of(spark, root))


def suggest_destination(spark: SparkSession, root: str) -> DataFrame:
    """PostgreSQL for related tables, MongoDB for the rest."""
    return cat.suggest_destination(catalog_names(spark, root), read_table(spark, root, "dict_constraints"),
                                   AUDITED_OWNER)


def flag_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables named in the supplied sensitive list."""
    return cat.flag_sensitive(catalog_names(spark, root), read_table(spark, root, "sensitive_names"))


def constraint_columns(spark: SparkSession, root: str) -> DataFrame:
    """Declared constraints of the audited owner with their columns."""
    return _constraint_columns(spark, root, AUDITED_OWNER)


def constraint_detail(spark: SparkSession, root: str) -> DataFrame:
    """One column per constraint kind for every catalog table."""
    return cat.constraint_detail(catalog_names(spark, root), _constraint_columns(spark, root, AUDITED_OWNER))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many catalog tables declare each constraint kind.  The detail and
    the totals are stored as sections of a master report; an empty catalog has
    neither."""
    detail = constraint_detail(spark, root)
    totals = cat.integrity_summary(detail)
    if detail.isEmpty():
        return totals
    return rp.store_sections(spark, {rp.MASTER_CONSTRAINTS: detail, rp.MASTER_INTEGRITY: totals}).read_master(
        rp.MASTER_INTEGRITY)


def resolve_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """The full declared primary key of every catalog table."""
    return cat.resolve_primary_key(catalog_names(spark, root), _constraint_columns(spark, root, AUDITED_OWNER))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns of the audited owner's tables."""
    return cat.describe_columns(read_table(spark, root, "dict_columns"), AUDITED_OWNER)


def map_declared_types(spark: SparkSession, root: str) -> DataFrame:
    """Target-type suggestions for every declared column of every owner."""
    return cat.map_declared_types(read_table(spark, root, "dict_columns"))


def declared_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns and tables per owner and base type."""
    return cat.declared_type_counts(read_table(spark, root, "dict_columns"))


def heavy_column_flags(spark: SparkSession, root: str) -> DataFrame:
    """Heavy dictionary columns and tables left with no profiled column."""
    return cat.heavy_column_flags(read_table(spark, root, "dict_columns"))


def catalog_dictionary_diff(spark: SparkSession, root: str) -> DataFrame:
    """Listed tables missing from the dictionary and the reverse."""
    return cat.catalog_dictionary_diff(catalog_names(spark, root), read_table(spark, root, "dict_columns"),
                                       AUDITED_OWNER)


def migration_size_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Estimated size of catalog tables per suggested destination."""
    return cat.migration_size_by_destination(catalog_of(spark, root), read_table(spark, root, "table_stats"),
                                             AUDITED_OWNER)


def resume_pending_tables(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables with no stored report, i.e. still to audit."""
    return cat.pending_tables(catalog_names(spark, root), read_table(spark, root, "report_summary"))
