"""Master-report sections over the stored per-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesift.operators import catalog as cat
from tablesift.operators import master as ms
from tablesift.session import new_work_dir
from tablesift.sinks import reports as rp
from tablesift.sources.tables import read_table

# Cutoff of the reports a rebuilt master report takes (stored wall clock).
AS_OF_CUTOFF = "2025-05-01 00:00:00"


def _summary(spark, root):
    return read_table(spark, root, "report_summary")


def _columns(spark, root):
    return read_table(spark, root, "report_columns")


def latest_table_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report that stands for each table after reruns."""
    return ms.latest_table_reports(_summary(spark, root))


def general_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each table's latest report, both modes, stored as a section
    of a master report; without reports there is no section."""
    general = ms.general_inventory(_summary(spark, root))
    if general.isEmpty():
        return general
    return rp.store_sections(spark, {rp.MASTER_GENERAL: general}).read_master(rp.MASTER_GENERAL)


def type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct inferred types and targets of latest row-mode reports, stored as
    a section of a master report, which may be empty."""
    types = ms.type_catalog(_summary(spark, root), _columns(spark, root))
    stored = rp.store_sections(spark, {rp.MASTER_TYPES: types}).read_master(rp.MASTER_TYPES)
    return stored.orderBy(*stored.columns)


def type_catalog_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Type catalog over latest reports of both modes."""
    return ms.type_catalog_mixed(_summary(spark, root), _columns(spark, root))


def empty_section_notice(spark: SparkSession, root: str) -> DataFrame:
    """Notices for empty clean or dirty sections of latest row-mode reports."""
    return ms.empty_section_notice(_summary(spark, root))


def reports_as_of(spark: SparkSession, root: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Reports written strictly before the cutoff."""
    return ms.reports_as_of(_summary(spark, root), cutoff)


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed between the last two reports of each table and mode."""
    return ms.report_changes(_summary(spark, root), _columns(spark, root))


def audit_status(spark: SparkSession, root: str) -> DataFrame:
    """How each table ended in each stored audit run."""
    return ms.audit_status(read_table(spark, root, "report_status"))


def restore_constraints(spark: SparkSession, summary: DataFrame, constraints: DataFrame, out: str,
                        cutoff: str = AS_OF_CUTOFF) -> rp.ReportStore:
    """Write the constraint sections of a lost master report into the store
    `out`, from the detail stored before `cutoff`.  Without any, no section is
    written.  Other stores stay as they are."""
    store, detail = rp.ReportStore(spark, out), ms.constraints_as_of(summary, constraints, cutoff)
    if not detail.isEmpty():
        store.write_master({rp.MASTER_CONSTRAINTS: detail, rp.MASTER_INTEGRITY: cat.integrity_summary(detail)})
    return store


def restore_constraint_sections(spark: SparkSession, root: str) -> DataFrame:
    """Constraint detail as stored with the tables' reports, written as sections
    of a master report of its own and read back."""
    summary, constraints = _summary(spark, root), read_table(spark, root, "report_constraints")
    store = restore_constraints(spark, summary, constraints, new_work_dir(spark, "restored-master"))
    if store.master_version() is None:
        return ms.constraints_as_of(summary, constraints, AS_OF_CUTOFF)
    return store.read_master(rp.MASTER_CONSTRAINTS)
