"""Storage of audit reports as datasets, append-only and versioned.

Layout under one root per audit mode; every write of a table's report gets a
new version (a sortable id) and nothing is ever deleted:

    <root>/rows/<TABLA>/run=<v>/SECTION=CLEAN|DIRTY/   clean and rejected rows
    <root>/columns/TABLA=<t>/run=<v>/                  column detail (DETALLE_COLUMNAS)
    <root>/constraints/TABLA=<t>/run=<v>/              constraint detail of the table
    <root>/volume/TABLA=<t>/run=<v>/                   volume class of the table
    <root>/status/TABLA=<t>/run=<v>/                   outcome of one audit of the table
    <root>/notices/TABLA=<t>/run=<v>/                  fixed notice for an empty CLEAN or DIRTY section
    <root>/summary/TABLA=<t>/run=<v>/                  summary (ANALISIS_TECNICO), written last
    <root>/master/run=<v>/<SECTION>/                   master-report sections

The summary is the commit marker: a table's standing report is the version of
its latest summary, and readers take every other section at that version.
Rewriting a table therefore replaces its report for every reader while the
earlier files stay in place.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.operators.cleanse import REASON_COLUMN
from tablesift.operators.frames import union_all
from tablesift.operators.master import audit_status
from tablesift.session import new_work_dir

RUN = "run"
# Characters that a folder name writes as a percent sign and their code.
UNSAFE = re.compile(r"[\x00-\x1F\x7F\"#%'*/:=?\\{}\[\]^]")


def new_version() -> str:
    """A sortable, unique version id: nanosecond clock, then random."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


ROW_SUMMARY_SCHEMA = T.StructType([
    T.StructField("TABLA", T.StringType()),
    T.StructField("TOTAL_FILAS_ORACLE", T.LongType()),
    T.StructField("PESO_ESTIMADO_MB", T.DoubleType()),
    T.StructField("FILAS_LIMPIAS", T.LongType()),
    T.StructField("FILAS_CON_ERROR", T.LongType()),
    T.StructField("COLUMNAS_TOTALES", T.LongType()),
    T.StructField("COLUMNAS_MUERTAS", T.LongType()),
    T.StructField("SENSIBLE", T.StringType()),
    T.StructField("INDICE_CALIDAD", T.StringType()),
    T.StructField("modo", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

COLUMN_DETAIL_SCHEMA = T.StructType([
    T.StructField("TABLA", T.StringType()),
    T.StructField("COLUMNA", T.StringType()),
    T.StructField("TIPO_ORACLE_PANDAS", T.StringType()),
    T.StructField("TIPO_ORACLE", T.StringType()),
    T.StructField("SUGERENCIA_POSTGRES", T.StringType()),
    T.StructField("SUGERENCIA_MONGODB", T.StringType()),
    T.StructField("NULLABLE_ORACLE", T.StringType()),
    T.StructField("CANTIDAD_NULOS", T.LongType()),
    T.StructField("PORCENTAJE_NULOS", T.StringType()),
    T.StructField("ESTADO_COLUMNA", T.StringType()),
])

STATUS_SCHEMA = "status_id bigint, run_id bigint, TABLA string, estado string, mensaje string, written_at timestamp_ntz"
CONSTRAINT_SCHEMA = "PK string, FK string, `UNIQUE` string, `CHECK` string, TABLA string"
VOLUME_SCHEMA = "TABLA string, registros bigint, clase string"
NOTICE_SCHEMA = "TABLA string, section string, INFO string"

# Larger tables are stored in more files, none of which grows with the table.
MAX_RECORDS_PER_FILE = 1_000_000

# Sections of a master report.
MASTER_GENERAL = "INVENTARIO_GENERAL"
MASTER_TYPES = "CATALOGO_TIPOS_DATOS"
MASTER_CONSTRAINTS = "DETALLE_CONSTRAINTS"
MASTER_INTEGRITY = "RESUMEN_INTEGRIDAD"
VOLUME_SECTIONS = ("TABLAS_VACIAS", "TABLAS_MASIVAS", "TABLAS_POCOS_REGISTROS")

SECTION = "SECTION"
CLEAN = "CLEAN"
DIRTY = "DIRTY"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class ReportStore:
    """Per-table and master-report datasets under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # --- writing ---------------------------------------------------------------------

    def write_tables(self, df: DataFrame, section: str, version: str) -> None:
        """Add one version of several tables' rows to a section (append only).
        No other write to the section may run meanwhile: it would share the
        folder in which Spark keeps unfinished files."""
        (df.coalesce(1).withColumn(RUN, F.lit(version)).write.mode("append")
         .partitionBy("TABLA", RUN).parquet(self.path(section)))

    def write_rows(self, annotated: DataFrame, columns: list[str], tabla: str, metrics: list, version: str) -> dict:
        """Write the clean and dirty rows of one table in one pass: the
        `columns` plus the reason, partitioned by SECTION, in a new version
        folder.  The aggregate `metrics` are gathered by observing that same
        pass and returned with `__clean` and `__dirty` counts.  An empty
        section is still stored, typed, with no rows."""
        obs = Observation(f"rows-{tabla}-{version}")
        dirty = F.col(REASON_COLUMN) != ""
        observed = annotated.observe(obs, F.count_if(~dirty).alias("__clean"), F.count_if(dirty).alias("__dirty"),
                                     *metrics)
        out = observed.select(*[F.col(f"`{c}`") for c in columns], F.col(REASON_COLUMN))
        base = self.path("rows", tabla, f"{RUN}={version}")
        row_section = F.when(~dirty, F.lit(CLEAN)).otherwise(F.lit(DIRTY))
        (out.withColumn(SECTION, row_section).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(SECTION).parquet(base))
        got = obs.get
        empty = annotated.select(*[F.col(f"`{c}`") for c in columns], F.col(REASON_COLUMN)).limit(0)
        for section, n in ((CLEAN, got["__clean"]), (DIRTY, got["__dirty"])):
            if n == 0:
                empty.write.parquet(f"{base}/{SECTION}={section}")
        return got

    def write_section(self, df: DataFrame, section: str, tabla: str, version: str,
                      schema: T.StructType | None = None) -> None:
        """Write one table's rows of a section into a folder of their own, so
        several tables can be written at a time."""
        if schema is not None:
            df = _conform(df, schema)
        folder = UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", tabla)
        df.drop("TABLA").coalesce(1).write.parquet(self.path(section, f"TABLA={folder}", f"{RUN}={version}"))

    def write_status(self, version: str, outcomes: list[tuple[str, str, str | None]]) -> None:
        """Record how a run's attempts at tables ended, in order: name, outcome,
        error.  The clock in the version numbers the run."""
        first, run = time.time_ns(), int(version.split("-")[0])
        rows = [(first + i, run, *outcome) for i, outcome in enumerate(outcomes)]
        df = self.spark.createDataFrame(rows, "status_id long, run_id long, TABLA string, estado string, mensaje string")
        self.write_tables(df.withColumn("written_at", F.localtimestamp()), "status", new_version())

    def write_master(self, sections: dict[str, DataFrame]) -> str:
        """Write one master report, every section in a new version folder."""
        version = new_version()
        for name, df in sections.items():
            df.write.parquet(self.path("master", f"{RUN}={version}", name))
        return version

    # --- reading ---------------------------------------------------------------------

    def _read_versions(self, section: str, schema) -> DataFrame:
        struct = schema if isinstance(schema, T.StructType) else self.spark.createDataFrame([], schema).schema
        full = T.StructType(list(struct.fields) + [T.StructField(RUN, T.StringType())])
        df = self.spark.read.schema(full).option("ignoreCorruptFiles", True).parquet(self.path(section))
        return df.select(*[F.col(f"`{n}`") for n in full.fieldNames()])

    def has_section(self, section: str) -> bool:
        from tablesift.session import hadoop_path_exists
        return hadoop_path_exists(self.spark, self.path(section))

    def committed(self) -> DataFrame:
        """(TABLA, run): the version of each table's latest summary."""
        if not self.has_section("summary"):
            return self.spark.createDataFrame([], f"TABLA string, {RUN} string")
        v = self._read_versions("summary", ROW_SUMMARY_SCHEMA)
        return v.groupBy("TABLA").agg(F.max(RUN).alias(RUN))

    def read_section(self, section: str, schema) -> DataFrame:
        """A stored section at each table's committed version, in its
        declared column order; an unreadable report file is skipped."""
        names = (schema.fieldNames() if isinstance(schema, T.StructType)
                 else self.spark.createDataFrame([], schema).columns)
        if not self.has_section(section):
            return self.spark.createDataFrame([], schema)
        v = self._read_versions(section, schema)
        return v.join(self.committed(), ["TABLA", RUN], "left_semi").select(*[F.col(f"`{n}`") for n in names])

    def damaged_files(self) -> DataFrame:
        """`section`, `file`: stored report files that no row can be read from.
        Readers skip them, so the tables they belong to lack these rows."""
        parts = []
        for section, schema in (("summary", ROW_SUMMARY_SCHEMA), ("columns", COLUMN_DETAIL_SCHEMA)):
            if self.has_section(section):
                files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                         .option("pathGlobFilter", "*.parquet").load(self.path(section)))
                read = (self.spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(self.path(section))
                        .select(F.col("_metadata.file_path").alias("file"), "SENSIBLE" if section == "summary" else "COLUMNA")
                        .select("file").distinct())
                parts.append(files.select(F.lit(section).alias("section"), F.col("_metadata.file_path").alias("file"))
                             .join(read, "file", "left_anti").select("section", "file"))
        return union_all(parts) if parts else self.spark.createDataFrame([], "section string, file string")

    def statuses(self) -> DataFrame:
        """Every attempt at a table, committed or not."""
        return self._read_versions("status", STATUS_SCHEMA).drop(RUN)

    def latest_status(self) -> DataFrame:
        """TABLA, estado, mensaje: how each table's latest audit ended."""
        return audit_status(self.statuses()).groupBy("TABLA").agg(
            F.max_by(F.struct("estado", "mensaje"), "run_id").alias("last")).select("TABLA", "last.*")

    def summaries(self) -> DataFrame:
        return self.read_section("summary", ROW_SUMMARY_SCHEMA)

    def notices(self) -> DataFrame:
        """Notices standing in the empty sections of current reports."""
        return self.read_section("notices", NOTICE_SCHEMA)

    def column_details(self) -> DataFrame:
        return self.read_section("columns", COLUMN_DETAIL_SCHEMA)

    def stored_tables(self) -> DataFrame:
        """Tables with a stored summary (the commit marker)."""
        return self.committed().select("TABLA")

    def committed_version(self, tabla: str) -> str | None:
        rows = self.committed().where(F.col("TABLA") == tabla).collect()
        return rows[0][RUN] if rows else None

    def read_rows(self, tabla: str, section: str) -> DataFrame:
        version = self.committed_version(tabla)
        if version is None:
            raise LookupError(f"no committed report for {tabla}")
        df = self.spark.read.parquet(self.path("rows", tabla, f"{RUN}={version}", f"{SECTION}={section}"))
        return df.drop(REASON_COLUMN) if section == CLEAN else df

    def master_version(self) -> str | None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path("master"))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        runs = sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{RUN}="))
        return runs[-1] if runs else None

    def read_master(self, name: str) -> DataFrame:
        """A section of the latest master report."""
        return self.spark.read.parquet(self.path("master", f"{RUN}={self.master_version()}", name))


def volume_sections(lists: DataFrame) -> dict[str, DataFrame]:
    """The volume lists as one section each, kept when empty."""
    return {name: lists.where(F.col("lista") == name).select("nombre", "registros") for name in VOLUME_SECTIONS}


def store_sections(spark: SparkSession, sections: dict[str, DataFrame]) -> ReportStore:
    """A store of its own that holds these sections of a master report."""
    store = ReportStore(spark, new_work_dir(spark, "master"))
    store.write_master(sections)
    return store
