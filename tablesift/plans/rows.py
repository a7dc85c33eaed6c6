"""Row-mode queries over one source table: cleansing, rules and findings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.text import col, has_question_mark, is_invalid_email, scrub
from tablesift.operators import cleanse as cl
from tablesift.operators import profile as pf
from tablesift.operators.frames import union_all
from tablesift.operators import rules as ru
from tablesift.plans.settings import declared_keys, rule_settings, sensitive_names, with_sensitivity
from tablesift.session import new_work_dir
from tablesift.sources.tables import SOURCE_TABLES, read_table

JOB_SEEKERS = "OFERENTES"
JOB_OFFERS = "VACANTES"

# Registration window extracted by the filtered read.
DATE_WINDOW = ("2025-04-01 00:00:00", "2025-05-01 00:00:00")


@dataclass
class RowAudit:
    """One table's row-mode audit as lazy plans over a single source read."""

    tabla: str
    cleansed: DataFrame
    settings: ru.RuleSettings
    joined: DataFrame
    flags: list

    @property
    def annotated(self) -> DataFrame:
        keep = [col(c) for c in self.cleansed.columns]
        return self.joined.select(*keep, ru.reason_column(self.flags).alias(cl.REASON_COLUMN))

    def metrics(self) -> DataFrame:
        return pf.row_mode_metrics(self.joined, ru.dirty_column(self.flags))

    def summary(self, sensitive: DataFrame) -> DataFrame:
        return with_sensitivity(pf.summary_row(self.joined, self.metrics(), self.tabla), sensitive).select(
            *SUMMARY_COLUMNS)

    def column_detail(self) -> DataFrame:
        m = pf.row_mode_metrics(self.cleansed)
        return pf.column_detail_rows(self.cleansed, m, self.tabla)


SUMMARY_COLUMNS = ["TABLA", "TOTAL_FILAS_ORACLE", "PESO_ESTIMADO_MB", "FILAS_LIMPIAS", "FILAS_CON_ERROR",
                   "COLUMNAS_TOTALES", "COLUMNAS_MUERTAS", "SENSIBLE", "INDICE_CALIDAD"]
COLUMN_DETAIL_COLUMNS = ["TABLA", "COLUMNA", "TIPO_ORACLE_PANDAS", "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB",
                         "CANTIDAD_NULOS", "PORCENTAJE_NULOS", "ESTADO_COLUMNA"]


def row_audit(spark: SparkSession, root: str, tabla: str, raw: DataFrame | None = None,
              settings: ru.RuleSettings | None = None) -> RowAudit:
    """Plans for one table; its rows and rules are looked up unless given."""
    raw = read_table(spark, root, SOURCE_TABLES[tabla]) if raw is None else raw
    settings = rule_settings(spark, root, tabla) if settings is None else settings
    cleansed = cl.cleanse(raw)
    joined, flags = ru.flagged(cleansed, settings)
    return RowAudit(tabla, cleansed, settings, joined, flags)


def _visible(df: DataFrame) -> DataFrame:
    return df.select(*[col(c) for c in cl.visible_columns(df)])


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed job-seeker rows, each with the ordered reasons it is rejected
    for (empty when clean)."""
    return _visible(row_audit(spark, root, JOB_SEEKERS).annotated)


def rejection_reasons_vacantes(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed job-offer rows with their ordered reasons: the declared key
    is the (employer, sequence) pair and the numeric column whose name says
    e-mail fails the address rule whenever it holds a value."""
    return _visible(row_audit(spark, root, JOB_OFFERS).annotated)


def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that pass every rule, stored as a dataset ready for migration."""
    rows = ru.clean_rows(_visible(row_audit(spark, root, JOB_SEEKERS).annotated))
    return _write_and_read(spark, rows, "clean-rows")


def dirty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break a rule, with their reasons, stored as a quarantine."""
    rows = ru.dirty_rows(_visible(row_audit(spark, root, JOB_SEEKERS).annotated))
    return _write_and_read(spark, rows, "quarantine")


def _key_findings(df: DataFrame, key) -> DataFrame:
    reps = ru.repeated_keys(df.select(*[col(k) for k in key]), key, "n_rows")
    aliases = [f"__k{i}" for i in range(len(key))]
    reps = reps.select(*[col(k).alias(a) for k, a in zip(key, aliases)], "n_rows")
    cond = None
    for k, a in zip(key, aliases):
        c = df[f"`{k}`"].eqNullSafe(reps[a])
        cond = c if cond is None else cond & c
    return df.join(reps, cond, "inner").select(
        *[col(k) for k in key], F.col("n_rows").cast("long"), F.lit(ru.duplicate_token(key) + ru.SEPARATOR).alias("reason"))


def flag_duplicate_key(spark: SparkSession, root: str) -> DataFrame:
    """Every job-seeker row whose declared key value is shared by another row."""
    key = rule_settings(spark, root, JOB_SEEKERS).key
    return _key_findings(read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS]), key)


def flag_duplicate_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Every job-offer row whose whole declared (multi-column) key repeats."""
    key = rule_settings(spark, root, JOB_OFFERS).key
    return _key_findings(read_table(spark, root, SOURCE_TABLES[JOB_OFFERS]), key)


def _cleansed_seekers(spark: SparkSession, root: str) -> DataFrame:
    return cl.cleanse(read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS]))


def flag_required_nulls(spark: SparkSession, root: str) -> DataFrame:
    """One finding per job-seeker row and required column left null."""
    c = _cleansed_seekers(spark, root)
    settings = rule_settings(spark, root, JOB_SEEKERS)
    pairs = [(n, ru.required_token(n), ru._required_null(c, n)) for n in settings.required if n in c.columns]
    return ru.findings(c, "ID_OFERENTE", pairs, with_value=False)


def flag_corrupt_text(spark: SparkSession, root: str) -> DataFrame:
    """One finding per cleansed text value holding a '?'."""
    c = _cleansed_seekers(spark, root)
    strings = [f.name for f in c.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = [(n, ru.corrupt_token(n), has_question_mark(col(n))) for n in strings]
    return ru.findings(c, "ID_OFERENTE", pairs)


def flag_invalid_email(spark: SparkSession, root: str) -> DataFrame:
    """One finding per malformed value of an e-mail column."""
    c = _cleansed_seekers(spark, root)
    pairs = [(n, ru.email_token(n), is_invalid_email(col(n))) for n in ru.email_columns(cl.visible_columns(c))]
    return ru.findings(c, "ID_OFERENTE", pairs)


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying each reason, and their share of all rows; one pass."""
    a = row_audit(spark, root, JOB_SEEKERS)
    m = a.joined.agg(F.count(F.lit(1)).alias("__all"),
                     *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(a.flags)])
    structs = [F.struct(F.lit(tok).alias("reason"), F.col(f"r{i}").cast("long").alias("rows")) for i, (tok, _) in enumerate(a.flags)]
    out = m.select("__all", F.explode(F.array(*structs)).alias("r")).select(
        "r.reason", "r.rows", (F.col("r.rows").cast("double") / F.col("__all").cast("double") * F.lit(100.0)).alias("share"))
    return out.where(F.col("rows") > 0)


def quality_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Clean-row share per municipality (null municipalities form one group).
    Grouping aggregates partially in every task, so a municipality holding a
    large share of rows does not overload one task."""
    from tablesift.functions.numbers import percent_text
    a = row_audit(spark, root, JOB_SEEKERS)
    dirty = ru.dirty_column(a.flags)
    g = a.joined.groupBy("ID_MUNICIPIO").agg(F.count(F.lit(1)).cast("long").alias("total_rows"),
                                            F.count_if(dirty).cast("long").alias("dirty_rows"))
    return g.select("ID_MUNICIPIO", "total_rows", "dirty_rows",
                    percent_text(F.col("total_rows") - F.col("dirty_rows"), F.col("total_rows")).alias("INDICE_CALIDAD"))


def quality_by_employer(spark: SparkSession, root: str) -> DataFrame:
    """Clean-row share of job offers per employer, to find the employers whose
    offers are rejected most; one employer may hold a large share of offers,
    which partial aggregation absorbs."""
    from tablesift.functions.numbers import percent_text
    a = row_audit(spark, root, JOB_OFFERS)
    dirty = ru.dirty_column(a.flags)
    g = a.joined.groupBy("ID_EMPRESA").agg(F.count(F.lit(1)).cast("long").alias("total_rows"),
                                          F.count_if(dirty).cast("long").alias("dirty_rows"))
    return g.select("ID_EMPRESA", "total_rows", "dirty_rows",
                    percent_text(F.col("total_rows") - F.col("dirty_rows"), F.col("total_rows")).alias("INDICE_CALIDAD"))


def email_domains(df: DataFrame, tabla: str) -> DataFrame:
    """TABLA, COLUMNA, dominio, rows, share for the text e-mail columns of a
    cleansed table: the domain is the text after the last '@', stripped and
    lower-cased (null without an '@' or when empty); share is the domain's
    rows over the column's non-null values, times 100."""
    from tablesift.functions.text import strip
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and f.name in ru.email_columns(cl.visible_columns(df))]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "TABLA string, COLUMNA string, dominio string, rows bigint, share double")
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("COLUMNA"), col(n).alias("v")) for n in names]))
                      .alias("c")).select("c.COLUMNA", "c.v").where(F.col("v").isNotNull())
    domain = F.when(F.col("v").contains("@"), F.lower(strip(F.substring_index(F.col("v"), "@", -1))))
    domain = F.when(domain != "", domain)
    per = cells.groupBy("COLUMNA", domain.alias("dominio")).agg(F.count(F.lit(1)).alias("rows"))
    # Column totals are one row per e-mail column; joined back, they keep
    # the many domains of a column spread over tasks.
    totals = per.groupBy("COLUMNA").agg(F.sum("rows").alias("__all"))
    share = F.col("rows").cast("double") / F.col("__all").cast("double") * 100.0
    return per.join(totals, "COLUMNA").select(F.lit(tabla).alias("TABLA"), "COLUMNA", "dominio",
                                              F.col("rows").cast("long"), share.alias("share"))


def email_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per e-mail domain in each e-mail column of the source tables, to
    spot placeholder, misspelled and free-mail domains before migrating
    contact data.  Values are cleansed first; a domain holding most rows is
    pre-aggregated in every task."""
    parts = [email_domains(cl.cleanse(read_table(spark, root, SOURCE_TABLES[t])), t) for t in sorted(SOURCE_TABLES)]
    return union_all(parts)


def duplicate_key_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each repeated job-seeker key: rows sharing it and distinct versions."""
    raw = read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS])
    return pf.duplicate_key_groups(raw, "ID_OFERENTE")


def scrub_control_chars(spark: SparkSession, root: str) -> DataFrame:
    """Job-seeker text columns with control and replacement characters removed."""
    raw = read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS])
    strings = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    return raw.select(col("ID_OFERENTE"), *[scrub(col(n)).alias(n) for n in strings])


def normalize_types(spark: SparkSession, root: str) -> DataFrame:
    """Job-seeker dates as fixed-format text."""
    raw = read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS])
    dates = [f.name for f in raw.schema.fields
             if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    return cl.normalize_types(raw.select(col("ID_OFERENTE"), *[col(d) for d in dates]))


def mask_binary_columns(spark: SparkSession, root: str) -> DataFrame:
    """Job-seeker photos emptied, with a flag of which were present."""
    raw = read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS])
    return cl.mask_binary(raw.select("ID_OFERENTE", "FOTO"))


def extract_by_date_range(spark: SparkSession, root: str, window=DATE_WINDOW) -> DataFrame:
    """Job-seeker rows registered in [start, end), read with the filter pushed
    into the scan."""
    start, end = window
    raw = read_table(spark, root, SOURCE_TABLES[JOB_SEEKERS])
    ts = F.col("FECHA_REGISTRO")
    return raw.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row-mode summary (rows, size, clean and dirty rows, columns, dead
    columns, sensitivity, quality index) of each source table."""
    sens = sensitive_names(spark, root)
    keys = declared_keys(spark, root, sorted(SOURCE_TABLES))
    parts = [row_audit(spark, root, t, settings=rule_settings(spark, root, t, keys[t])).summary(sens)
             for t in sorted(SOURCE_TABLES)]
    return union_all(parts)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row-mode column detail of each source table (no rule is needed, so
    no key lookup or key join is planned)."""
    parts = [row_audit(spark, root, t, settings=ru.RuleSettings()).column_detail().select(*COLUMN_DETAIL_COLUMNS)
             for t in sorted(SOURCE_TABLES)]
    return union_all(parts)


def map_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type and target suggestions per profiled column."""
    return column_profile(spark, root).select("TABLA", "COLUMNA", "TIPO_ORACLE_PANDAS",
                                              "SUGERENCIA_POSTGRES", "SUGERENCIA_MONGODB")


def size_from_data(spark: SparkSession, root: str) -> DataFrame:
    """Size in MiB of each source table's cleansed, profiled values."""
    parts = []
    for t in sorted(SOURCE_TABLES):
        c = row_audit(spark, root, t, settings=ru.RuleSettings()).cleansed
        parts.append(c.agg(F.sum(pf.row_bytes(c)).alias("b")).select(
            F.lit(t).alias("TABLA"), pf.mib(F.coalesce(F.col("b"), F.lit(0))).alias("PESO_ESTIMADO_MB")))
    return union_all(parts)


