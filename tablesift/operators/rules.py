"""Row rules: each rule is a reason label plus a boolean column.

A row breaks a rule when the column is true; null counts as not broken.  The
reasons of a row are joined, in rule order, into one string in which every
reason is followed by ' | '; the empty string marks a clean row.

Only the duplicate-key rule needs other rows.  It is computed as a grouped
count of the key (partial aggregation first, so a hot key or a large group of
null keys is pre-aggregated on the map side) joined back to the rows with a
null-safe equality.  Adaptive execution may broadcast the repeated keys when
they prove small, or split a skewed key partition of the row side.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.text import col, has_question_mark, is_invalid_email, quote
from tablesift.operators.cleanse import PRESENT_PREFIX, REASON_COLUMN, visible_columns

SEPARATOR = " | "
KEY_ROWS = "__key_rows"
EMAIL_NAME_MARKERS = ("EMAIL", "CORREO")


@dataclass(frozen=True)
class RuleSettings:
    """Per-table rule settings.

    key: declared key columns, in position order (empty: no key rule).
    required: columns that must not be null, in rule order.
    email_columns: explicit e-mail columns; None picks them by name.
    corrupt_exclude: string columns exempt from the '?' rule.
    """

    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    email_columns: tuple[str, ...] | None = None
    corrupt_exclude: tuple[str, ...] = field(default_factory=tuple)


def duplicate_token(key) -> str:
    return f"DUPLICADO_EN_PK_{','.join(key)}"


def required_token(name: str) -> str:
    return f"NULO_EN_CAMPO_OBLIGATORIO_{name}"


def corrupt_token(name: str) -> str:
    return f"CARACTER_CORRUPTO_EN_{name}"


def email_token(name: str) -> str:
    return f"FORMATO_EMAIL_INVALIDO_EN_{name}"


def email_columns(columns, explicit=None) -> list[str]:
    if explicit is not None:
        return [c for c in explicit if c in columns]
    return [c for c in columns if any(m in c.upper() for m in EMAIL_NAME_MARKERS)]


def key_in_frame(df: DataFrame, key) -> bool:
    return bool(key) and all(k in df.columns for k in key)


def repeated_keys(df: DataFrame, key, count_name: str = KEY_ROWS) -> DataFrame:
    """Key values held by two or more rows, with their row count.
    Null key values form a group of their own (null equals null)."""
    return (
        df.groupBy(*[col(k) for k in key])
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def with_key_rows(df: DataFrame, key, count_name: str = KEY_ROWS) -> DataFrame:
    """Add `count_name`: the number of rows sharing the row's key when that
    number is two or more, else null."""
    reps = repeated_keys(df.select(*[col(k) for k in key]), key, count_name)
    aliases = [f"__key{i}" for i in range(len(key))]
    reps = reps.select(*[col(k).alias(a) for k, a in zip(key, aliases)], F.col(count_name))
    cond = reduce(lambda a, b: a & b, [df[quote(k)].eqNullSafe(reps[a]) for k, a in zip(key, aliases)])
    return df.join(reps, cond, "left").drop(*aliases)


def _required_null(df: DataFrame, name: str) -> Column:
    flag = PRESENT_PREFIX + name
    if flag in df.columns:  # masked binary: judge the original value
        return ~F.col(flag)
    dt = df.schema[name].dataType
    c = col(name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def rule_flags(df: DataFrame, settings: RuleSettings, key_rows: str | None = KEY_ROWS) -> list[tuple[str, Column]]:
    """(reason, condition) pairs in reason order for a cleansed frame.

    `key_rows` names the column added by `with_key_rows`, when the key rule
    applies."""
    cols = visible_columns(df)
    cols = [c for c in cols if c != key_rows]
    flags: list[tuple[str, Column]] = []
    if key_rows is not None and key_rows in df.columns:
        flags.append((duplicate_token(settings.key), F.col(key_rows).isNotNull()))
    for name in settings.required:
        if name in cols:
            flags.append((required_token(name), _required_null(df, name)))
    strings = [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, T.StringType)]
    for name in strings:
        if name not in settings.corrupt_exclude:
            flags.append((corrupt_token(name), has_question_mark(col(name))))
    for name in email_columns(cols, settings.email_columns):
        flags.append((email_token(name), is_invalid_email(col(name))))
    return flags


def reason_column(flags) -> Column:
    """Concatenate the reasons whose condition is true, each followed by ' | '."""
    if not flags:
        return F.lit("")
    return F.concat_ws("", *[F.when(cond, F.lit(token + SEPARATOR)) for token, cond in flags])


def dirty_column(flags) -> Column:
    """True when at least one rule is broken (null conditions count as false)."""
    if not flags:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, cond in flags])


def flagged(df: DataFrame, settings: RuleSettings) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The cleansed frame, joined to its key counts when the key rule applies,
    and the rule conditions over it."""
    key = tuple(settings.key)
    if key_in_frame(df, key):
        df = with_key_rows(df, key)
        return df, rule_flags(df, settings, KEY_ROWS)
    return df, rule_flags(df, settings, None)


def annotate(df: DataFrame, settings: RuleSettings) -> DataFrame:
    """Cleansed rows plus REJECTION_REASON; hidden presence flags are kept."""
    joined, flags = flagged(df, settings)
    keep = [col(c) for c in df.columns]
    return joined.select(*keep, reason_column(flags).alias(REASON_COLUMN))


def clean_rows(annotated: DataFrame) -> DataFrame:
    """Rows that break no rule, without the reason column."""
    return annotated.where(F.col(REASON_COLUMN) == "").drop(REASON_COLUMN)


def dirty_rows(annotated: DataFrame) -> DataFrame:
    """Rows that break at least one rule, with their reasons."""
    return annotated.where(F.col(REASON_COLUMN) != "")


def findings(df: DataFrame, id_column: str, pairs, with_value: bool = True) -> DataFrame:
    """One row per (row, column) whose condition holds: the row id, COLUMNA,
    optionally the value as text, and the reason.  `pairs` holds
    (column, reason token, condition) in output order."""
    structs = []
    for name, token, cond in pairs:
        fields = [F.lit(name).alias("COLUMNA")]
        if with_value:
            fields.append(col(name).cast("string").alias("value"))
        fields.append(F.lit(token + SEPARATOR).alias("reason"))
        structs.append(F.when(cond, F.struct(*fields)))
    if not structs:
        schema = f"{quote(id_column)} {df.schema[id_column].dataType.simpleString()}, COLUMNA string, " + (
            "value string, " if with_value else "") + "reason string"
        return df.sparkSession.createDataFrame([], schema)
    exploded = df.select(col(id_column), F.explode(F.array_compact(F.array(*structs))).alias("f"))
    return exploded.select(col(id_column), "f.*")
