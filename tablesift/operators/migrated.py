"""Compare a migrated table with its source, key by key.

Rows of both sides are grouped together, so every key's rows meet once.  Instead
of the rows, hashes travel: each group sums up 64-bit hashes of its rows, those of
the copy with the opposite sign, and the sum is 0 if both sides hold the same
rows.  The columns of a key are compared only if that sum isn't 0, and the rows of
other keys don't travel again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.functions.text import col
from tablesift.operators.frames import mark_possible
from tablesift.session import checkpoint_root


def _hash(cell: Column) -> Column:
    """A null is hashed as such, since a hash function skips it."""
    return F.xxhash64(cell.isNull(), cell)


def _differ(side: Column, hashed: Column) -> Column:
    """Aggregate: whether the two sides differ as multisets.  The halves of a
    hash are summed apart, so that the sums can't overflow."""
    return (F.sum(side * F.shiftright(hashed, 32)) != 0) | (F.sum(side * hashed.bitwiseAND(F.lit(0xFFFFFFFF))) != 0)


def changed_keys(source: DataFrame, copy: DataFrame, key: list[str]) -> DataFrame:
    """The keys whose rows differ between `source` and `copy`.

    Returns the key columns, `filas_origen` and `filas_copia` (rows on each
    side), and `columnas`: the columns whose values differ, in table order, or
    null if the numbers of rows differ.  It is empty if each column holds the
    same values, but in other rows of the key.  Rows count as often as they
    occur and in any order; null equals null and NaN equals NaN; rows without a
    key form one group.  Both sides need the same columns with the same types;
    columns of a map type can't be compared."""
    types = dict(source.dtypes)
    wrong = sorted(c for c in types.keys() | dict(copy.dtypes).keys() if types.get(c) != dict(copy.dtypes).get(c))
    if wrong:
        raise ValueError(f"columns missing on one side or of another type: {', '.join(wrong)}")
    checkpoint_root(source.sparkSession)
    keys, cells = [f"k{i}" for i in range(len(key))], [f"c{i}" for i in range(len(types))]
    sides = [df.select(F.lit(sign).alias("side"), *[col(c).alias(k) for c, k in zip(key, keys, strict=True)],
                       *[_hash(col(c)).alias(x) for c, x in zip(types, cells, strict=True)])
             for df, sign in ((source, 1), (copy, -1))]
    rows, side = sides[0].union(sides[1]), F.col("side")
    found = (rows.groupBy(*keys)
             .agg(F.count_if(side == 1).alias("filas_origen"), F.count_if(side == -1).alias("filas_copia"),
                  _differ(side, F.xxhash64(*cells)).alias("changed"))
             .where("changed").drop("changed").checkpoint())

    same = lambda a, b: reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])
    key_hash = F.xxhash64(*[_hash(F.col(k)) for k in keys])
    paired = found.where("filas_origen = filas_copia").select(key_hash)
    names = F.array(*[F.when(_differ(side, F.col(x)), F.lit(c)) for c, x in zip(types, cells, strict=True)])
    columns = (mark_possible(rows, key_hash, paired, "paired").where("paired").groupBy(*keys)
               .agg(F.array_compact(names).alias("columnas")))
    compared = F.when(F.col("filas_origen") == F.col("filas_copia"), F.col("columnas"))
    return found.join(columns, same(found, columns), "left").select(
        *[found[k].alias(c) for c, k in zip(key, keys, strict=True)], "filas_origen", "filas_copia", compared.alias("columnas"))
