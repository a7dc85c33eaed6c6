"""Small DataFrame helpers shared by the plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesift.functions.text import col

# Bits per key of `mark_possible`, the most bits in all, and 64-bit words per broadcast row.
_BITS, _MOST_BITS, _BLOCK = 16, 1 << 28, 512


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of same-shaped frames, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def _cells(value: Column, kind: T.DataType) -> list[Column]:
    """What to hash of a value.  Hash functions skip nulls, also within a value."""
    if isinstance(kind, T.ArrayType):
        return [value.isNull(), F.size(value), F.transform(value, lambda x: F.struct(*_cells(x, kind.elementType)))]
    if isinstance(kind, T.StructType):
        return [value.isNull(), *[x for f in kind.fields for x in _cells(value.getField(f.name), f.dataType)]]
    if isinstance(kind, T.MapType):
        entry = lambda e: F.xxhash64(*_cells(e["key"], kind.keyType), *_cells(e["value"], kind.valueType))
        return [value.isNull(), F.size(value), F.sort_array(F.transform(F.map_entries(value), entry))]
    return [value.isNull(), value]


def row_hashes(df: DataFrame) -> list[Column]:
    """128 bits over all columns, in two halves.  Null equals null, NaN equals NaN."""
    cells = [x for f in df.schema.fields for x in _cells(col(f.name), f.dataType)]
    return [F.xxhash64(F.lit(seed), *cells) for seed in (1, 2)]


def mark_possible(df: DataFrame, key: Column, keys: DataFrame, mark: str) -> DataFrame:
    """`df` plus the boolean column `mark`: true in every row whose 64-bit hash
    `key` is among the hashes in the one column of `keys`, and in a few others.

    Where few keys matter, the other rows are told apart in place and only the
    marked ones need to travel to a join.  Every task gets about two bytes per
    key, 32 MB at most; with more keys than that allows, more rows are marked.
    `keys` is read twice, so it should be stored or cheap."""
    bits = 1 << min(_MOST_BITS.bit_length() - 1, max(15, (_BITS * keys.count()).bit_length()))
    place = F.pmod(F.col("h"), F.lit(bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p").bitwiseAND(63).cast("int"))
    blocks = (keys.toDF("h").select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
              .groupBy((F.col("word") / _BLOCK).cast("long").alias("__block"))
              .agg(F.map_from_entries(F.collect_list(F.struct(F.col("word") % _BLOCK, "bits"))).alias("words"))
              .select("__block", F.transform(F.sequence(F.lit(0).cast("long"), F.lit(_BLOCK - 1).cast("long")),
                                             lambda i: F.coalesce(F.col("words")[i], F.lit(0).cast("long"))).alias("__words")))
    placed = df.withColumn("__place", F.pmod(key, F.lit(bits)))
    word = F.shiftright("__place", 6)
    found = F.getbit(F.col("__words")[(word % _BLOCK).cast("int")], F.col("__place").bitwiseAND(63).cast("int"))
    return (placed.join(F.broadcast(blocks), (word / _BLOCK).cast("long") == F.col("__block"), "left")
            .withColumn(mark, F.coalesce(found == 1, F.lit(False))).drop("__place", "__block", "__words"))
