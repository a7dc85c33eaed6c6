"""Find near-duplicate documents by MinHash with tensored banding.

Two small collections of hash keys are made per document, each key from two
minima over the document's word shingles.  A table's key is a pair of them, one
from each collection: 9 + 9 keys give 81 tables, from 36 minima where separate
tables would take 324.  Documents that share a table key are candidates, and
each link is confirmed on the full shingle sets.

No group is ever paired up.  Equal sets are merged first.  In every table the
documents of a key are compared with the smallest of them, its hub.  Texts that
this leaves apart from the rest of their hub's group are then compared with the
whole group, block by block, and only the links found leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.components import connected_components
from tablesift.llm.word_hashes import hash_words, scramble
from tablesift.session import checkpoint_root

KEYS = 9
MINIMA = 2
# Shingles of one block when a group is compared.
BLOCK = 2_000_000
_TOGETHER = 500


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of all texts in a row, and how many each
    has.  A text with fewer words than `size` is one shingle."""
    words, _, counts = hash_words(texts)
    ends = np.cumsum(counts)
    out = []
    for a, b in zip(ends - counts, ends, strict=True):
        n = max(1, b - a - size + 1)
        mixed = np.zeros(n if b > a else 0, np.uint64)
        for k in range(min(size, b - a)):
            mixed = scramble(mixed + words[a + k:a + k + n])
        out.append(np.unique(mixed))
    return np.concatenate([np.empty(0, np.uint64), *out]), np.array([len(s) for s in out], np.int64)


def _factors() -> np.ndarray:
    """An odd number per minimum; multiplying by it reorders the hashes."""
    n = np.arange(1, 2 * KEYS * MINIMA + 1, dtype=np.uint64)
    return scramble(scramble(n * np.uint64(0x9E3779B97F4A7C15))) | np.uint64(1)


def _sketch(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The 2 * KEYS keys of every non-empty set."""
    begin = (np.cumsum(sizes) - sizes)[sizes > 0]
    keys = np.zeros((len(begin), 2 * KEYS), np.uint64)
    for k, factor in enumerate(_factors()):
        least = np.minimum.reduceat(scramble(sets * factor), begin)
        keys[:, k // MINIMA] = scramble(keys[:, k // MINIMA] + least)
    return keys


def _summaries(size: int):
    """Arrow batches of `id`, `text` -> set size, two digests and the keys."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                sets, sizes = shingle_sets(part["text"], size)
                full = sizes > 0
                keys = np.zeros((len(sizes), 2 * KEYS), np.uint64)
                digests = np.zeros((2, len(sizes)), np.uint64)
                if full.any():
                    begin = (np.cumsum(sizes) - sizes)[full]
                    keys[full] = _sketch(sets, sizes)
                    digests[0, full] = np.add.reduceat(sets, begin)
                    digests[1, full] = np.add.reduceat(scramble(sets), begin)
                cells = pa.array(keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(sizes), *map(pa.array, digests.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * KEYS), cells)],
                    ["id", "n_shingles", "digest", "digest2", "keys"])

    return summarize


def _sets_of(size: int):
    """Arrow batches of `id`, `text` -> the shingle set."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                sets, sizes = shingle_sets(part["text"], size)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(ends, pa.array(sets.view(np.int64)))], ["id", "shingles"])

    return collect


def _compare(percent: int):
    """Links between the texts of a block that lie apart and all others."""
    def compare(members: pd.DataFrame, apart: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(members) and len(apart):
            sizes = members["shingles"].map(len).to_numpy()
            cells = np.concatenate(members["shingles"].to_numpy())
            order = np.argsort(cells, kind="stable")
            cells, owner = cells[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            ids, groups = members["id"].to_numpy(), members["component"].to_numpy()
            for own, group, shingles in zip(apart["id"], apart["component"], apart["shingles"], strict=True):
                a, b = np.searchsorted(cells, shingles, "left"), np.searchsorted(cells, shingles, "right")
                n = b - a
                places = np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)
                common = np.bincount(owner[places], minlength=len(sizes))
                linked = (100 * common >= percent * (len(shingles) + sizes - common)) & (groups != group)
                if linked.any():
                    # One link to each other component is enough.
                    _, first = np.unique(groups[linked], return_index=True)
                    links += [(own, other) for other in ids[linked][first]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _shared_keys(sets: DataFrame) -> DataFrame:
    """`node`, `digest`, `keys`: of every set the keys that another set has too,
    each with its place.  Most sets of a corpus share none and are left out.
    Where ids repeat, the digest tells the sets of a node apart."""
    each = sets.select("node", "digest", F.posexplode("keys").alias("place", "value"))
    shared = each.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (each.join(shared, ["place", "value"], "left_semi")
            .groupBy("node", "digest").agg(F.collect_list(F.struct("place", "value")).alias("keys")))


def _table_keys(shared: DataFrame) -> DataFrame:
    """`node`, `key`: every pair of a set's keys, one from each collection."""
    first, second = F.filter("keys", lambda k: k["place"] < KEYS), F.filter("keys", lambda k: k["place"] >= KEYS)
    tables = F.flatten(F.transform(first, lambda a: F.transform(
        second, lambda b: F.xxhash64(a["value"], b["value"], a["place"] * KEYS + b["place"]))))
    return shared.select("node", F.explode(tables).alias("key"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least `percent` similar.

    Returns per row `id`, `n_shingles`, `component_id` (the smallest id that
    links lead to, its own included) and `kept` (the row has that id).  Null and
    empty texts are linked with nothing, nor are rows without an id, which have
    no component and are kept.  Rows that repeat an id count as one document."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = texts.mapInArrow(_summaries(shingle_words),
                            "id long, n_shingles long, digest long, digest2 long, keys array<long>").checkpoint()
    same = ["n_shingles", "digest", "digest2"]
    sets = (rows.where("id is not null and n_shingles > 0").groupBy(*same)
            .agg(F.min("id").alias("node"), F.first("keys").alias("keys")))

    # Sets that meet in a table share both keys, so all others can be left out first.
    entries = _table_keys(_shared_keys(sets).checkpoint())
    hubs = entries.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = (entries.join(hubs, "key").where("node != hub").select("node", "hub").distinct().checkpoint())

    wanted = pairs.select(F.col("node").alias("id")).union(pairs.select("hub")).distinct()
    full = (texts.join(wanted.hint("shuffle_hash"), "id", "left_semi")
            .mapInArrow(_sets_of(shingle_words), "id long, shingles array<long>").checkpoint())
    of = lambda name: full.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("node_set", "hub_set"))
    union = F.size("node_set") + F.size("hub_set") - common
    links = (pairs.join(of("hub"), "hub").join(of("node"), "node").where(100 * common >= percent * union)
             .select("node", "hub"))
    stars = connected_components(links)
    more = _links_in_groups(pairs, stars, full, percent).checkpoint()
    if not more.isEmpty():
        stars = connected_components(stars.union(more))

    found = (sets.drop("keys").join(stars, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (rows.drop("keys").join(found, same, "left")
            .select("id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def _links_in_groups(pairs: DataFrame, stars: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Compare the texts that lie apart from their hub with its whole group."""
    part_of = lambda name: stars.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    members = (pairs.join(part_of("node"), "node", "left").join(part_of("hub"), "hub", "left")
               .select("hub", F.col("node").alias("id"), F.coalesce("node_component", "node").alias("component"),
                       F.coalesce("hub_component", "hub").alias("hub_component"))
               .withColumn("apart", F.col("component") != F.col("hub_component")))
    # A group with one other text has been compared with its hub already.
    open_groups = members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("apart")).where(
        "n > 1 and apart").select("hub")
    members = (members.join(open_groups, "hub", "left_semi").join(full, "id").checkpoint())
    sizes = members.groupBy("hub").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "hub")
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["hub", "id", "component", "shingles"]
    left = members.select(*columns, own.alias("block"), "blocks").select(*columns, "block", every.alias("other"))
    right = (members.where("apart").select(*columns, own.alias("other"), "blocks")
             .select(*columns, every.alias("block"), "other"))
    keys = ["hub", "block", "other"]
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # columns of its own, though both come from one table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_compare(percent), "a long, b long")
