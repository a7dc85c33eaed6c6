"""Mix a corpus to target weights per source by systematic sampling.

Every document of a source is expected to appear `target / source size`
times.  The expected copies are summed up along the source's documents, a
random offset is added, and a document is emitted once for each whole number
that its stretch of the sum crosses.  Documents are lined up by size, so the
words taken differ from the target by about one long document at most.

The running sum is made of counts per (source, size class, slice): a source
with a third of all rows is spread over many slices, each of which is
numbered on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.llm.columns import pack, word_count
from tablesift.session import checkpoint_root

SLICES = 256
_STEP = 1 << 20


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    `sizes` has one row per source: `source`, `source_size`.  Sources in code
    point order, null last, get the weights in turn.  They divide `share` times
    all words; none gets more than `most` times its own size, and what is left
    over goes to the others by weight.  Adds `target`."""
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limit in the order of limit / weight.  `level` is
    # the words per unit of weight if exactly the earlier sources are full.
    full = (sizes.withColumn("weight", weight)
            .withColumn("ratio", limit / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                                  - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward)))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return (full.withColumn("level", level)
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .select("source", "source_size", "target"))


def _size_class(size: Column) -> Column:
    """Sizes that agree in their six leading binary digits share a class, so
    there are under 2,000 classes whatever the texts' lengths."""
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(size, F.lit(1)))) - 5, F.lit(0)))
    return (F.floor(size / unit) * unit).cast("long")


def mix_sources(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns `doc` (the input row), `size` (words), `source_size`, `target` (of
    the source) and `copies`.  Equal inputs and seeds give equal results.  Null
    and empty texts have size 0 and add nothing; rows without a source form a
    source of their own; repeated rows are documents like any other.  No
    document is taken more than `most` times, rounded up."""
    checkpoint_root(docs.sparkSession)
    d = F.col("doc")
    rows = (pack(docs).withColumn("source", d[source]).withColumn("size", word_count(d[text]))
            .withColumn("size_class", _size_class(F.col("size")))
            .withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), d[doc_id]), F.lit(SLICES)).cast("int"))
            .withColumn("tie", F.xxhash64(d[text]))
            # Null sources need a value to be joined on.
            .withColumn("part", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    keys = ["part", "size_class", "slice"]
    groups = (rows.groupBy("source", *keys).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
              .checkpoint())

    sizes = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (source_targets(sizes, weights, share, most)
               .withColumn("part", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    classes = (groups.groupBy("part", "size_class").agg(F.sum("n").alias("n"))
               .withColumn("classes_before", F.coalesce(F.sum("n").over(earlier("part", "size_class")), F.lit(0)))
               .drop("n"))
    slices = groups.withColumn("slices_before", F.coalesce(F.sum("n").over(earlier(*keys)), F.lit(0)))
    starts = (slices.join(classes, ["part", "size_class"]).join(targets, "part")
              .select(*keys, (F.col("classes_before") + F.col("slices_before")).alias("before"),
                      "source_size", "target"))

    in_slice = Window.partitionBy(*keys).orderBy(d[doc_id], "tie")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "part"), F.lit(_STEP)) / F.lit(float(_STEP))
    place = F.col("before") + F.col("number")
    copies = F.floor(place * F.col("rate") + offset) - F.floor((place - 1) * F.col("rate") + offset)
    return (rows.withColumn("number", F.row_number().over(in_slice)).join(starts, keys)
            .withColumn("rate", rate)
            .withColumn("copies", F.least(copies, F.ceil(F.lit(float(most)))).cast("int"))
            .select("doc", "size", "source_size", "target", "copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as `copies` says."""
    return mixed.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")
