"""Quality rules for documents, and a log-likelihood ratio that compares each
document with a trusted part of the corpus.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomial models count them: one over trusted documents, one over the whole
corpus.  A document's score is the mean log ratio of both models over its
words and pairs, so long and short texts compare, and every document is judged
against the same threshold.  Only SQL functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.columns import let, pack, words

BUCKETS = 1 << 16
WINDOW = 8
PRIOR = 4.0 * BUCKETS


def _covered(windows: Column) -> Column:
    """Words inside the windows that occur twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    same = lambda a, i, j: F.coalesce(F.get(a, j)["hash"] == F.get(a, i)["hash"], F.lit(False))
    twice = let(placed, lambda a: F.sort_array(F.filter(
        F.transform(a, lambda x, i: F.when(same(a, i, i - 1) | same(a, i, i + 1), x["at"])),
        lambda at: at.isNotNull())))
    return let(twice, lambda a: F.aggregate(
        F.transform(a, lambda at, i: F.least(F.coalesce(F.get(a, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n))


def repeated_words(pairs: Column) -> Column:
    """How many words lie in a window of eight that occurs twice or more;
    `pairs` has a hash of every word with the next."""
    windows = F.slice(F.transform(pairs, lambda h, i: F.xxhash64(
        h, F.get(pairs, i + 2), F.get(pairs, i + 4), F.get(pairs, i + 6))), 1, F.size(pairs) - (WINDOW - 1))
    repeats = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(F.lit(0)))
    return F.when(F.size(pairs) > WINDOW, repeats).otherwise(F.lit(0)).cast("long")


def _hashed(found: Column, body) -> Column:
    """`body(words, pairs)` with the hashes of all words and of each word with
    the next; the last word's pair is itself."""
    pairs = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
    return let(F.transform(found, lambda w: F.xxhash64(w)), lambda h: let(pairs(h), lambda p: body(h, p)))


def _bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BUCKETS)).cast("int")


def features(text: Column) -> Column:
    """Buckets of the words and word pairs of a text."""
    return _hashed(words(text), lambda h, p: F.transform(F.concat(h, p), _bucket))


def measure(text: Column, weights: Column) -> Column:
    """What the fixed rules count in a text and its mean weight, as a struct;
    zeros for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column, h: Column, p: Column, weights: Column) -> Column:
        each = F.transform(h, lambda x, i: F.get(weights, _bucket(x)) + F.get(weights, _bucket(F.get(p, i))))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            repeated_words(p).alias("n_repeat_words"),
            (F.aggregate(each, F.lit(0.0), lambda total, x: total + x) / F.greatest(2 * F.size(w), F.lit(1)))
            .alias("ratio"))

    return let(F.struct(words(text).alias("words"), weights.alias("weights")),
               lambda m: _hashed(m["words"], lambda h, p: counts(m["words"], h, p, m["weights"])))


def _bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    return (texts.select(F.explode(features(F.col("text"))).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias(name)))


def bucket_weights(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   prior: float = PRIOR) -> DataFrame:
    """Log ratio of the trusted to the corpus model, one row with an array.

    `trusted` has ids of trusted documents, which all count; the corpus model
    counts all documents.  `prior` words and pairs, spread as in the corpus, are
    added to the trusted ones: with few trusted documents all ratios are near 0,
    and without any they are exactly 0.

    The join always sorts and shuffles, so that its cost grows evenly with the
    corpus; Spark would otherwise broadcast the ids of a small one."""
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chosen = texts.join(trusted.select(F.col(doc_id).alias("id")).hint("merge"), "id", "left_semi")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = (every.join(_bucket_counts(texts, "raw"), "bucket", "left")
              .join(_bucket_counts(chosen, "trusted"), "bucket", "left").fillna(0))
    counted = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "trusted", "raw"))).alias("rows"),
                         F.sum("trusted").alias("all_trusted"), F.sum("raw").alias("all_raw"))

    def ratio(r: Column) -> Column:
        expected = r["raw"] / F.col("all_raw")
        return F.log((r["trusted"] + prior * expected) / ((F.col("all_trusted") + prior) * expected))

    return counted.select(F.transform("rows", lambda r: F.when(r["raw"] > 0, ratio(r)).otherwise(0.0)).alias("weights"))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.1, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Apply the rules and the ratio to every document.

    Returns `doc` (the input row), the counts of the rules, `base_failed`
    (under 20 words, or over 30% of the words repeated), `ratio` (0 without
    words) and `kept`.  Null texts count as empty and fail.  Without trusted
    documents every ratio is 0, and the rules alone decide.  A trusted document's
    own words count in its favour."""
    weights = bucket_weights(docs, trusted, doc_id, text).scalar()
    measured = (pack(docs).withColumn("weights", weights)
                .select("doc", measure(F.col("doc")[text], F.col("weights")).alias("found")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.select("doc", "found.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)))
