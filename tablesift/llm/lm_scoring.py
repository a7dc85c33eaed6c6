"""Score documents by the cross-entropy difference of two language models.

A target model counts trusted documents, a background model the whole corpus.
Both are interpolated bigram models over exact counts of all words and word
pairs, known by 63-bit hashes.  The background counts are scaled to the target's
number of words, so smoothing weighs the same in both.  A document's score is
the mean over its words of the background's loss less the target's: above 0 it
resembles the target more.

The counts grow with the corpus, so no machine holds them all.  Documents lie in
blocks, and hashes in as many ranges.  Each block sends its distinct words and
pairs to their ranges with its own counts, and each range answers with the counts
of the corpus.  A common word thus arrives once per block, however often it occurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.word_hashes import hash_words, scramble

# Bytes of text in a block, on average.
BLOCK = 8 << 20
MIX = 0.5
# Words have even numbers; pairs, and the start of a text, have odd ones.
_START = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(1)


class Grams(NamedTuple):
    distinct: np.ndarray  # sorted numbers of all words and pairs, and the start
    words: np.ndarray  # place in `distinct` of each word
    before: np.ndarray  # of the word before it, or the start
    pairs: np.ndarray  # of both
    counts: np.ndarray  # words per text


def read_grams(texts: pa.Array | pa.ChunkedArray) -> Grams:
    hashed = hash_words(texts)
    n, words = len(hashed.words), hashed.words & ~_ODD
    starts = (np.cumsum(hashed.counts) - hashed.counts)[hashed.counts > 0]
    before = np.concatenate([[_START], words[:-1]])[:n]
    before[starts] = _START
    pairs = scramble(scramble(before) + words) | _ODD
    distinct, places = np.unique(np.concatenate([words, pairs, [_START]]), return_inverse=True)
    before = np.concatenate([places[-1:], places[:n - 1]])[:n]
    before[starts] = places[-1]
    return Grams(distinct, places[:n], before, places[n:-1], hashed.counts)


def _pack(counts: np.ndarray) -> bytes:
    """The number of bytes that the largest count needs; then the lowest byte of
    all counts, then the next."""
    width = max(1, (int(counts.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    parts = [np.empty(0, np.int64)]
    for p in packed.to_pylist():
        planes = np.frombuffer(p[1:], np.uint8).reshape(p[0], -1)
        full = np.zeros((planes.shape[1], 8), np.uint8)
        full[:, :p[0]] = planes.T
        parts.append(full.view(np.int64).ravel())
    return np.concatenate(parts)


def _ask(blocks: int):
    """The distinct words and pairs of a block with its counts, by range."""
    def ask(docs: pa.Table, trusted: pa.Table) -> pa.Table:
        rows = []
        if docs.num_rows:
            grams, target = read_grams(docs["text"]), np.zeros(docs.num_rows, bool)
            if trusted.num_rows:
                target = pc.is_in(docs["id"], trusted["id"].combine_chunks()).to_numpy()
            inside, full = np.repeat(target, grams.counts), grams.counts > 0
            start, n = np.searchsorted(grams.distinct, _START), len(grams.distinct)
            counts = []
            for own, texts in ((inside, full & target), (slice(None), full)):
                count = np.bincount(grams.words[own], minlength=n) + np.bincount(grams.pairs[own], minlength=n)
                count[start] += texts.sum()
                counts.append(count)
            ranges = (grams.distinct >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            edges = np.searchsorted(ranges, np.arange(blocks + 1, dtype=np.uint64))
            block = docs["block"][0].as_py()
            rows = [{"range": k, "block": block, "grams": grams.distinct[a:b].tobytes(),
                     "target": _pack(counts[0][a:b]), "background": _pack(counts[1][a:b])}
                    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
        return pa.Table.from_pylist(rows, pa.schema([("range", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()),
                                                     ("target", pa.binary()), ("background", pa.binary())]))

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """The counts of the corpus for what each block asked of a range.

    Every block asks every range, so the sums over `n_distinct`, `n_target` and
    `n_background` that a block gets are those of all words."""
    parts = [np.frombuffer(p, np.uint64) for p in asked["grams"].to_pylist()]
    distinct, places = np.unique(np.concatenate(parts), return_inverse=True)
    edges, is_word = np.cumsum([0, *map(len, parts)]), distinct & _ODD == 0
    columns = {"to": asked["block"], "part": asked["range"], "n_distinct": np.full(len(parts), is_word.sum())}
    for name in ("target", "background"):
        count = np.bincount(places, _unpack(asked[name]), len(distinct)).astype(np.int64)
        columns[f"n_{name}"] = np.full(len(parts), count[is_word].sum())
        columns[name] = pa.array([_pack(count[places[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
    return pa.table(columns)


def _losses(grams: Grams, counts: np.ndarray, n_words: float, n_distinct: int) -> np.ndarray:
    """The smoothed model's loss at every word."""
    alone = (counts[grams.words] + 0.1) / (n_words + 0.1 * n_distinct)
    pairs = counts[grams.pairs]
    return -np.log(MIX * pairs / np.maximum(counts[grams.before], pairs + 1e-3) + (1 - MIX) * alone)


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    answers, grams = answers.sort_by("part"), read_grams(docs["text"])
    n_distinct, n_target, n_background = (pc.sum(answers[f"n_{x}"]).as_py() for x in ("distinct", "target", "background"))
    of, n = np.repeat(np.arange(docs.num_rows), grams.counts), np.maximum(grams.counts, 1)
    scale = n_target / max(1, n_background)
    losses = [np.bincount(of, _losses(grams, _unpack(answers[name]) * by, n_target, n_distinct), minlength=len(n)) / n
              for name, by in (("target", 1.0), ("background", scale))]
    return pa.table({"id": docs["id"].cast(pa.int64()), "n_words": grams.counts, "target_loss": losses[0],
                     "background_loss": losses[1], "score": losses[1] - losses[0]})


def score_by_language_models(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             block_bytes: int = BLOCK) -> DataFrame:
    """Cross-entropies and their difference for every document.

    `trusted` has the ids of target documents, which all count; the background
    counts all documents.  Returns per row `id`, `n_words`, `target_loss`,
    `background_loss` (mean per word) and `score`; all three are 0 for null texts
    and texts without words."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = lambda hashed: F.pmod(hashed, F.lit(blocks)).alias("block")
    ids = F.col(doc_id).cast("long").alias("id")
    # Rows without an id are spread by their text.
    placed = docs.select(ids, F.col(text).alias("text")).select(
        "id", "text", block(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))))
    chosen = trusted.select(ids).where("id is not null").select("id", block(F.xxhash64("id")))
    asked = placed.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(
        _ask(blocks), "range long, block long, grams binary, target binary, background binary")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "to long, part long, n_distinct long, n_target long, target binary, n_background long, background binary")
    return placed.groupBy("block").cogroup(answers.groupBy("to")).applyInArrow(
        _score, "id long, n_words long, target_loss double, background_loss double, score double")
