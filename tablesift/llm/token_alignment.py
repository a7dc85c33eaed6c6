"""Align the tokens of two tokenizers over the same texts.

Both cut the same bytes into tokens.  Where a token of either ends, one pair of
overlapping tokens ends too, and where tokens of both end together, so does a group
that neither splits.  So aligning means merging two sorted lists of ends.  The merge
path of both lists is divided into pieces of equal work: a binary search along a
diagonal finds where each piece begins in either list, and the pieces are then merged
independently.  Where two pieces share an end, they are stitched.

How often two ids overlap is counted over the corpus.  Documents lie in blocks; a
block sends each of its distinct id pairs once, however common, and gets the counts
of its own pairs back, so no task holds the counts of the corpus.  A pair's row lists
the blocks that sent it: so the same rows give the counts, the commonest pair of each
id and the answers, and the texts are encoded once to ask and once to score.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesift.llm.arrow_text import concatenate, offsets_and_data
from tablesift.llm.byte_bpe import SPLIT_PATTERN

# Bytes of text in a block on average, and ends merged in one piece.
BLOCK = 8 << 20
PIECE = 1 << 16
# Distinct words encoded in one text; sentencepiece slows down on long ones.
_WORDS = 1 << 9

# Bytes before and after a space that can't belong to white space: both
# tokenizers then begin a token with that space.
_WHITE = [*range(9, 14), *range(28, 33)]
_NOT_BEFORE = np.isin(np.arange(256), [*_WHITE, *range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_NOT_AFTER = np.isin(np.arange(256), [*_WHITE, 0xC2, 0xE1, 0xE2, 0xE3])


# --- merging -----------------------------------------------------------------------------

def split_merge(a: np.ndarray, b: np.ndarray, work: int) -> np.ndarray:
    """Where pieces of `work` elements begin in `a` when both sorted lists are
    merged, equal elements of `a` first; the rest of each diagonal lies in `b`."""
    diagonals = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(middle), bool)
        earlier[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    return low


class Overlaps(NamedTuple):
    a: np.ndarray  # place of the token in each list
    b: np.ndarray
    closes: np.ndarray  # whether both tokens end here


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> Overlaps:
    """All overlaps of the tokens that end at `a` with those that end at `b`, in
    order.  Both lists rise strictly and have the same last end."""
    from_a = split_merge(a, b, work)
    from_b = np.arange(len(from_a)) * work - from_a
    from_b[-1] = len(b)
    found, last = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))], None
    for i, i_end, j, j_end in zip(from_a[:-1], from_a[1:], from_b[:-1], from_b[1:], strict=True):
        ends = np.sort(np.concatenate([a[i:i_end], b[j:j_end]]), kind="stable")  # merges two sorted runs
        ends = ends[np.append(True, ends[1:] != ends[:-1])[:len(ends)]]
        if len(ends) and ends[0] == last:  # the piece before has this end from the other list
            ends = ends[1:]
        if len(ends):
            last = ends[-1]
            left, right = i + np.searchsorted(a[i:i_end], ends), j + np.searchsorted(b[j:j_end], ends)
            found.append((left, right, a[left] == b[right]))
    return Overlaps(*map(np.concatenate, zip(*found, strict=True)))


# --- tokenizers --------------------------------------------------------------------------

def printed_bytes() -> dict[str, bytes]:
    """The character that byte-level tokenizers print for each byte: itself if it is
    visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): bytes([b]) for b in visible} | {chr(256 + i): bytes([b]) for i, b in enumerate(hidden)}


class Pair:
    """Both tokenizers with the bytes of their tokens.  The ids of the first follow
    the order of its merges, so its vocabulary alone tells how it merges."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        printed, parts = printed_bytes(), json.loads(definition)
        special = {token["id"] for token in parts["added_tokens"] if token["special"]}
        ranks = {b"".join(printed[c] for c in token): i for token, i in parts["model"]["vocab"].items() if i not in special}
        self.a = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = {i: token for token, i in ranks.items()}
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else (
            self.b.id_to_piece(i).replace("▁", " ").encode())
        self.b_bytes = {i: piece(i) for i in range(self.b.get_piece_size())}
        self.tokens = [pa.array([of.get(i, b"") for i in range(max(of) + 1)], pa.large_binary())
                       for of in (self.a_bytes, self.b_bytes)]

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Ids of texts that begin with a space, which the second tokenizer adds."""
        return [self.a.encode_ordinary(t) for t in texts], self.b.encode([t[1:] for t in texts], num_threads=1)

    def ends(self, side: int, ids: np.ndarray, text: pa.Buffer) -> np.ndarray | None:
        """Where each token of a side ends; None if their bytes are not the text."""
        if not len(ids):
            return None
        _, offsets, data = self.tokens[side].take(pa.array(ids)).buffers()
        ends = np.frombuffer(offsets, np.int64)[1:len(ids) + 1]
        return ends if ends[-1] == text.size and data.slice(0, text.size).equals(text) else None


@lru_cache(1)
def _load(definition: str, model: bytes) -> Pair:
    """Both tokenizers, kept by a Python worker from task to task."""
    return Pair(definition, model)


# --- texts -------------------------------------------------------------------------------

def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text after a space, cut before spaces where both tokenizers begin a
    token; and how many words each text has."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(space, texts.cast(pa.large_string()), nothing)
    offsets, data = offsets_and_data(joined)
    text = np.frombuffer(data, np.uint8)[:offsets[-1]]
    cut = text == 32
    cut[1:] &= ~_NOT_BEFORE[text[:-1]]
    cut[:-1] &= ~_NOT_AFTER[text[1:]]
    cut[offsets[1:-1] - 1] = False  # a space that ends a text stays with its word
    cut[offsets[-1] - 1:] = False
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    counts = np.diff(np.searchsorted(starts, offsets))
    ends = pa.py_buffer(np.append(starts, len(text)).astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, data]), counts


class Aligned(NamedTuple):
    """Texts as words, and what is known of each distinct word."""

    index: np.ndarray  # distinct word of each word
    counts: np.ndarray  # words per text; 0 where the tokenizers disagree on its bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    ids: list[np.ndarray]  # tokens of the distinct words in a row, on either side
    over: Overlaps
    word: np.ndarray  # distinct word of each overlap

    def pairs(self) -> np.ndarray:
        """Both ids of each overlap as one number."""
        return self.ids[0][self.over.a] << 32 | self.ids[1][self.over.b]


def group_texts(found: Aligned) -> pa.Array:
    """The ids of every group of each distinct word, as `a1,a2|b1;a3|b2,b3;`."""
    ids, over = found.ids, found.over
    closed = np.cumsum(over.closes) - over.closes  # group of each overlap
    groups = [closed[np.searchsorted(side, np.arange(len(own)))] for side, own in zip((over.a, over.b), ids, strict=True)]
    group, side = np.concatenate(groups), np.repeat(np.array([0, 1], np.int8), [len(ids[0]), len(ids[1])])
    order = np.lexsort((side, group))
    group, side = group[order], side[order]
    same = np.append((group[1:] == group[:-1]) & (side[1:] == side[:-1]), False)
    sign = np.where(same, np.int8(0), side + np.int8(1))
    signs = pa.array([",", "|", ";"]).take(pa.array(sign))
    parts = pc.binary_join_element_wise(pa.array(np.concatenate(ids)[order]).cast(pa.string()), signs, "")
    closing = np.flatnonzero(sign == 2) + 1  # the end of each group
    ends = np.concatenate([[0], closing])[np.concatenate([[0], np.cumsum(found.n_groups)])]
    return concatenate(parts, ends)


class Tokens(NamedTuple):
    """Tokens of many words in a row, on either side."""

    ids: list[np.ndarray]
    ends: list[np.ndarray]  # in bytes
    counts: list[np.ndarray]  # per word; 0 where the tokenizers disagree on its bytes


def encode_words(words: pa.Array, pair: Pair) -> Tokens:
    """Words that both tokenizers treat apart are encoded in texts of many words.
    Those that end or go on with white space, and all of a text on which the
    tokenizers disagree, are encoded one by one."""
    offsets, data = offsets_and_data(words)
    text, n = np.frombuffer(data, np.uint8), len(words)
    second = text[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    alone = _NOT_BEFORE[text[offsets[1:] - 1]] | _NOT_AFTER[second]
    breaks = np.flatnonzero(alone)
    edges = np.unique(np.concatenate([np.arange(0, n, _WORDS), breaks, breaks + 1, [n]]))
    found: list = [([], []), ([], [])]
    counts = [np.zeros(n, np.int64), np.zeros(n, np.int64)]

    def encode(edges: np.ndarray) -> list[int]:
        """Encode the words between edges; returns where the bytes differ."""
        wrong = []
        for k, sides in enumerate(zip(*pair.encode(concatenate(words, edges).to_pylist()), strict=True)):
            first, last = edges[k], edges[k + 1]
            own = data.slice(offsets[first], offsets[last] - offsets[first])
            sides = [np.array(ids, np.int64) for ids in sides]
            all_ends = [pair.ends(side, ids, own) for side, ids in enumerate(sides)]
            if all(ends is not None for ends in all_ends):
                for side, (ids, ends) in enumerate(zip(sides, all_ends, strict=True)):
                    ends = offsets[first] + ends
                    counts[side][first:last] = np.diff(np.searchsorted(ends, offsets[first:last + 1], side="right"))
                    found[side][0].append(ids)
                    found[side][1].append(ends)
            else:
                wrong.append(k)
        return wrong

    for k in encode(edges):
        if edges[k + 1] - edges[k] > 1:
            for i in range(edges[k], edges[k + 1]):
                encode(np.array([i, i + 1]))
    ids, ends = ([np.concatenate([np.empty(0, np.int64), *side[i]]) for side in found] for i in (0, 1))
    order = [np.argsort(e, kind="stable") for e in ends]  # words encoded later return to their place
    return Tokens([i[o] for i, o in zip(ids, order, strict=True)], [e[o] for e, o in zip(ends, order, strict=True)], counts)


def align_texts(texts: pa.Array, pair: Pair) -> Aligned:
    words, counts = spaced_words(pc.fill_null(texts, ""))
    coded = words.dictionary_encode()
    index = coded.indices.to_numpy().astype(np.int64)
    ids, ends, n = encode_words(coded.dictionary, pair)
    size = len(coded.dictionary)
    broken = np.zeros(len(texts), bool)
    broken[np.repeat(np.arange(len(texts)), counts)[n[0][index] == 0]] = True
    broken |= pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
    over = merge_ends(*ends)
    word = np.repeat(np.arange(size), n[0])[over.a]
    kept = np.repeat(~broken, counts)
    return Aligned(index[kept], np.where(broken, 0, counts), *n, np.bincount(word[over.closes], minlength=size), ids, over, word)


def _ask(definition: str, model: bytes):
    """The distinct id pairs of a block and how often each is linked."""
    def ask(docs: pa.Table) -> pa.Table:
        found = align_texts(docs["text"].combine_chunks(), _load(definition, model))
        pairs, places = np.unique(found.pairs(), return_inverse=True)
        uses = np.bincount(found.index, minlength=len(found.n_a))
        links = np.bincount(places, uses[found.word], len(pairs)).astype(np.int64)
        pairs, links = pairs[links > 0], links[links > 0]
        return pa.table({"block": np.full(len(pairs), docs["block"][0].as_py()), "a": pairs >> 32, "b": pairs & 0xFFFFFFFF,
                         "links": links})

    return ask


def _sums(values: np.ndarray, found: Aligned) -> np.ndarray:
    """The sum over each text's words of a value per distinct word."""
    total = np.concatenate([[0], np.cumsum(values[found.index])])
    ends = np.cumsum(found.counts)
    return total[ends] - total[ends - found.counts]


def _score(definition: str, model: bytes):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        found = align_texts(docs["text"].combine_chunks(), _load(definition, model))
        pairs = answers["a"].to_numpy() << 32 | answers["b"].to_numpy()
        order = np.argsort(pairs)
        pairs, count = np.append(pairs[order], -1), np.append(answers["count"].to_numpy()[order], 0)
        best = np.append(answers["best"].to_numpy()[order], False)
        # Pairs of texts that take no part have no answer, and nobody reads their sums.
        at = np.searchsorted(pairs[:-1], found.pairs())
        per_word = lambda values: np.add.reduceat(np.append(values, 0), starts) * (links > 0)
        links = np.bincount(found.word, minlength=len(found.n_a))
        starts = np.cumsum(links) - links
        edges = np.concatenate([[0], np.cumsum(found.counts)])
        groups = concatenate(group_texts(found).take(pa.array(found.index)), edges)
        return pa.table({
            "id": docs["id"], "n_a": _sums(found.n_a, found), "n_b": _sums(found.n_b, found),
            "n_groups": _sums(found.n_groups, found), "n_links": _sums(links, found),
            "n_best": _sums(per_word(best[at].astype(np.int64)), found), "count_sum": _sums(per_word(count[at]), found),
            "groups": pc.utf8_rtrim(groups, ";").cast(pa.string())})

    return score


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, doc_id: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK) -> DataFrame:
    """Align a byte-level BPE `tokenizer` (JSON definition) with a sentencepiece
    BPE `model` over every whole text after a space.

    Returns per row `id`, the numbers of tokens `n_a` and `n_b`, `n_groups`,
    `n_links` (overlapping tokens), `n_best` (links whose id pair is the commonest of
    its second id, ties included), `count_sum` (the corpus counts of all links' pairs)
    and `groups`, the ids of each group as `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte,
    have no tokens: zeros and an empty text.  Rows with a null or repeated id are
    documents of their own."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    placed = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // block_bytes)))
    asked = placed.groupBy("block").applyInArrow(_ask(tokenizer, model), "block long, a long, b long, links long")
    # A pair has one row per block at most.
    counted = asked.groupBy("a", "b").agg(F.sum("links").alias("count"), F.collect_list("block").alias("blocks"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    answers = counted.withColumn("best", best).select(F.explode("blocks").alias("block"), "a", "b", "count", "best")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(tokenizer, model), "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                  "groups string")
