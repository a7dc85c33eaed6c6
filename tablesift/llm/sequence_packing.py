"""Pack tokenised documents into sequences of a fixed capacity.

Only how many pieces have which length matters to the packing, and there are no
more lengths than the capacity.  Spark counts them, and a bin completion search
plans how often each filling of a sequence is used.  Then every piece
gets a number among the pieces of its length, which leads to its place in the plan.
So the plan's size depends on the capacity, not on the corpus, and is as good for
a large corpus as for a small one.

The search takes the longest piece left and completes its sequence.  Of the
possible fillings it follows those that no filling by longer pieces dominates.
It gives up on a branch once its waste means that it can't beat the best plan
so far, the first of which comes from best fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesift.llm.word_encoder import WordEncoder
from tablesift.session import new_work_dir

CAPACITY = 2048
END = 0
# Fillings looked at for one piece, and branches for one plan.
_FILLINGS, _BRANCHES = 200, 20_000
# Pieces numbered together, on average.
_SLICE = 1 << 14
# Bytes of text tokenised together.
_TOGETHER = 8 << 20

Plan = list[tuple[tuple[int, ...], int]]  # lengths in a sequence, and how many sequences


# --- tokens ------------------------------------------------------------------------------

def word_tokens(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text ends.

    The tokenizer must treat the words between white space apart, so that each
    distinct word is encoded once."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    ids, starts, sizes = encoder.encode(coded.dictionary)
    index = coded.indices.to_numpy()
    n = sizes[index]
    ends = np.cumsum(n)
    places = np.repeat(starts[index] - (ends - n), n) + np.arange(n.sum())
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    return ids[places], np.concatenate([[0], ends])[offsets[1:]]


@lru_cache(1)
def _load(definition: str) -> WordEncoder:
    """The tokenizer, kept by a Python worker from task to task."""
    return WordEncoder(definition)


def _cut(definition: str, capacity: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(definition)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            edges = np.flatnonzero(np.diff(size // _TOGETHER, prepend=0)).tolist()
            for a, b in zip([0, *edges], [*edges, len(batch)], strict=True):
                if a < b:
                    part, rows = batch.slice(a, b - a), []
                    ids, ends = word_tokens(part["text"], encoder)
                    for doc, start, end in zip(part["doc_id"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
                        own = np.append(ids[start:end], np.uint32(END)).astype("<u4")
                        rows += [(doc, i, at, min(capacity, len(own) - at), own[at:at + capacity].tobytes())
                                 for i, at in enumerate(range(0, len(own), capacity))]
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, _PIECES.types, strict=True)], schema=_PIECES)

    return cut


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenise documents and end each with the token 0; cut those with more than
    `capacity` tokens.

    `tokenizer` is the JSON definition of one that splits texts at white space.
    Returns per piece `doc_id`, `piece` (from 0), `start` (tokens before it), `length`
    and `ids` (little-endian 32-bit numbers).  Null and empty texts give the end
    token alone.  Rows whose ids repeat or are null are documents of their own."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _cut(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids binary")


# --- the plan ----------------------------------------------------------------------------

def best_fit(counts: np.ndarray) -> Plan:
    """Longest pieces first, each into the fullest sequence that has room."""
    capacity = len(counts) - 1
    rooms: dict[int, Counter] = {capacity: Counter({(): int(counts.sum())})}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min(r for r, open_ in rooms.items() if r >= length and open_)
            filling, n = rooms[room].popitem()
            used = min(n, left)
            if n > used:
                rooms[room][filling] = n - used
            rooms.setdefault(room - length, Counter())[(*filling, length)] += used
            left -= used
    return [(filling, n) for open_ in rooms.values() for filling, n in open_.items() if filling]


def _fillings(counts: np.ndarray, longest: int) -> list[tuple[int, ...]]:
    """Ways to complete a sequence around its longest piece, least waste first.
    Long pieces are tried first, so a later filling is dominated unless it wastes
    less than all before."""
    lengths = np.arange(len(counts))
    fits = np.maximum.accumulate(np.where(counts > 0, lengths, 0)).tolist()  # longest piece up to a length
    found, least, tried = [], len(counts), 0
    stack = [((longest,), len(counts) - 1 - longest, longest)]
    while stack and least and tried < _FILLINGS:
        filling, room, most = stack.pop()
        length = fits[min(room, most)]
        while length and filling.count(length) >= counts[length]:
            length = fits[length - 1]
        if length:
            stack.append((filling, room, length - 1))  # the same without this length
            stack.append(((*filling, length), room - length, length))
        else:
            tried += 1
            if room < least:
                found.append(filling)
                least = room
    return found[::-1]


def bin_completion(counts: np.ndarray) -> Plan:
    """A plan with as few sequences as the search finds; `counts[n]` is the
    number of pieces of length n, up to the capacity."""
    capacity, total = len(counts) - 1, int(counts @ np.arange(len(counts)))
    best = best_fit(counts)
    fewest, needed = sum(n for _, n in best), -(-total // capacity)
    # A branch is what it has left, its next filling, its waste, and its steps so far.
    stack, seen = [], 0

    def branch(left: np.ndarray, waste: int, used: int, steps: tuple | None) -> None:
        nonlocal best, fewest
        rest = np.flatnonzero(left)
        if not len(rest):
            if used < fewest:
                best, fewest = [], used
                while steps:
                    steps, filling, n = steps
                    best.append((filling, n))
            return
        for filling in reversed(_fillings(left, int(rest[-1]))):
            stack.append((left, filling, waste, used, steps))

    branch(counts, 0, 0, None)
    while stack and fewest > needed and seen < _BRANCHES:
        seen += 1
        left, filling, waste, used, steps = stack.pop()
        times = min(int(left[length]) // n for length, n in Counter(filling).items())
        waste += times * (capacity - sum(filling))
        if total + waste <= (fewest - 1) * capacity:
            left = left.copy()
            for length in filling:
                left[length] -= times
            branch(left, waste, used + times, (steps, filling, times))
    return best


# --- places ------------------------------------------------------------------------------

def _places(plan: Plan):
    """From a piece's length and number among those of its length to its sequence
    and its offset there."""
    rows, given, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for length, n in Counter(filling).items():
            rows.append((length << 48 | given[length], given[length], n, sequence, offset))
            given[length] += n * times
            offset += n * length
        sequence += times
    keys, first, each, base, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(keys, length << 48 | number, side="right") - 1
        turn, nth = np.divmod(number - first[at], each[at])
        return pd.DataFrame({"sequence_id": base[at] + turn, "offset": offsets[at] + nth * length})

    return place


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to
    `capacity`.  In a sequence they follow each other without gaps.

    The pieces are stored first in the shared checkpoint folder with a number of
    their own, so that rereading them after a lost executor changes nothing."""
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "pieces")
    pieces.select(F.struct("*").alias("piece"), F.col("length").alias("length"),
                  F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = np.zeros(capacity + 1, np.int64)
    for r in stored.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    # A common length is numbered in slices, each beginning where the one before ends.
    sliced = stored.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(1 + int(counts.sum()) // _SLICE)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = sliced.groupBy("length", "slice").count().select(
        "length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slice").orderBy("row")
    numbered = (sliced.withColumn("number", F.row_number().over(within) - 1).join(first, ["length", "slice"])
                .withColumn("number", F.col("first") + F.col("number")))
    place = _places(bin_completion(counts))
    return numbered.select("piece", place("length", "number").alias("place")).select("piece.*", "place.*")


def join_sequences(packed: DataFrame) -> DataFrame:
    """`sequence_id` and `ids` of every whole sequence."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part)).alias("ids"))
