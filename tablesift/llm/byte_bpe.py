"""Byte-level BPE through a sentencepiece model built from the ranks alone.

Each byte is written as one printable character, so every vocabulary entry is
a string.  A piece's score is its negative rank, which makes sentencepiece
merge the pairs in rank order; the normaliser changes nothing.  Texts are cut
by the split pattern first and each piece is encoded on its own.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character 256 + b: none of these is white space or a
# control character.
FIRST_CHAR = 0x100

# Chunks of text whose ids a worker remembers, and texts encoded together.
_REMEMBERED = 200_000
_TOGETHER = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: varint, 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    return _number(number << 3) + _number(value)


def serialize_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model whose piece n + 1 is the n-th token by rank."""
    normal, unknown, bpe = 1, 2, 2
    piece = lambda text, score, kind: _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))
    pieces = [piece("<unk>", 0.0, unknown)]
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        pieces.append(piece("".join(chr(FIRST_CHAR + b) for b in token), -float(rank), normal))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, identity)


_NONE = np.empty(0, np.int32)


class Encoder:
    """Encodes texts in one process.

    A single space between two other characters always starts a pre-token, so
    texts are cut there and the ids of each such chunk are remembered."""

    def __init__(self, model: bytes, ranks: np.ndarray):
        import regex
        import sentencepiece

        self.uneven_spaces = re.compile(r"^\s|\s\s|\s$|\0").search
        self.cut_between = re.compile(r"(?<=\S)(?= \S)").split
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = ranks
        self.known: dict[str, bytes] = {}

    def cut(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self.uneven_spaces(text):
            return self.cut_between(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks.  Chunks that start with a space can follow each
        other as one text, which is then split in one go."""
        tokens: list[str] = []
        last = []
        follow = [c for c in chunks if c[0] == " " and not c[-1].isspace()]
        others = [c for c in chunks if c[0] != " " or c[-1].isspace()]
        if follow:
            tokens = self.split("".join(follow))
            ends = np.cumsum(list(map(len, tokens)))
            last = (np.searchsorted(ends, np.cumsum(list(map(len, follow)))) + 1).tolist()
        for chunk in others:
            tokens += self.split(chunk)
            last.append(len(tokens))
        data = [t.encode() for t in tokens]
        written = (np.frombuffer(b"".join(data), np.uint8).astype("<u2") + FIRST_CHAR).tobytes().decode("utf-16-le")
        ends = list(accumulate(map(len, data)))
        found = self.pieces.encode([written[a:b] for a, b in zip([0, *ends], ends)], num_threads=1)
        ids = array("i", chain.from_iterable(found)).tobytes()
        size = np.concatenate([[0], np.cumsum(list(map(len, found)))]) * 4
        ends = size[last].tolist()
        self.known.update(zip(follow + others, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        rows = [self.cut(t) for t in texts]
        new = set().union(*rows) - self.known.keys()
        if len(self.known) + len(new) > _REMEMBERED:
            self.known.clear()
            new = set().union(*rows)
        if new:
            self._learn(list(new))
        known = self.known
        return [self.ranks[np.frombuffer(b"".join([known[c] for c in row]), np.int32)] for row in rows]


def bpe_encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text (array<int>); empty for null and empty texts."""
    model = serialize_model(ranks)
    by_piece = np.array([-1, *sorted(ranks.values())], np.int32)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model, by_piece)
        for texts in batches:
            rows = [ids for a in range(0, len(texts), _TOGETHER)
                    for ids in encoder.encode(texts.slice(a, _TOGETHER).to_pylist())]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([_NONE, *rows])))

    return encode(text)


def bpe_decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that an array of token ids stands for.  SQL functions
    look the tokens up, so decoding needs no Python worker beside the encoder's."""
    tokens = {rank: token.hex() for token, rank in ranks.items()}
    table = F.split(F.lit(",".join(tokens.get(i, "") for i in range(max(tokens) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: table[i]), ""))
