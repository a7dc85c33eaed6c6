"""Hash every word of an Arrow column of texts with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words hashed together, to bound the working memory.
_TOGETHER = 1 << 16
_PREFIX = 4


class WordHashes(NamedTuple):
    words: np.ndarray  # uint64, the words of all texts in order
    prefixes: np.ndarray  # uint64, of each word's first four bytes
    counts: np.ndarray  # words per text


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; no two values become equal."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _byte_codes() -> np.ndarray:
    """A number per byte: none for white space, one for both cases of A-Z."""
    codes = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    codes[[*range(9, 14), 32]] = 0
    return codes


_CODES = _byte_codes()
_SPACE = _CODES == 0


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0xA0761D6478BD642F, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> WordHashes:
    """Words are runs without ASCII white space, A-Z in lower case.  Null texts
    have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    words, prefixes = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _TOGETHER):
        own = starts[a:a + _TOGETHER]
        end = starts[a + _TOGETHER] if a + _TOGETHER < len(starts) else len(data)
        part, own = data[own[0]:end], own - own[0]
        place = np.arange(len(part)) - np.repeat(own, np.diff(own, append=len(part)))
        value = _CODES[part] * _powers(int(place.max()) + 1)[place]
        words[a:a + len(own)] = np.add.reduceat(value, own)
        value[place >= _PREFIX] = 0
        prefixes[a:a + len(own)] = np.add.reduceat(value, own)
    return WordHashes(scramble(words), scramble(prefixes), counts)
