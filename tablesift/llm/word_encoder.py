"""Encode distinct words by a tokenizer that treats the words of a text apart.

Tokenizers of CLIP's kind cut a word into runs of letters, digits and runs of
other characters, and merge the bytes of each, the last of which carries a mark.
tiktoken merges several times as fast as the tokenizers library, but knows no such
mark.  So each run is given a space at its end, which merges with the last byte
before anything else does.  Rare kinds of words, and all words of other
tokenizers, are left to the library.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesift.llm.arrow_text import concatenate
from tablesift.llm.token_alignment import printed_bytes

# How CLIP's tokenizers cut a text.
_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# What is not Latin script: white space and letters that Unicode tables may differ on.
_FOREIGN = r"[^\x21-\x7E\x{A1}-\x{24F}]"
# Distinct words in one text for the library, and the most bytes of a word for tiktoken,
# whose time grows with the square of a run.
_WORDS, _LONGEST = 1 << 12, 200


def _marked_merges(definition: dict) -> tuple[dict[bytes, int], np.ndarray] | None:
    """Ranks for tiktoken, a space being the mark, and the tokenizer's id of each
    rank; None if it doesn't work as CLIP's do."""
    match definition:
        case {"pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                  {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                  {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]},
              "model": {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "end_of_word_suffix": str(mark),
                        "ignore_merges": False, "vocab": vocab, "merges": merges}} if mark and pattern == _RUNS:
            printed = printed_bytes()
            merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
            tokens = [*[c + mark for c in printed], *printed, *merged]
            if len(set(tokens)) < len(tokens) or not vocab.keys() >= set(tokens):
                return None
            as_bytes = lambda t: b"".join(printed[c] for c in t.removesuffix(mark)) + b" " * t.endswith(mark)
            return {as_bytes(t): i for i, t in enumerate(tokens)}, np.array([vocab[t] for t in tokens], np.uint32)
    return None


class WordEncoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.library, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.merges = None
        if found := _marked_merges(parts):
            ranks, self.ids = found
            self.merges = Encoding("marked", pat_str="[^ ]+ | ", mergeable_ranks=ranks, special_tokens={})
            self.between = ranks[b" "]
            self.rare = "|".join(["^$", _FOREIGN, *[re.escape(t["content"]) for t in parts["added_tokens"]]])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, where those of each word start, and how many it has."""
        rare = np.ones(len(words), bool)
        if self.merges:
            rare = pc.or_(pc.match_substring_regex(words, self.rare), pc.greater(pc.binary_length(words), _LONGEST))
            rare = rare.to_numpy(zero_copy_only=False)
        spaced, sizes = pc.binary_join_element_wise(words, " ", ""), np.zeros(len(words), np.int64)
        ids, sizes[~rare] = self._merge(spaced.filter(pa.array(~rare)))
        more, sizes[rare] = self._by_library(spaced.filter(pa.array(rare)))
        starts = np.empty(len(words), np.int64)
        for own, first in ((~rare, 0), (rare, len(ids))):
            starts[own] = first + np.cumsum(sizes[own]) - sizes[own]
        return np.concatenate([ids, more]), starts, sizes

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(words):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        text = concatenate(words, np.array([0, len(words)]))[0].as_py()
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        runs = pc.replace_substring_regex(pa.array([text], pa.large_string()), _RUNS, r"\0 ")[0].as_py()
        found = self.merges.encode_to_numpy(runs, disallowed_special=())
        ends = np.flatnonzero(found == self.between)
        return self.ids[found[found != self.between]], np.diff(ends, prepend=-1) - 1

    def _by_library(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        edges = np.append(np.arange(0, len(words), _WORDS), len(words))
        encoded = self.library.encode_batch(concatenate(words, edges).to_pylist(), add_special_tokens=False)
        chars = np.cumsum(pc.utf8_length(words).to_numpy())
        sizes, flat = np.zeros(len(words), np.int64), [np.empty(0, np.uint32)]
        for first, last, tokens in zip(edges[:-1], edges[1:], encoded, strict=True):
            ids, ends = tokens.ids, chars[first:last] - (chars[first - 1] if first else 0)
            starts = np.fromiter((start for start, _ in tokens.offsets), np.int64, len(ids))
            sizes[first:last] = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=last - first)
            flat.append(np.array(ids, np.uint32))
        return np.concatenate(flat), sizes
