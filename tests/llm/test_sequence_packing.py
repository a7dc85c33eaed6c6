"""Packing of tokenised documents, against whole-text encoding and optimal plans."""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablesift.llm import queries
from tablesift.llm import sequence_packing as sp
from tablesift.llm.word_encoder import WordEncoder

WORDS = queries.tokenizer_definition("word_bpe_49k.json")
TEXTS = [None, "", " \n ", "one", "Two  words\x0bmore\x1cand\x85more", "l'été ́x é 日本 🙂🙂 they'll 12345", "a" * 5000,
         "ΟΔΟΣ ΣΑΣ. <|endoftext|>next", "same text twice", "same text twice", " ".join(f"w{i}" for i in range(900))]


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, length int")
    pieces = sp.token_pieces(docs, WORDS, 300)
    packed = sp.pack_pieces(pieces, 300).collect()
    whole = Tokenizer.from_str(WORDS)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == [0, *accumulate(r["length"] for r in own)][:-1]
        assert all(r["length"] == 300 for r in own[:-1])


def test_only_rare_words_need_the_library(monkeypatch):
    plain = ["Hello,", "don't", "'tis", "it'sit's", "''S", "(a1b2)", "É", "Straße.", "İx", "x²", "supercalifragilistic", "</w>", "~"]
    rare = ["日本", "a\x85b", "e\u0301", "<|endoftext|>next", "🙂", "", "b" * 300]
    encoder, by_library, seen = WordEncoder(WORDS), WordEncoder._by_library, []
    monkeypatch.setattr(WordEncoder, "_by_library", lambda self, words: seen.extend(words.to_pylist()) or by_library(self, words))
    words = [*plain[:3], *rare, *plain[3:]]
    ids, starts, sizes = encoder.encode(pa.array(words))
    whole = Tokenizer.from_str(WORDS)
    assert [ids[a:a + n].tolist() for a, n in zip(starts, sizes, strict=True)] == [
        whole.encode(w, add_special_tokens=False).ids for w in words]
    assert seen == [f"{w} " for w in rare]


def test_other_tokenizers_encode_by_the_library():
    other = json.loads(WORDS)
    other["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\S+"
    encoder, whole = WordEncoder(json.dumps(other)), Tokenizer.from_str(json.dumps(other))
    ids, starts, sizes = encoder.encode(pa.array(["don't", "a1,"]))
    assert [ids[a:a + n].tolist() for a, n in zip(starts, sizes, strict=True)] == [
        whole.encode(w, add_special_tokens=False).ids for w in ("don't", "a1,")]


def test_sequences_are_full_and_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sp, "_SLICE", 50)
    lengths = [*np.random.default_rng(1).integers(1, 60, 600).tolist(), *[7] * 300, 100]
    rows = [(i, n, bytes([i % 251] * 4 * n)) for i, n in enumerate(lengths)]
    packed = sp.pack_pieces(spark.createDataFrame(rows, "id long, length long, ids binary").repartition(7), 100).cache()
    places: dict = {}
    for r in packed.collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        assert [at for at, _ in sorted(own)] == [0, *accumulate(n for _, n in sorted(own))][:-1]
        assert sum(n for _, n in own) <= 100
    assert len(places) == -(-sum(lengths) // 100) and packed.count() == len(lengths)
    assert sum(len(r["ids"]) for r in sp.join_sequences(packed).collect()) == 4 * sum(lengths)
    assert sp.pack_pieces(packed.select("id", "length").limit(0), 100).count() == 0


def fewest(lengths, capacity):
    """The best plan of all, by trying every sequence for every piece."""
    best = len(lengths)

    def put(i, loads):
        nonlocal best
        if len(loads) < best:
            if i == len(lengths):
                best = len(loads)
            else:
                for k in range(len(loads)):
                    if loads[k] + lengths[i] <= capacity and loads[k] not in loads[:k]:
                        put(i + 1, [*loads[:k], loads[k] + lengths[i], *loads[k + 1:]])
                put(i + 1, [*loads, lengths[i]])

    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_plans_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    lengths = sorted(rng.integers(1, rng.integers(6, 21), rng.integers(1, 12)).tolist(), reverse=True)
    plan = sp.bin_completion(np.bincount(lengths, minlength=21))
    assert Counter(x for filling, n in plan for x in filling * n) == Counter(lengths)
    assert all(sum(filling) <= 20 for filling, _ in plan)
    assert sum(n for _, n in plan) == fewest(lengths, 20)
