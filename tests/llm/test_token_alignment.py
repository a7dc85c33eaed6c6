"""Token alignment against whole-text encoding and a comparison of all token pairs."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablesift.llm import queries
from tablesift.llm import token_alignment as ta

DEFINITION = queries.tokenizer_definition("byte_bpe_50k.json")
with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
    MODEL = file.read()
TEXTS = [None, "", " ", "one", "Two  words \n three \t  four ", "x   y　  z à b", "l'été 日本 🙂🙂 they'll 12345",
         "a" * 3000, "a ▁ disguised space", "<|endoftext|> <s> plain text", "nul \0 and \x1c x", "same text twice",
         "same text twice", " leading", "trailing  ", "unhappiness internationalisation Überraschung"]


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_merge_like_the_whole(work):
    rng = np.random.default_rng(work)
    for _ in range(50):
        a, b = (np.unique([*rng.integers(1, 60, rng.integers(0, 40)), 60]) for _ in range(2))
        found = ta.merge_ends(a, b, work)
        want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b))
                if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        assert list(zip(*found, strict=True)) == want


def by_hand(texts):
    """Every document's expected row, from all pairs of its tokens."""
    a_side, b_side = Tokenizer.from_str(DEFINITION), SentencePieceProcessor(model_proto=MODEL)
    a_side.encode_special_tokens = True
    pair, docs, counts = ta.Pair(DEFINITION, MODEL), [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        parts = [[pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]]
        if not text or not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            docs.append(None)
            continue
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in parts]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max([0, *ends[0]][i], [0, *ends[1]][j]) < min(ends[0][i], ends[1][j])]
        cuts, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
        for cut in cuts:
            sides = [",".join(str(i) for i, e in zip(ids, own, strict=True) if start < e <= cut)
                     for ids, own in zip((a, b), ends, strict=True)]
            groups.append("|".join(sides))
            start = cut
        counts.update(links)
        docs.append((len(a), len(b), links, groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (
        d[0], d[1], len(d[3]), len(d[2]), sum(counts[x] == most[x[1]] for x in d[2]), sum(counts[x] for x in d[2]), ";".join(d[3]))
        for d in docs]


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, block long")
    found = {r["id"]: tuple(r)[1:] for r in ta.align_tokens(docs, DEFINITION, MODEL, block_bytes=20_000).collect()}
    for i, want in enumerate(by_hand(texts)):
        assert found[i] == want, texts[i]


def test_alignment_equals_brute_force(spark):
    check(spark, TEXTS)


def test_alignment_of_documents(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.length("text") < 1500).limit(60)
    check(spark, [r["text"] for r in texts.collect()])


def test_nothing_to_align(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokens(docs, DEFINITION, MODEL).count() == 0
    none = ta.align_tokens(spark.createDataFrame([(1, None), (1, None)], docs.schema), DEFINITION, MODEL).collect()
    assert [tuple(r) for r in none] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2


def test_texts_are_encoded_once_to_count_pairs(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    plan = ta.align_tokens(docs, DEFINITION, MODEL)._jdf.queryExecution().executedPlan().toString()
    operators = [line for line in plan.splitlines() if "GroupsInArrow" in line]
    assert sum("FlatMapGroupsInArrow" in line for line in operators) == 1
    assert sum("FlatMapCoGroupsInArrow" in line for line in operators) == 1
