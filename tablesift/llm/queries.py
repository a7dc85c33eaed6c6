"""The corpus operators applied to the tables of a data root."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.llm import (
    byte_bpe,
    license_rules,
    lm_scoring,
    near_duplicates,
    personal_data,
    quality_ratio,
    secret_owners,
    sequence_packing,
    source_mixing,
    token_alignment,
    topk_search,
    toxicity,
    whitening,
)
from tablesift.llm.spans import count_kind, span_list
from tablesift.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in `folder`, by default the one
    named by the environment variable TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def tokenizer_definition(file: str, folder: str | None = None) -> str:
    """A tokenizer's JSON definition, from the same folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as text:
        return text.read()


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them."""
    ranks = tokenizer_ranks()
    docs = read_table(spark, root, "documents").select("doc_id", byte_bpe.bpe_encode(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.bpe_decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return topk_search.exact_top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def align_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = token_alignment.align_tokens(
        read_table(spark, root, "documents"), tokenizer_definition("byte_bpe_50k.json", folder), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups").withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048, with their checksum."""
    pieces = sequence_packing.token_pieces(read_table(spark, root, "documents"), tokenizer_definition("word_bpe_49k.json"))
    return sequence_packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, in steps of 1/64."""
    whole = topk_search.quantize(F.col("embedding"))
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.transform(whole, lambda x: x + 1_000_000).alias("vector"))
    return whitening.whiten(vectors).withColumnRenamed("id", "vec_id")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the source mix takes of every document."""
    mixed = source_mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Classifier:
    """A classifier that has seen two thirds of the labels."""
    labels = read_table(spark, root, "labels").where(~_held_out())
    return toxicity.fit_toxicity(read_table(spark, root, "documents"), labels)


def _held_out():
    """A third of the documents whose labels no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, root))
    docs = read_table(spark, root, "documents").select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document; the labelled good ones are trusted."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    judged = quality_ratio.judge_quality(read_table(spark, root, "documents"), trusted)
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "ratio", "base_failed", "kept")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the text of every document declares."""
    found = license_rules.recognize_licenses(read_table(spark, root, "documents"))
    return found.select("doc.doc_id", "sentences", "licenses", F.size("licenses").alias("n_licenses"))


def _span_digests(found: DataFrame, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    return found.select(F.col("id").alias("doc_id"), *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), *more)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts and places."""
    return _span_digests(personal_data.find_personal_data(read_table(spark, root, "documents")), personal_data.KINDS)


def document_secrets(docs: DataFrame) -> DataFrame:
    """Credentials of documents.  A source owns one repository per language."""
    return secret_owners.find_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, as counts and places; for each, how many
    owners have it and whether it looks live rather than copied."""
    each = lambda name: F.transform("spans", lambda s: s[name]).alias(name)
    return _span_digests(document_secrets(read_table(spark, root, "documents")), secret_owners.KINDS,
                         each("n_owners"), each("live"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    found = near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle_words=4)
    return found.withColumnRenamed("id", "doc_id")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document resembles the good ones than the rest."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    found = lm_scoring.score_by_language_models(read_table(spark, root, "documents"), trusted)
    return found.withColumnRenamed("id", "doc_id")
