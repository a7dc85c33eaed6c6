"""Prepare a corpus for training: five stages over a table of documents.

Each stage takes (spark, docs, root) and returns the documents that it keeps,
with the columns of the input; the last returns their token ids.  `run` writes
every stage's result to the shared checkpoint folder and reads it back, so a
lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.llm import byte_bpe, near_duplicates, queries, secret_owners, source_mixing, toxicity
from tablesift.session import new_work_dir
from tablesift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    score = toxicity.toxicity_score(F.col("text"), queries.toxicity_model(spark, root))
    return docs.where(score < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates.

    Where ids repeat or are missing, rows are told apart by numbers of their own,
    stored so that they stay the same however often the table is read."""
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        folder = new_work_dir(spark, "numbered")
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
        rows = spark.read.parquet(folder)
        found = near_duplicates.near_duplicates(rows.select("row", "doc.text"), doc_id="row")
        copies = found.where("not kept").select(F.col("id").alias("row"))
        return rows.join(copies, "row", "left_anti").select("doc.*")
    copies = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with marks in place of credentials."""
    masked = secret_owners.mask_secrets(docs, queries.document_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return source_mixing.repeat_documents(source_mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    ids = byte_bpe.bpe_encode(F.col("text"), queries.tokenizer_ranks())
    return docs.select("doc_id", "source", "lang", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data root."""
    docs, folder = read_table(spark, root, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
