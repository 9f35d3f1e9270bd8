"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, tokenise.

Each stage takes (spark, docs, root) and returns the documents it keeps, with the
columns they came with; the last returns their token ids.  ``root`` is the folder
of the tables with labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import decontamination, merge_dropout, quality, simhash, toxicity
from rivulet.llm.linear import keep_by_score
from rivulet.llm.queries import GOOD_FROM, TOXIC_FROM, learnt, tokenizer_file
from rivulet.session import work_dir
from rivulet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), learnt())
    return keep_by_score(docs, model, toxicity.word_features, below=TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, root, "labels"), learnt())
    return keep_by_score(docs, model, quality.ngram_features, least=GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHashes over three words are linked by two bits or fewer."""
    return simhash.without_near_duplicates(docs, words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    model = tokenizer_file("piece_bpe_32k.model")
    return merge_dropout.encode_pieces(docs.select("doc_id", "text"), model, seed=1).select("doc_id", "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
