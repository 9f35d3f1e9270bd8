"""Ready-made training-data queries over the text tables: functions of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, filter_audit, merge_dropout, order_minhash, quality, repetition, sharding, simhash, token_counts, token_records, toxicity, url_filter
from rivulet.llm.linear import Features, Model, score_texts
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.5

#: Host and path rules for crawled pages; the longest fitting rule wins.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among eight, its slot there, and its shard among nine."""
    return sharding.shard_documents(read_table(spark, root, "documents"), shards=8)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    judged = url_filter.filter_urls(pages, url_filter.rule_table(spark, PAGE_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def learnt() -> Column:
    """Labels to learn from: two thirds of the ids, told apart by a checksum of the id's text."""
    return _remainder() != 1


def _remainder() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def _judged(docs: DataFrame, model: Model, features: Features, threshold: float) -> DataFrame:
    scored = score_texts(docs.select("doc_id", "text"), model, features)
    return scored.select(
        "doc_id",
        F.coalesce(_remainder() == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a third of the labels is held out for checking."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return _judged(docs, toxicity.fit_toxicity(docs, labels, learnt()), toxicity.word_features, TOXIC_FROM)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out for checking."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return _judged(docs, quality.fit_quality(docs, labels, learnt()), quality.ngram_features, GOOD_FROM)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2048."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as binary records and list them as read back."""
    folder = work_dir(spark, "token-records")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    docs = read_table(spark, root, "documents")
    token_records.write_token_records(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    records = token_records.read_token_records(token_records.read_index(spark, folder), folder)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of its words found."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's Order MinHash, with its likeness to an edited copy and to the next document."""
    return order_minhash.fingerprint_edits(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids under merge-dropout, and whether they decode to the same text."""
    docs, model = read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")
    encoded = merge_dropout.encode_pieces(docs, model, seed=1)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "restored", "ids")


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Every document's repetition measures, and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repetition.judge_repetition(docs).select("doc_id", *repetition.COLUMNS)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove per source, step by step in every order, and what labelled documents that costs."""
    docs = filter_audit.document_failures(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    fails = {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copy"}
    return filter_audit.interactions(
        docs.join(labels, "doc_id", "left"),
        F.col("source"),
        {letter: F.col(name) for letter, name in fails.items()},
        {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1},
    )
