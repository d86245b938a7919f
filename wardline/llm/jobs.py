"""Jobs over a folder of Parquet tables: each reads its whole table and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (bpe, collocations, decontaminate, dedup, language_model, licenses, page_text, quality, sharding,
                          similarity, spellings, urls, warc)


URL_RULES = [
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer(folder: str | None = None) -> str:
    """Definition of the byte-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard of every document among 16, its place there, and its shard among 17."""
    placed = sharding.assign_shards(read(spark, tables, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    return bpe.token_digests(read(spark, tables, "documents"), tokenizer())


def training_rows(df: DataFrame, key: str, parts: int, held: int) -> DataFrame:
    """Rows whose key, by the CRC-32 of its text modulo ``parts``, is not held out."""
    return df.where(F.crc32(F.col(key).cast("string")) % parts != held)


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document's whole text, learned from two thirds of the labelled documents."""
    documents = read(spark, tables, "documents")
    net = quality.train(documents.select("doc_id", "text"),
                        training_rows(read(spark, tables, "labels"), "doc_id", 3, 1))
    scored = documents.select("doc_id", quality.quality_of("text", net).alias("score"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of texts equal but for white space, and whether it is the one to keep."""
    return dedup.exact_duplicates(read(spark, tables, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, at least four fifths of their word shingles."""
    return decontaminate.contained_items(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's record after the pages were written to web archives and read back."""
    return warc.archived_pages(read(spark, tables, "pages"))


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(read(spark, tables, "pages"), URL_RULES)


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_notices(read(spark, tables, "documents"))


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least nine tenths alike."""
    return similarity.similar_groups(read(spark, tables, "documents"), width=3, percent=90)


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = read(spark, tables, "documents").withColumn("learn", ~held_out)
    scored = language_model.score_texts(documents, F.col("learn"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of two or three words in every language whose words belong together most."""
    return collocations.collocations(read(spark, tables, "documents"))


def group_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the documents and the more frequent spellings that they are variants of."""
    return spellings.spelling_variants(read(spark, tables, "documents"))


def extract_page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, found by the template of its host."""
    return page_text.main_text(read(spark, tables, "pages"))
