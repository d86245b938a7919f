"""From raw documents to token ids: a training corpus in five stages.

Every stage reads what the stage before it kept and works on all of it.  Documents are
told apart by ``doc_id``.  Run it with ``run(spark, tables)``, where ``tables`` is the
folder that holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bpe, decontaminate, dedup, quality, similarity
from wardline.llm.jobs import read, tokenizer
from wardline.workspace import new_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a network fitted to the labelled ones finds more likely bad than good."""
    net = quality.train(docs.select("doc_id", "text"), read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_of("text", net) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those that differ in white space only."""
    return dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group linked by four fifths common five-word shingles."""
    groups = similarity.similar_groups(docs, width=5, percent=80)
    return dedup.without_rows(docs, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return dedup.without_rows(docs, decontaminate.contained_items(docs, read(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = bpe.round_trip(docs, tokenizer())
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality", keep_good_text),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written below ``spark.checkpoint.dir`` and read again."""
    docs = read(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        at = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
