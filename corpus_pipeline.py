"""From raw documents to token ids: bad and repeated documents go, personal data is masked, sources are mixed, texts encoded.

Each stage takes ``(spark, docs, folder)`` and works on every row of ``docs``; ``folder`` holds the other tables.
:func:`run` writes each stage's result as a table under ``spark.checkpoint.dir`` and reads it for the next, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.byte_bpe import encode_texts
from markbook.llm.mixing import mix
from markbook.llm.near_duplicates import near_duplicates
from markbook.llm.personal_data import mask_personal_data
from markbook.llm.quality_rules import certified_cutoffs, judge, measure
from markbook.sources.store import stage

SHINGLE_WORDS = 5


def _renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``own_`` before each column's name, so that no column a stage adds can have that name."""
    return docs.toDF(*(f"own_{name}" for name in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labelled ones among ``docs``."""
    counts = measure(docs, keep=["doc_id", "lang"])
    cutoffs = certified_cutoffs(counts, spark.read.parquet(f"{folder}/labels.parquet"))
    own = _renamed(docs)
    kept = judge(measure(own, "own_text"), cutoffs, "own_lang").where("kept")
    return kept.select(*own.columns).toDF(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; of repeated rows any one."""
    own = _renamed(docs)
    keyed = own.withColumn("key", F.struct("own_doc_id", F.xxhash64("own_text").alias("text")))
    grouped = near_duplicates(keyed, "key", "own_text", shingle_words=SHINGLE_WORDS)
    kept = grouped.where("kept").select("key").distinct()
    return keyed.join(kept, "key").dropDuplicates(["key"]).select(*own.columns).toDF(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each personal detail in place of the detail."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares of words."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-pair token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs.select("doc_id", "source", "lang", "text"), ranks).select(
        "doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, work in STAGES:
        docs = stage(work(spark, docs, folder), name.replace(" ", "-"))
    return docs
