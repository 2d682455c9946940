"""One job per operator over a folder of tables: ``job(spark, folder)`` reads ``<folder>/<table>.parquet`` in full."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.byte_bpe import encode_texts
from markbook.llm.lexical_search import search
from markbook.llm.main_text import extract_main_text
from markbook.llm.mixing import plan_copies
from markbook.llm.near_duplicates import near_duplicates
from markbook.llm.neighbours import nearest
from markbook.llm.personal_data import KINDS, find_personal_data
from markbook.llm.quality_rules import certified_cutoffs, judge, measure
from markbook.llm.sharding import shuffle_into_shards
from markbook.llm.token_files import read_token_files, write_token_files
from markbook.session import new_folder
from markbook.sources.store import stage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's byte-pair encoding and of the text decoded from it."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = F.col("ids")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, ranks, decoded_col="decoded").select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", ids.cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it; see :func:`judge`."""
    counts = stage(measure(_table(spark, folder, "documents"), keep=["doc_id", "lang"]), "quality-counts")
    cutoffs = certified_cutoffs(counts, _table(spark, folder, "labels"))
    return judge(counts, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its near-duplicate group; see :func:`near_duplicates`."""
    return near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document; see :func:`find_personal_data`."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        texts = F.transform(spans, lambda span: F.concat_ws(":", names[span["kind"]], span["start"], span["end"]))
        return F.array_join(texts, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)),
        _sha256(listed("base")).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in new token files, read back from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources follow target weights."""
    planned = plan_copies(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one; see :func:`nearest`."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it; see :func:`extract_main_text`."""
    found = extract_main_text(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their words; see :func:`search`."""
    found = search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
