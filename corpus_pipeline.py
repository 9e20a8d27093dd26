"""A training corpus from raw documents: known languages, no near duplicates, no benchmark
passages, then token ids.

Each stage is a function of ``(spark, docs, tables_folder)``. Its result is written as Parquet and read
again as the next stage's ``docs``, so a run can be taken up after any stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe, decontamination, language_id, near_duplicates
from reelhouse.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Documents in a language. Those whose text is NULL, empty or without letters go.
    The model learns from the ``lang`` of the documents themselves."""
    return language_id.with_known_language(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """One document of each group linked by five-word shingle sets that overlap by 80 % or more."""
    return near_duplicates.without_near_duplicates(docs, 0.8)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables_folder.rstrip('/')}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded_sha256``: the token ids (little-endian unsigned 32-bit integers) and a
    digest of the bytes that they decode to, which is that of the text."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, tokens, decoded=True).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("known_languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; the last one's result."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
