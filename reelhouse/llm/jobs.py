"""The text-corpus operators applied to the tables of a folder, one function of
``(spark, tables_folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (byte_bpe, chat_roles, decontamination, fill_in_middle, language_id, main_text, near_duplicates, page_layouts, sharding,
                           token_files, vector_graph, warc, whitening)
from reelhouse.session import new_work_folder

SHARDS = 40
NEIGHBOURS = 20
QUERY_EVERY = 20  # vectors whose id this divides are searched for


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives that hold each payload once, and list what the archives
    say of every page: size and digest of its payload, and the page that a revisit refers to."""
    path = new_work_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for every document: shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model of two thirds of those with a known one.
    The others are held out to measure it."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(documents.where(~held_out))
    return language_id.label_languages(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, copied or paraphrased."""
    return decontamination.contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 85 % or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), 0.85).drop("class")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by a multilingual byte-level vocabulary and decoded again, as digests."""
    tokens = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), tokens)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to an entropy-coded token file, and list where each document
    lies in it, with a checksum of the ids read back."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_work_folder(spark, "token-file")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example from each participant's point of view."""
    return chat_roles.rotate_perspectives(_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of one embedding in twenty among all."""
    return vector_graph.nearest_neighbours(_table(spark, folder, "embeddings"), QUERY_EVERY, NEIGHBOURS)


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text
    rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest principal components of all, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, found by a model of labelled page layouts."""
    model = main_text.train(page_layouts.labelled_pages(spark))
    return main_text.extract(_table(spark, folder, "pages"), model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
