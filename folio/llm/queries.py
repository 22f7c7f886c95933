"""Whole-table runs of the corpus operators: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (
    byte_bpe,
    captures,
    disclosure,
    licenses,
    main_text,
    mixing,
    neighbours,
    quality,
    ranking,
    secrets,
    simhash,
    token_files,
)
from folio.session import scratch_dir
from folio.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"))


def _count_of(spans: Column, order: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["order"] == order)).cast("long")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, a digest of those, and all spans."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["order"] < 3)
    return secrets.find_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *[_count_of(spans, i).alias(f"n_{kind}") for i, kind in enumerate(secrets.KINDS[:3])],
        F.sha2(secrets.spans_text(known).cast("binary"), 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = main_text.extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and looked up there again: how it is stored and its payload's digest."""
    pages, folder = read_table(spark, root, "pages"), scratch_dir(spark, "archives")
    captures.write_archives(pages, folder)
    found = captures.read_captures(pages, folder)
    # A response's digest is that of the bytes that were read.
    digest = F.coalesce(F.sha1("payload"), "payload_digest")
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: how much of each kind, a digest of it, and all spans."""
    return disclosure.find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id",
        *[_count_of(F.col("base"), i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.KINDS)],
        F.sha2(disclosure.spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        disclosure.spans_text(F.concat("base", "added")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the corpus of token files, their number and a checksum, read from the files."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_json, folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated and left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind the quality rules and the verdict on every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judged(read_table(spark, root, "documents")).select("doc_id", *counts, "base_failed", "kept")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Where every document names a license, and the labels of all that it names, carries or quotes."""
    starts, named = F.transform("phrases", lambda p: p["start"]), F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    found = F.transform("spans", lambda s: s["label"])
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return licenses.find_licenses(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.array_union(named, found)).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
