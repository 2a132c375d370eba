"""Queries over the corpus tables: each reads a folder of tables and runs one operator on all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm import (bytebpe, languages, lexical, licenses, packing, passages, pseudolikelihood, quality,
                          resampling, search, shards, simhash)
from casegrid.session import run_dir
from casegrid.sources.tables import table_path

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by integer inner product of every fiftieth vector among all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return search.top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = bytebpe.encode_texts(read(spark, tables_dir, "documents"), ranks, SPLIT, ["doc_id"])
    decoded = bytebpe.decode_ids(ids.select("document.doc_id", "ids"), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = (read(spark, tables_dir, "documents")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1))
    model = languages.learn_languages(docs, ~F.col("held_out"))
    return (languages.identify_languages(docs, model, ["doc_id", "held_out"])
            .select("document.doc_id", "document.held_out", "lang_pred", "score", "languages", "shares"))


def stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to shard files and reads every document back."""
    folder = run_dir(spark, "token-ids")
    shards.write_shards(read(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return shards.read_shards(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every document fits a word model trained on all of them."""
    docs = read(spark, tables_dir, "documents")
    scored = pseudolikelihood.score_documents(docs, pseudolikelihood.train_words(docs), ["doc_id"])
    return scored.select("document.doc_id", "n_words", "log_likelihood", "per_word")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages of 13 words that an earlier one has are removed."""
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return (passages.remove_repeats(read(spark, tables_dir, "documents"), carry=["doc_id"])
            .select("document.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return (simhash.near_duplicates(read(spark, tables_dir, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict under the quality rules."""
    docs = read(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read(spark, tables_dir, "labels"))
    return (quality.judge_quality(docs, model, ["doc_id"])
            .select("document.doc_id", *quality.MEASURES, "base_failed", "kept", "p_good", "p_toxic"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like the benchmark; the others without a rank."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return lexical.top_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def named_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return (licenses.scan_licenses(read(spark, tables_dir, "documents"), ["doc_id"])
            .select("document.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
