"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, is written as Parquet and read again, so that a lost
executor costs at most a part of one stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm import languages, packing, passages, quality, simhash
from casegrid.llm.queries import read, tokenizer_file
from casegrid.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which learn from the labelled ones."""
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return quality.judge_quality(docs, model).where("kept").select("document.*")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for; a missing label is filled in."""
    found = languages.identify_languages(docs, languages.learn_languages(docs))
    return (found.where(F.col("lang_pred") != languages.UNKNOWN).select("document.*", "lang_pred")
            .withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred"))


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number per row as ``doc_id``, ``text``, and the other columns in ``document``.

    Numbers follow the ids; rows that share an id go by a hash of their text, and those without an id
    come last. The rows are stored, so that a number means the same row wherever it is used.
    """
    folder, others = run_dir(spark, "numbered"), [c for c in docs.columns if c != "text"]
    (docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
     .select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(*others).alias("document"))
     .write.parquet(folder))
    return spark.read.parquet(folder)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies: the one with the smallest id, or any if none has an id."""
    rows = numbered(spark, docs)
    groups = simhash.near_duplicates(rows, shingle=4, distance=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    return rows.join(first, "doc_id", "left_semi").select("document.*", "text").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier one has; emptied ones go.

    Every row is a document of its own, also without an id or with one that others have.
    """
    result = passages.remove_repeats(numbered(spark, docs), carry=["document"]).where("n_words > n_removed")
    shorter = (result.select("document.document.*", "text")
               .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))
    return shorter.select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining text as token ids, packed into sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("language ID", known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; stages are kept in a new folder under the shared one."""
    folder, docs = run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
