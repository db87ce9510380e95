"""From raw documents to packed training sequences, stage by stage.

Each stage takes all that the one before kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.llm.languages import UNKNOWN, fit_languages, identify_languages
from transcripta.llm.mixing import mix_sources
from transcripta.llm.near_copies import near_copies
from transcripta.llm.packing import pack_documents
from transcripta.llm.repeated_passages import remove_repeated_passages
from transcripta.llm.scratch import Scratch

#: A text that scores less holds next to nothing of any learned language; texts in a learned one score far more.
LEAST_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, and name the language of those without a label.

    That is texts without letters and those that are like no learned language.
    One in an unlearned language that looks like a learned one stays.  So does
    a text with letters whose label names a language that could not be learned.
    """
    model = fit_languages(docs)
    known = (F.col("score") >= LEAST_SCORE) | ~F.col("lang").isin(*model.languages)
    found = identify_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & known)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies, once; rows without ``doc_id`` all stay."""
    others = near_copies(docs).where("doc_id <> class_id").select("doc_id")
    first = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return first.select(docs.columns).union(docs.where("doc_id is null"))


def own_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less."""
    return mix_sources(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each piece of a document with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("languages", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", own_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
