"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transcripta.llm.chats import chat_checksums, format_chats
from transcripta.llm.decontamination import find_benchmark_passages
from transcripta.llm.importance import rank_by_importance
from transcripta.llm.languages import fit_languages, identify_languages
from transcripta.llm.licences import scan_licences
from transcripta.llm.mixing import mix_sources
from transcripta.llm.near_copies import near_copies
from transcripta.llm.near_vectors import near_vectors
from transcripta.llm.packing import pack_documents
from transcripta.llm.quality import score_quality
from transcripta.llm.repeated_passages import remove_repeated_passages
from transcripta.llm.search import search
from transcripta.llm.token_alignment import align_tokens


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that large sources weigh less: half way, in powers, to equal shares."""
    return mix_sources(read(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of each document with its place in a sequence of 2048 tokens and a checksum of its ids."""
    return (pack_documents(read(spark, folder, "documents"))
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of earlier documents, and a checksum of the rest."""
    return (remove_repeated_passages(read(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = read(spark, folder, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 5 = 0"))
    model = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in each document."""
    return scan_licences(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
        F.array_join("name_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations logged as whole turns, and read them back."""
    events = turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                          F.lit(None).cast("string").alias("message"), "role", "text")
    return chat_checksums(format_chats(events))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near duplicates, by number and component."""
    return near_vectors(read(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of good quality, learned from the labelled ones and from each other."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each hundredth one, by BM25 with its whole text as the query."""
    docs = read(spark, folder, "documents")
    return search(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark's texts, and its rank if it is among the twentieth part drawn by it."""
    return (rank_by_importance(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and a checksum of the groups between meeting points."""
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(read(spark, folder, "documents")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        checksum.alias("groups_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items too, and a checksum of the items' ids."""
    return find_benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
