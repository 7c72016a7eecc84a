"""Predefined corpus queries. Each takes a SparkSession and the directory of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from adyield.llm.byte_bpe import BytePairCodec
from adyield.llm.chat import rotate_perspectives
from adyield.llm.decontamination import find_contamination
from adyield.llm.jaccard import assign_similarity_classes
from adyield.llm.repeats import RepeatSettings, find_repeats, bytes_outside_spans
from adyield.llm.tasks import utf8
from adyield.llm.token_counts import UnigramVocabulary, count_tokens
from adyield.llm.token_files import read_token_files, write_token_files
from adyield.llm.top_k import quantize, top_inner_products
from adyield.llm.toxicity import ToxicityModel, fit_to_labels, score_toxicity
from adyield.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from adyield.llm.vocabulary import tokenizer_file
from adyield.sources.scratch import scratch_folder
from adyield.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic``, excluding the held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_to_labels(read_table(spark, data_dir, "documents"), labels)


def load_byte_pair_codec(spark: SparkSession) -> BytePairCodec:
    return BytePairCodec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    round_trips = docs.select(
        "doc_id", load_byte_pair_codec(spark).round_trip("text").alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's offset, token count and checksum."""
    token_dir = scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, token_dir, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML with a loss mask, once per participant's perspective."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the SentencePiece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at 0.8 Jaccard similarity on 5-word shingles."""
    return assign_similarity_classes(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matching item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and verdict."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all 200-byte repeats, first occurrences included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeats(docs, RepeatSettings(length=200, keep_first=False)).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans("text", "repeats"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


QUERIES = (
    toxicity_scores,
    byte_bpe_round_trip,
    token_file_round_trip,
    chat_perspectives,
    unigram_token_counts,
    near_duplicate_classes,
    benchmark_contamination,
    url_verdicts,
    repeated_passages,
    nearest_embeddings,
)
