"""Predefined ``(spark, folder)`` queries that run each corpus operator over its full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.decontamination import find_leaks, flag_contaminated
from reelwise.llm.embedding_dedup import find_near_duplicate_vectors
from reelwise.llm.html_extraction import extract_main_text
from reelwise.llm.line_dedup import remove_repeated_chunks
from reelwise.llm.lm_scoring import cross_entropy_difference
from reelwise.llm.near_dedup import cluster_near_duplicates
from reelwise.llm.packing import pack_pieces
from reelwise.llm.quality import score_quality, train_quality_model
from reelwise.llm.sharding import shuffle_into_shards
from reelwise.llm.tables import read_corpus_table
from reelwise.llm.tokenizing import tokenize_into_pieces
from reelwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    train_url_model,
)

NUM_SHARDS = 40
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 40 equal-sized shards."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, URL_RULES))
    return filter_urls(pages, model, URL_RULES).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_quality_score(docs, read_corpus_table(spark, folder, "labels")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains benchmark items."""
    docs = read_corpus_table(spark, folder, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, folder, "benchmark"))
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's edges and component within its label, at a cosine similarity of 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return packing_layout(read_corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against those labelled good and not toxic; lower is more similar."""
    labels = read_corpus_table(spark, folder, "labels")
    targets = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return cross_entropy_difference(
        read_corpus_table(spark, folder, "documents"), targets
    )


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality ``score`` from a model trained on the labels that are not held out."""
    return score_quality(
        docs, train_quality_model(docs, labels.filter(~_is_held_out()))
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with token id checksums. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
