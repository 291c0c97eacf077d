"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of auxiliary
tables. All stages except the last return the ``documents`` schema and drop any other columns. Null
text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    expand_benchmark_lines,
)
from reelwise.llm.frames import store
from reelwise.llm.line_dedup import remove_repeated_chunks
from reelwise.llm.near_dedup import drop_near_duplicates
from reelwise.llm.queries import MIN_QUALITY, packing_layout, with_quality_score
from reelwise.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from reelwise.scratch import drop_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``; keep all if no labels."""
    scored = with_quality_score(docs, read_corpus_table(spark, sf_dir, "labels"))
    return scored.filter(F.col("score") >= MIN_QUALITY).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` and drop documents emptied as a result."""
    is_unchanged = F.col("removed_lines") == 0
    return (
        remove_repeated_chunks(docs)
        .filter(is_unchanged | (F.col("text") != ""))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a long line from one."""
    leaks = find_leaks(
        docs, expand_benchmark_lines(read_corpus_table(spark, sf_dir, "benchmark"))
    )
    return drop_contaminated(docs, leaks).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = store(stage(spark, docs, sf_dir), name)
        drop_materialized(docs)
        docs = result
    return docs
