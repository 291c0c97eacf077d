"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed and counted per host. Subtrees that recur on many of a host's pages
are treated as its template and removed, regardless of their markup. Frequency cannot detect
boilerplate that differs on every page, such as reader comments and rotating ads, so that is removed
when the page's markup identifies it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from reelwise.llm.frames import store, remove_spans
from reelwise.llm.html_outline import outline
from reelwise.llm.url_filter import url_host
from reelwise.llm.words import iter_text_batches
from reelwise.scratch import drop_materialized

_OUTLINE_SCHEMA = (
    "blocks array<string>, subtrees array<struct<hash: long, first: int, last: int>>"
)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.1,
    prose_share: float = 0.8,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_blocks`` count.

    A subtree is part of the template if it appears on at least ``min_pages`` pages and at least
    ``min_share`` of its host's pages. Prose uses the ``prose_share`` threshold instead, because
    articles can quote the same sentences. Pages with identical content are counted once, so
    duplicate pages and rows are not mistaken for a template. The text consists of the remaining
    blocks of the full ``html``, one per line, with character references decoded and whitespace
    collapsed to single spaces.

    Null and empty pages produce empty text, and a page without a host has no template. Empty input
    produces empty output. Other columns are ignored.
    """
    outlines = store(
        _parse_outlines(pages.select("page_id", "url", "html")), "outlines"
    )
    templates = _detect_templates(
        outlines.where("host != ''"), min_pages, min_share, prose_share
    )
    template_subtrees = F.filter(
        "subtrees", lambda subtree: F.array_contains("template", subtree["hash"])
    )
    return (
        outlines.join(templates, "host", "left")
        .withColumn("kept", remove_spans(F.col("blocks"), template_subtrees))
        .withColumn("text", F.array_join("kept", "\n"))
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            (F.size("blocks") - F.size("kept")).alias("template_blocks"),
        )
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    outline_field = StructField("outline", StructType.fromDDL(_OUTLINE_SCHEMA))
    arrow_type = to_arrow_type(outline_field.dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns("html")
            for html_batch in iter_text_batches(batch["html"]):
                outlines = pa.array(
                    [outline(html) for html in html_batch.to_pylist()], arrow_type
                )
                yield remaining[: len(html_batch)].append_column(
                    outline_field.name, outlines
                )
                remaining = remaining[len(html_batch) :]

    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, outline_field])
    ).select(
        "page_id",
        "url",
        "outline.*",
        url_host("url").alias("host"),
        F.xxhash64("outline.blocks").alias("content"),
    )


def _detect_templates(
    outlines: DataFrame, min_pages: int, min_share: float, prose_share: float
) -> DataFrame:
    """Return the ``template`` subtree hashes for each ``host``.

    The array size is bounded by the mean number of hashes per page divided by ``min_share``.
    """
    # A subtree may count as prose only on short pages, so clear the prose flag (the low bit) first.
    unflagged_hashes = F.transform("subtrees.hash", lambda h: h - h % 2)
    hashes = F.max(F.array_distinct(unflagged_hashes)).alias("hashes")
    distinct_pages = store(
        outlines.groupBy("host", "content").agg(hashes), "distinct-pages"
    )
    page_counts = store(
        distinct_pages.groupBy("host")
        .agg(F.count("*").alias("pages"))
        .where(f"pages >= {min_pages}"),
        "hosts",
    )
    required_share = F.when(F.col("hash") % 2 == 1, prose_share).otherwise(min_share)
    templates = store(
        distinct_pages.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
        .where(F.col("count") >= min_pages)
        .join(page_counts, "host")
        .withColumn("hash", F.explode(F.array("hash", F.col("hash") + 1)))
        .where(F.col("count") >= required_share * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("hash").alias("template")),
        "templates",
    )
    drop_materialized(distinct_pages, page_counts)
    return templates
