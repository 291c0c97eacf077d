"""Command-line interface for the corpus operators: ``python -m reelwise.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelwise.llm import queries
from reelwise.llm.packing import assemble_sequences, pack_pieces
from reelwise.llm.sharding import shuffle_into_shards, write_shards
from reelwise.llm.tokenizing import tokenize_into_pieces
from reelwise.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.contaminated_documents,
    queries.packed_sequences,
    queries.document_shards,
)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    args.query(spark, args.tables).write.parquet(args.output)


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    df = spark.read.parquet(args.rows)
    write_shards(shuffle_into_shards(df, args.shards, args.seed), args.output)


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    pieces = tokenize_into_pieces(
        spark.read.parquet(args.docs), args.tokenizer, args.tokens, args.end_id
    )
    assemble_sequences(pack_pieces(pieces, args.tokens)).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The output directory must not already exist."""
    parser = argparse.ArgumentParser(prog="reelwise.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--tables", required=True, help="folder of <table>.parquet"
        )
        subparser.set_defaults(run=_query, query=query)

    shard_parser = subparsers.add_parser(
        "shard", help="Shuffle any Parquet table into equal shards."
    )
    shard_parser.add_argument("--rows", required=True)
    shard_parser.add_argument("--shards", type=int, default=queries.NUM_SHARDS)
    shard_parser.add_argument("--seed", type=int, default=0)
    shard_parser.set_defaults(run=_shard)

    pack_parser = subparsers.add_parser(
        "pack", help="Tokenize documents into full training sequences."
    )
    pack_parser.add_argument("--docs", required=True)
    pack_parser.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    pack_parser.add_argument("--tokens", type=int, default=queries.SEQUENCE_TOKENS)
    pack_parser.add_argument("--end-id", type=int, default=queries.END_OF_DOCUMENT)
    pack_parser.set_defaults(run=_pack)

    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.run(build_session("reelwise-corpus"), args)


if __name__ == "__main__":
    main()
