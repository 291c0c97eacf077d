"""Update recommendation lists between training runs. Run only one job per store at a time.

Each micro-batch reads only its users' buckets and writes only their records. If ``connect`` is set,
it also exports each changed list to the key-value server; see ``publishing.write_lists``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.jobs.publishing import write_lists
from reelwise.operators.factors import FactorModel
from reelwise.operators.frames import cached
from reelwise.operators.lists import drop_rated, serialize_lists, get_store_keys
from reelwise.operators.messages import extract_valid_ratings
from reelwise.operators.ratings import select_distinct_ids, rated_pairs
from reelwise.operators.recommend import Recommender
from reelwise.schemas import RATING_KEY_COLUMNS
from reelwise.sources.buckets import create_bucketed_copy, collect_bucket_ids
from reelwise.sources.key_value import ClientFactory
from reelwise.sources.keyed_tables import KeyedTable
from reelwise.sources.logs import WriteId
from reelwise.sources.topics import Topic
from reelwise.streaming.sinks import for_each_batch


def drop_rated_from_lists(
    topic: Topic,
    store: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    connect: ClientFactory | None = None,
) -> StreamingQuery:
    """Remove newly rated movies from each user's list. Only changed records are written."""

    def process_batch(batch_df: DataFrame, _: WriteId) -> None:
        with cached(extract_valid_ratings(batch_df)) as ratings:
            write_lists(
                drop_rated(store.read(only=get_store_keys(ratings)), ratings),
                store,
                connect,
            )

    return for_each_batch(topic.subscribe(), process_batch, checkpoint, interval)


def refresh_lists(
    topic: Topic,
    model: FactorModel,
    historical_ratings: DataFrame,
    store: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    k: int = 10,
    connect: ClientFactory | None = None,
) -> StreamingQuery:
    """Recompute the list of each user who submits a rating, if the model has factors for them.

    Candidates are the movies in ``historical_ratings``. Those ratings and the user factors are
    bucketed by user at startup. Received user-movie pairs are persisted alongside the offsets in
    ``checkpoint``, so every movie a user has rated is still excluded after a restart.
    """
    path = posixpath.join(checkpoint, "rated")
    schema = "user_id bigint, movie_id bigint"
    received_pairs = KeyedTable(
        store.spark, path, schema, RATING_KEY_COLUMNS, lookup_keys=("user_id",)
    )
    historical_pairs = create_bucketed_copy(rated_pairs(historical_ratings), "user_id")
    user_factors = create_bucketed_copy(model.users, "user_id")
    recommender = Recommender(model.only_movies(historical_pairs.read()))
    store.create()

    def process_batch(batch_df: DataFrame, _: WriteId) -> None:
        with cached(rated_pairs(extract_valid_ratings(batch_df)).distinct()) as pairs:
            received_pairs.upsert(pairs)
            bucket_ids = collect_bucket_ids(pairs, "user_id")
            pruned_factors = user_factors.read(bucket_ids)
            users = select_distinct_ids(pairs, "user_id").join(
                pruned_factors, "user_id", "left_semi"
            )
            seen_pairs = historical_pairs.read(bucket_ids).unionByName(
                received_pairs.read(only=pairs)
            )
            recommendations = recommender.for_users(pruned_factors).lists(
                seen_pairs, k, users=users
            )
            write_lists(serialize_lists(recommendations), store, connect)

    query_checkpoint = posixpath.join(checkpoint, "position")
    return for_each_batch(topic.subscribe(), process_batch, query_checkpoint, interval)
