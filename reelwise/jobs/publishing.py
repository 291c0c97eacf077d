"""Write recommendation lists to the store and serve lookup requests from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelwise.operators import lists
from reelwise.operators.factors import FactorModel
from reelwise.operators.frames import create_local_df
from reelwise.operators.recommend import recommend_unseen
from reelwise.scratch import materialize, scratch_scope
from reelwise.sources.key_value import ClientFactory, export_lists
from reelwise.sources.keyed_tables import KeyedTable


def write_lists(
    records: DataFrame, store: KeyedTable, connect: ClientFactory | None = None
) -> None:
    """Upsert records into the store and, if ``connect`` is given, export the changed ones.

    The export runs before the upsert. If the export fails, a retry still detects the records as
    changed. If the upsert fails, a retry just exports the same values again.
    """
    if connect is None:
        store.upsert(records)
        return
    with scratch_scope(store.spark):
        records = materialize(records, "records")
        existing_records = store.create().read(only=records)
        changed_records = materialize(
            lists.get_changed_records(records, existing_records), "changes"
        )
        export_lists(changed_records, connect)
        store.upsert(changed_records)


def publish_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    store: KeyedTable,
    k: int = 10,
    recall: float = 1.0,
    connect: ClientFactory | None = None,
) -> None:
    """Upsert the top ``k`` unseen movies for each user with ratings; leave other records as is.

    Each list is overwritten in full, so publishing is idempotent.
    """
    with scratch_scope(store.spark):
        write_lists(
            lists.serialize_lists(recommend_unseen(model, ratings, k, recall)),
            store,
            connect,
        )


def repair_store(store: KeyedTable, ratings: DataFrame, k: int = 10) -> None:
    """Deduplicate each user's list, drop movies they have already rated and keep the top ``k``."""
    store.upsert(lists.repair_lists(store.read(), ratings, k))


def serve(
    requests: DataFrame,
    store: KeyedTable,
    movies: DataFrame,
    poster_responses: DataFrame,
) -> DataFrame:
    """Return titles and posters for lookup requests, reading only the requested users' buckets."""
    records = store.read(only=lists.get_store_keys(requests))
    return lists.answer_requests(requests, records, movies, poster_responses)


def lookup_user(store: KeyedTable, user_id: int) -> DataFrame:
    """Return a user's recommendations in stored order, reading only that user's bucket."""
    key_df = lists.get_store_keys(
        create_local_df(store.spark, [(user_id,)], "user_id bigint")
    )
    return lists.explode_lists(store.read(only=key_df)).drop("store_key")
