"""Serialize, look up, serve, audit and repair stored recommendation lists.

A record consists of a ``store_key`` and a JSON ``payload``. A malformed payload is treated as
having no entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.payloads import (
    USER_KEY_PREFIX,
    key_owner,
    list_entries,
    list_payload,
    user_key,
)
from reelwise.operators.catalog import attach_posters
from reelwise.operators.frames import all_not_null
from reelwise.operators.joins import lookup_join, salted_join
from reelwise.operators.ranking import top_per_group
from reelwise.operators.ratings import select_distinct_ids, exclude_seen, rated_pairs
from reelwise.schemas import RATING_KEY_COLUMNS


def serialize_lists(lists: DataFrame) -> DataFrame:
    """Serialize each row of ``user_id`` and ``entries`` into a store record.

    A user without entries gets ``[]``, which overwrites any stale list.
    """
    return lists.select(
        user_key(F.col("user_id")).alias("store_key"),
        list_payload(F.col("entries")).alias("payload"),
    )


def explode_lists(records: DataFrame) -> DataFrame:
    """Return one row per entry: ``store_key``, 1-based ``rec_rank``, ``movie_id`` and ``score``."""
    return records.select(
        "store_key", F.posexplode(list_entries(F.col("payload")))
    ).select(
        "store_key",
        (F.col("pos") + 1).alias("rec_rank"),
        F.col("col.movieId").alias("movie_id"),
        F.col("col.rating").alias("score"),
    )


def filter_user_records(records: DataFrame) -> DataFrame:
    """Keep the records whose ``store_key`` has the user key prefix."""
    return records.filter(F.col("store_key").startswith(USER_KEY_PREFIX))


def explode_user_entries(records: DataFrame) -> DataFrame:
    """Explode user records into entries, replacing ``store_key`` with ``user_id``."""
    entries = _with_user_id(explode_lists(records)).filter(all_not_null("user_id"))
    return entries.select("user_id", "rec_rank", "movie_id", "score")


def with_list_digest(records: DataFrame, where: Column | None = None) -> DataFrame:
    """Add each list's ``movie_ids`` and ``top_score``, or nulls for rows not matching ``where``."""
    entries = list_entries(F.col("payload"))
    return records.withColumn(
        "_list", entries if where is None else F.when(where, entries)
    ).select(
        *[name for name in records.columns if name != "payload"],
        F.col("_list.movieId").alias("movie_ids"),
        F.get("_list.rating", 0).alias("top_score"),
        "payload",
    )


def _explode_deduplicated_entries(records: DataFrame, keep: str = "first") -> DataFrame:
    """Like :func:`explode_lists`, but keep only the ``first`` or ``best`` entry for each movie.

    Each list is sorted by movie within its own row, so deduplication needs no shuffle.
    """

    def to_sortable_struct(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["movieId"].alias("movie_id"),
            (index if keep == "first" else -entry["rating"]).alias("preference"),
            (index + 1).alias("rec_rank"),
            entry["rating"].alias("score"),
        )

    def is_first_for_movie(entry: Column, index: Column) -> Column:
        return ~entry["movie_id"].eqNullSafe(F.get("by_movie", index - 1)["movie_id"])

    by_movie = F.sort_array(
        F.transform(list_entries(F.col("payload")), to_sortable_struct)
    )
    return (
        records.select("store_key", by_movie.alias("by_movie"))
        .select("store_key", F.inline(F.filter("by_movie", is_first_for_movie)))
        .drop("preference")
    )


def _aggregate_payload(keep: Column | None = None) -> Column:
    """Aggregate a record's entries back into a payload, bounded by the original list's length."""
    entry = F.struct("rec_rank", F.struct("movie_id", "score").alias("entry"))
    entries = F.collect_list(entry if keep is None else F.when(keep, entry))
    return list_payload(F.sort_array(entries)["entry"]).alias("payload")


def _with_user_id(df: DataFrame) -> DataFrame:
    return df.withColumn("user_id", key_owner(F.col("store_key")))


def _mark_rated(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``rated``: true if the record's user has given the movie a finite rating, else null."""
    pairs = rated_pairs(ratings).select(
        user_key(F.col("user_id")).alias("store_key"), "movie_id"
    )
    rated = pairs.distinct().withColumn("rated", F.lit(True))
    return entries.join(rated, ["store_key", "movie_id"], "left")


def get_store_keys(df: DataFrame) -> DataFrame:
    """Return the distinct store keys of the users in ``df``."""
    return df.select(user_key(F.col("user_id")).alias("store_key")).distinct()


def get_changed_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return records that are missing from ``stored`` or differ in their entries or entry order."""
    old, new = F.col("stored"), F.col("payload")
    has_changed = (old != new) & ~list_entries(old).eqNullSafe(list_entries(new))
    joined = records.join(
        stored.withColumnRenamed("payload", "stored"), "store_key", "left"
    )
    return joined.filter(old.isNull() | has_changed).drop("stored")


def lookup_lists(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each request's ``store_key``, stored ``payload`` and ``has_list`` flag."""
    request_keys = requests.select(
        "request_id", user_key(F.col("user_id")).alias("store_key")
    )
    has_list = F.coalesce(F.col("payload") != "", F.lit(False))
    return lookup_join(request_keys, records, "store_key", "left").select(
        "request_id", "store_key", "payload", has_list.alias("has_list")
    )


def recommended_movies(records: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each list to the catalog, using the rank and score of each movie's first entry."""
    return lookup_join(
        _explode_deduplicated_entries(records), movies, "movie_id"
    ).select("store_key", *movies.columns, "rec_rank", "score")


def answer_requests(
    requests: DataFrame,
    records: DataFrame,
    movies: DataFrame,
    poster_responses: DataFrame,
) -> DataFrame:
    """Return one row per request and catalog movie on its user's list, with title and poster.

    A request without recommendations yields one row with null movie columns. Each requested list
    is parsed and enriched once, regardless of how many requests refer to it.
    """
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    movie_details = attach_posters(titles, poster_responses).drop("search_key")
    entries = _explode_deduplicated_entries(
        records.join(get_store_keys(requests), "store_key", "left_semi")
    )
    enriched = _with_user_id(lookup_join(entries, movie_details, "movie_id")).drop(
        "store_key"
    )
    # Salt even a small set of requests, because each one fans out into a whole list of rows.
    responses = salted_join(
        requests.select("request_id", "user_id"), enriched, "user_id", "left"
    )
    return responses.select(
        "request_id", *RATING_KEY_COLUMNS, "rec_rank", "score", "title", "poster"
    )


def audit_lists(records: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report whether each record parses, its length, and its unknown and rated movie counts."""
    parsed = records.select(
        "store_key", F.explode(F.array(list_entries(F.col("payload"))))
    )
    # The outer explode keeps at least one row per record, so each payload is parsed only once.
    entries = parsed.select(
        "store_key",
        F.col("col").isNotNull().alias("readable"),
        F.zeroifnull(F.array_size("col")).cast("bigint").alias("entry_count"),
        F.array_distinct("col.movieId").alias("movie_id"),
    ).withColumn("movie_id", F.explode_outer("movie_id"))
    known_movies = select_distinct_ids(movies, "movie_id").withColumn(
        "known", F.lit(True)
    )
    return (
        _mark_rated(lookup_join(entries, known_movies, "movie_id", "left"), ratings)
        .groupBy("store_key", "readable", "entry_count")
        .agg(
            F.count("movie_id").alias("movie_count"),
            (F.count("movie_id") - F.count("known")).alias("unknown_count"),
            F.count("rated").alias("rated_count"),
        )
    )


def repair_lists(records: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Trim each user record to its top ``k`` distinct movies that the user has not rated."""
    records = filter_user_records(records)
    unrated = exclude_seen(
        _with_user_id(_explode_deduplicated_entries(records, "best")),
        rated_pairs(ratings),
    )
    top_k = top_per_group(
        unrated, "store_key", [F.desc("score"), "movie_id"], k, "rec_rank"
    )
    repaired = top_k.groupBy("store_key").agg(_aggregate_payload())
    return (
        records.select("store_key")
        .join(repaired, "store_key", "left")
        .fillna({"payload": "[]"})
    )


def drop_rated(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Remove movies the user has already rated, returning only the records that changed."""
    return (
        _mark_rated(explode_lists(records), ratings)
        .groupBy("store_key")
        .agg(
            _aggregate_payload(keep=F.col("rated").isNull()),
            F.count("rated").alias("dropped"),
        )
        .filter(F.col("dropped") > 0)
        .drop("dropped")
    )


def compute_movie_exposure(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each movie's number of list appearances, best rank and distinct rater count."""
    list_stats = (
        _explode_deduplicated_entries(records)
        .groupBy("movie_id")
        .agg(F.count("*").alias("list_count"), F.min("rec_rank").alias("best_rank"))
    )
    rater_counts = (
        rated_pairs(ratings)
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("rater_count"))
    )
    return list_stats.join(rater_counts, "movie_id", "full").fillna(
        {"list_count": 0, "rater_count": 0}
    )
