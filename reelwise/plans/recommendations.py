"""Queries for generating, publishing, serving and maintaining recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs import loading, publishing, training
from reelwise.operators import evaluation, lists, recommend
from reelwise.operators.catalog import filter_genre
from reelwise.operators.factors import FactorModel
from reelwise.operators.least_squares import fold_in_users
from reelwise.operators.messages import extract_valid_ratings
from reelwise.scratch import materialize, scratch_folder
from reelwise.sources.keyed_tables import KeyedTable, open_recommendation_store
from reelwise.sources.logs import quarantine, rating_log
from reelwise.sources.models import read_factor_tables
from reelwise.sources.tables import read_table, read_tables, table_path
from reelwise.sources.topics import FolderTopic
from reelwise.streaming.ingest import ingest_ratings

# Default user ID in the rating entry form.
DEFAULT_USER = 6041


def copy_recommendation_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Create a writable store seeded from the folder's stored lists."""
    store = open_recommendation_store(spark, scratch_folder(spark, "store"))
    store.replace(read_table(spark, folder, "stored_lists"))
    return store


def recommend_unseen(
    spark: SparkSession, folder: str, recall: float = 1.0
) -> DataFrame:
    """Return the stored model's top ten unseen movies for each user with ratings."""
    model = read_factor_tables(spark, folder)
    log = read_table(spark, folder, "rating_log")
    return recommend.explode_recommendations(
        recommend.recommend_unseen(model, log, recall=recall)
    )


def approx_recommend_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen movies per user using approximate search (about 96% recall)."""
    return recommend_unseen(spark, folder, recall=0.96)


def recommend_in_genre(
    spark: SparkSession, folder: str, genre: str = "Action", n: int = 10
) -> DataFrame:
    """Recommend the top `n` unseen movies in `genre` for each user with a lookup request."""
    requests, log, movies = read_tables(
        spark, folder, "lookup_requests", "rating_log", "movies"
    )
    model = read_factor_tables(spark, folder).only_movies(filter_genre(movies, genre))
    return recommend.explode_recommendations(
        recommend.recommend_unseen(model, log, n, users=requests)
    )


def recommend_for_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen movies per cold-start user, using fold-in instead of retraining."""
    model = read_factor_tables(spark, folder)
    log = read_table(spark, folder, "rating_log")
    new_user_factors = materialize(fold_in_users(log, model), "newcomers")
    recommendations = recommend.recommend_unseen(
        FactorModel(new_user_factors, model.movies), log, users=new_user_factors
    )
    return recommend.explode_recommendations(recommendations)


def publish_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored model's lists to a copy of the store and return each record's outcome."""
    store = copy_recommendation_store(spark, folder)
    log = read_table(spark, folder, "rating_log")
    publishing.publish_recommendations(read_factor_tables(spark, folder), log, store)
    outcome_labels = {"updated": "replaced", "unchanged": "kept"}
    records = store.read_outcomes().replace(outcome_labels, subset="outcome")
    return lists.with_list_digest(records, where=F.col("outcome") != "kept")


def train_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the log, publish its lists to a new store, and return their entries."""
    work_dir = scratch_folder(spark, "training")
    log = rating_log(spark, table_path(folder, "rating_log"))
    store = open_recommendation_store(spark, f"{work_dir}/store")
    training.train_and_publish(log, f"{work_dir}/model", store)
    return lists.explode_user_entries(store.read())


def rate_retrain_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Submit, ingest, retrain and publish end to end, then return the submitters' new lists."""
    work_dir = scratch_folder(spark, "loop")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    log = rating_log(spark, f"{work_dir}/log")
    log.append(read_table(spark, folder, "rating_log"))
    store = copy_recommendation_store(spark, folder)

    loading.submit_ratings(*read_tables(spark, folder, "submissions", "movies"), topic)
    quarantine_table = quarantine(spark, f"{work_dir}/quarantine")
    ingest_ratings(
        topic, log, quarantine_table, f"{work_dir}/checkpoint"
    ).awaitTermination()
    training.train_and_publish(log, f"{work_dir}/model", store)
    return lists.explode_user_entries(
        store.read(only=lists.get_store_keys(extract_valid_ratings(topic.read())))
    )


def serve_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendations for each lookup request, enriched with titles and posters."""
    return lists.answer_requests(
        *read_tables(
            spark,
            folder,
            "lookup_requests",
            "stored_lists",
            "movies",
            "poster_responses",
        )
    )


def lookup_stored_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw stored payload for each lookup request."""
    return lists.lookup_lists(
        *read_tables(spark, folder, "lookup_requests", "stored_lists")
    )


def unpack_stored_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored lists into one row per entry."""
    return lists.explode_lists(read_table(spark, folder, "stored_lists"))


def recommended_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Join the movies in each stored list to the catalog."""
    return lists.recommended_movies(
        *read_tables(spark, folder, "stored_lists", "movies")
    )


def audit_stored_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Audit stored lists for malformed payloads, excess entries, and unknown or rated movies."""
    return lists.audit_lists(
        *read_tables(spark, folder, "stored_lists", "movies", "rating_log")
    )


def repair_stored_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the users' lists in a copy of the store and return the rewritten records."""
    store = copy_recommendation_store(spark, folder)
    publishing.repair_store(store, read_table(spark, folder, "rating_log"))
    return lists.with_list_digest(lists.filter_user_records(store.read()))


def recommendation_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lists that recommend each movie and the users who have rated it."""
    return lists.compute_movie_exposure(
        *read_tables(spark, folder, "stored_lists", "rating_log")
    )


def lookup_one_user(
    spark: SparkSession, folder: str, user: int = DEFAULT_USER
) -> DataFrame:
    """Look up one user's list by reading a single bucket from a copy of the store."""
    return publishing.lookup_user(copy_recommendation_store(spark, folder), user)


def similar_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return each movie's `n` nearest neighbors by cosine similarity of the stored factors."""
    return recommend.similar_movies(read_table(spark, folder, "movie_factors"), n)


def backtest_recommendations(
    spark: SparkSession, folder: str, n: int = 10
) -> DataFrame:
    """Backtest the stored model and a popularity baseline against positive ratings in the log."""
    history, log = read_tables(spark, folder, "ratings", "rating_log")
    return evaluation.backtest(read_factor_tables(spark, folder), history, log, n)


def recommendation_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily served request counts and rating metrics for recommended vs. other movies."""
    tables = read_tables(
        spark, folder, "lookup_requests", "stored_lists", "rating_messages"
    )
    return evaluation.conversion_metrics(*tables)
