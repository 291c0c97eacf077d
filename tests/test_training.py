"""Tests for cleaning, splitting, training and publishing, using invariants and holdout error."""

import json
from math import nan

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.files import MissingTableError
from reelwise.jobs import promotion, training
from reelwise.operators import factors, lists
from reelwise.operators import training as als
from reelwise.operators.ratings import (
    clean_ratings,
    dedupe_ratings,
    split_ratings,
    filter_training_rows,
)
from reelwise.plans import models, ratings, ratings_sql, recommendations
from reelwise.plans.shared_sql import SEEN_PAIRS, SUBMITTED_RATINGS
from reelwise.sources.keyed_tables import open_recommendation_store
from reelwise.sources.logs import rating_log
from reelwise.sources.models import load_model, read_factor_tables, save_model
from reelwise.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    brute_force_top_k,
    connect_duckdb,
    collect_tuples,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def error(pdf, prediction=None):
    prediction = pdf["prediction"] if prediction is None else prediction
    return np.sqrt(((pdf["rating"] - prediction) ** 2).mean())


def test_later_invalid_row_does_not_supersede_valid_rating(frame):
    rows = [
        (1, 1, 5.0, 100),
        (1, 1, 2.0, 200),
        (1, 1, 3.0, 200),
        (1, 1, nan, 300),
        (1, 2, None, 1),
    ]
    log_df = frame(rows, schemas.RATINGS)
    assert (
        collect_tuples(clean_ratings(log_df))
        == collect_tuples(clean_ratings(clean_ratings(log_df)))
        == [rows[2]]
    )
    assert dedupe_ratings(log_df, keep="any").count() == 2
    with pytest.raises(ValueError, match="latest"):
        dedupe_ratings(log_df, keep="first")


def test_split_holds_out_20_percent_overall_and_for_most_frequent_keys(spark, tables):
    split_df = ratings.train_test_split(spark, tables)
    cleaned_table = (
        connect_duckdb(tables).sql(ratings_sql.CLEAN_RATINGS).to_arrow_table()
    )
    assert_same_rows(
        split_df.drop("split_name"), cleaned_table.drop_columns("rated_at")
    )
    pdf = to_pandas(split_df)
    for subset in (
        pdf,
        *(pdf[pdf[key] == pdf[key].mode()[0]] for key in schemas.RATING_KEY_COLUMNS),
    ):
        assert (
            abs((subset["split_name"] == "test").sum() - 0.2 * len(subset))
            <= 2 * len(subset) ** 0.5
        )


def test_split_depends_on_seed_not_row_order_or_partitioning(frame):
    rows = [
        (user_id, movie_id, 3.0, 0) for user_id in range(20) for movie_id in range(20)
    ]
    baseline_split = sorted(collect_tuples(split_ratings(frame(rows, schemas.RATINGS))))
    shuffled_df = frame(rows[::-1], schemas.RATINGS).repartition(5)
    assert sorted(collect_tuples(split_ratings(shuffled_df))) == baseline_split
    assert sorted(collect_tuples(split_ratings(shuffled_df, seed=1))) != baseline_split


@pytest.mark.parametrize(("count", "trained"), [(9, 9), (10, 0)])
def test_holdout_is_skipped_below_minimum_rating_count(frame, count, trained):
    ratings_df = frame(
        [(user_id, 1, 3.0, 0) for user_id in range(count)], schemas.RATINGS
    )
    assert (
        filter_training_rows(split_ratings(ratings_df, test_fraction=1.0)).count()
        == trained
    )


def test_rmse_matches_mllib(spark, small_tables):
    scored_df = models.score_pairs(spark, small_tables).dropna()
    expected = RegressionEvaluator(labelCol="rating").evaluate(scored_df)
    assert factors.rmse(scored_df).first().rmse == pytest.approx(expected)


def test_model_covers_all_ids_and_fits_cleaned_ratings(spark, tables):
    rows = collect_tuples(models.fit_factor_model(spark, tables))
    vectors = {
        (entity_type, entity_id): np.array(features)
        for entity_type, entity_id, _, features in rows
    }
    cleaned_pdf = connect_duckdb(tables).sql(ratings_sql.CLEAN_RATINGS).df()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (entity_type, entity_id, count)
            for entity_type in ("user", "movie")
            for entity_id, count in cleaned_pdf[f"{entity_type}_id"]
            .value_counts()
            .items()
        ],
    )
    assert {vector.shape for vector in vectors.values()} == {(10,)}
    pairs = zip(cleaned_pdf["user_id"], cleaned_pdf["movie_id"])
    predictions = [
        vectors["user", user_id] @ vectors["movie", movie_id]
        for user_id, movie_id in pairs
    ]
    assert error(cleaned_pdf, predictions) < 0.6 * cleaned_pdf["rating"].std()


def test_holdout_predictions_match_metrics_and_beat_mean_baseline(spark, tables):
    pdf = to_pandas(models.holdout_predictions(spark, tables))
    train_pdf, test_pdf = (pdf[pdf["split_name"] == name] for name in ("train", "test"))
    has_factors = pdf["user_id"].isin(train_pdf["user_id"]) & pdf["movie_id"].isin(
        train_pdf["movie_id"]
    )
    assert (pdf["prediction"].notna() == has_factors).all()
    scored_pdf = test_pdf.dropna()
    baseline_rmse = error(scored_pdf, train_pdf["rating"].mean())
    assert error(train_pdf) < 0.6 * train_pdf["rating"].std()
    assert error(train_pdf) < error(scored_pdf) < 0.9 * baseline_rmse
    assert_same_rows(
        models.holdout_rmse(spark, tables),
        [(len(pdf), len(test_pdf), len(scored_pdf), error(scored_pdf), baseline_rmse)],
        tolerance=1e-4,
    )


def test_combined_model_beats_baseline_on_history_and_log(spark, tables):
    metrics_by_origin = {
        row.origin: row
        for row in models.train_on_history_and_log(spark, tables).collect()
    }
    pair_count = len(connect_duckdb(tables).sql(ratings_sql.UPSERT_CURRENT_RATINGS))
    assert (
        metrics_by_origin["history"].rating_count
        + metrics_by_origin["log"].rating_count
        == pair_count
    )
    assert all(row.rmse < row.baseline_rmse for row in metrics_by_origin.values())


def test_training_supports_64_bit_ids(spark, tables):
    log_df = read_table(spark, tables, "rating_log")
    log_df = log_df.withColumns(
        {key: F.col(key) * 2**40 - 2**45 for key in schemas.RATING_KEY_COLUMNS}
    )
    split_df = split_ratings(training.materialize_cleaned_ratings(log_df))
    model = als.train_als(filter_training_rows(split_df))
    metrics = factors.holdout_metrics(split_df, model).first()
    assert model.users.dtypes == [("user_id", "bigint"), ("features", "array<float>")]
    assert metrics.scored_count > 0.95 * metrics.test_count
    assert metrics.rmse < 0.8 * metrics.baseline_rmse


def test_factors_are_unaffected_by_partitioning_or_unrelated_64_bit_ids(
    spark, frame, small_tables
):
    cleaned_df = training.materialize_cleaned_ratings(
        read_table(spark, small_tables, "rating_log")
    )
    unrelated_df = frame(
        [(2**40 + n, 2**50, 3.0) for n in range(5000)], cleaned_df.schema.toDDL()
    )
    base_model = als.train_als(cleaned_df)
    extended_model = als.train_als(cleaned_df.union(unrelated_df).repartition(3))
    assert_same_rows(
        extended_model.movies.where(F.col("movie_id") < 2**50),
        base_model.movies,
        tolerance=1e-5,
    )


def test_model_is_promoted_only_when_rmse_improves(spark, tables, tmp_path):
    log_df = read_table(spark, tables, "rating_log")
    model_path = str(tmp_path)
    save_model(read_factor_tables(spark, tables), model_path)
    first_run = promotion.retrain_and_promote(log_df, model_path).first()
    timestamps = np.sort(
        connect_duckdb(tables).sql(ratings_sql.CLEAN_RATINGS).df()["rated_at"]
    )
    cutoff = timestamps[-(-4 * len(timestamps) // 5) - 1]
    assert (first_run.rating_count, first_run.test_count) == (
        len(timestamps),
        (timestamps > cutoff).sum(),
    )
    assert first_run.promoted and first_run.new_rmse < min(
        first_run.stored_rmse, 0.9 * first_run.baseline_rmse
    )
    assert first_run.live_rmse == pytest.approx(first_run.new_rmse)

    second_run = promotion.retrain_and_promote(
        log_df, model_path, als.AlsSettings(2, 1, reg_param=9)
    ).first()
    assert not second_run.promoted and second_run.live_rmse == pytest.approx(
        second_run.stored_rmse
    )
    assert load_model(spark, model_path).rank == 10


def test_tuning_saves_model_with_lowest_holdout_rmse(spark, tables, tmp_path):
    log_df = read_table(spark, tables, "rating_log")
    trials = training.tune(log_df, str(tmp_path)).collect()
    (best_trial,) = [row for row in trials if row.is_best]
    assert len(trials) == 4 and best_trial.rmse == min(row.rmse for row in trials)
    assert all(
        row.train_rmse < row.rmse and row.scored_count == best_trial.scored_count
        for row in trials
    )
    assert (
        best_trial.rmse
        < 0.85
        * connect_duckdb(tables).sql(ratings_sql.CLEAN_RATINGS).df()["rating"].std()
    )
    saved_model = load_model(spark, str(tmp_path))
    metrics = factors.holdout_metrics(
        split_ratings(clean_ratings(log_df)), saved_model
    ).first()
    assert (saved_model.rank, metrics.rmse) == (
        best_trial.factor_rank,
        pytest.approx(best_trial.rmse),
    )


def test_loaded_model_scores_match_fitted_model(spark, small_tables, tmp_path):
    cleaned_df = training.materialize_cleaned_ratings(
        read_table(spark, small_tables, "rating_log")
    )
    fitted_model = als.train_als(cleaned_df)
    save_model(fitted_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    expected_df, actual_df = (
        factors.score_pairs(cleaned_df, model) for model in (fitted_model, loaded_model)
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_save_model_replaces_existing_model(frame, tmp_path):
    def make_model(entity_id):
        return factors.FactorModel(
            frame([(entity_id, [0.5])], schemas.USER_FACTORS),
            frame([(entity_id, [2.0])], schemas.MOVIE_FACTORS),
        )

    save_model(make_model(1), str(tmp_path))
    loaded_model = save_model(make_model(2), str(tmp_path))
    assert (
        collect_tuples(loaded_model.users),
        collect_tuples(loaded_model.movies),
    ) == ([(2, [0.5])], [(2, [2.0])])


def test_published_lists_match_saved_model_top_k_after_rerun(
    spark, frame, small_tables, tmp_path
):
    log = rating_log(spark, table_path(small_tables, "rating_log"))
    seen_pairs = set(connect_duckdb(small_tables).sql(SEEN_PAIRS).fetchall())
    user_ids = {user_id for user_id, _ in seen_pairs}
    store = open_recommendation_store(spark, str(tmp_path / "store"))
    stale_records = [
        (f"user:{user_id}", '[{"movieId": -1, "rating": 9.0}]') for user_id in user_ids
    ]
    store.replace(frame([*stale_records, ("session:1", "{}")], schemas.STORED_LISTS))
    for _ in range(2):
        metrics = training.train_and_publish(log, str(tmp_path / "model"), store)

    model = load_model(spark, str(tmp_path / "model"))
    user_factors = dict(collect_tuples(model.users))
    movie_factors = dict(collect_tuples(model.movies))
    assert_same_rows(
        lists.explode_user_entries(store.read()),
        brute_force_top_k(user_factors, movie_factors, seen_pairs, 10),
    )
    records = dict(collect_tuples(store.read()))
    assert metrics["rating_count"] == len(seen_pairs) and metrics["rmse"] > 0
    assert len(records) == len(user_ids) + 1 and records["session:1"] == "{}"


def test_published_movies_have_above_average_ratings(spark, tables):
    recs_pdf = to_pandas(recommendations.train_and_publish(spark, tables))
    cleaned_pdf = connect_duckdb(tables).sql(ratings_sql.CLEAN_RATINGS).df()
    mean_rating_by_movie = cleaned_pdf.groupby("movie_id")["rating"].mean()
    assert (
        mean_rating_by_movie[recs_pdf["movie_id"]].mean() > cleaned_pdf["rating"].mean()
    )
    assert recs_pdf.groupby("movie_id")["score"].nunique().max() > 1


def test_users_without_training_rows_or_candidates_get_an_empty_list(
    spark, frame, tmp_path
):
    log = rating_log(spark, f"{tmp_path}/log")
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    log.append(frame([(user_id, 1, 4.0, 0) for user_id in range(30)], schemas.RATINGS))
    metrics = training.train_and_publish(log, str(tmp_path / "model"), store)
    assert metrics["test_count"] > 0 and (metrics["scored_count"], metrics["rmse"]) == (
        0,
        None,
    )
    assert [json.loads(payload) for _, payload in collect_tuples(store.read())] == [
        []
    ] * 30


def test_missing_log_fails_training_before_any_write(spark, tmp_path):
    log = rating_log(spark, f"{tmp_path}/log")
    store = open_recommendation_store(spark, f"{tmp_path}/store")
    with pytest.raises(MissingTableError, match="log"):
        training.train_and_publish(log, str(tmp_path / "model"), store)
    assert list(tmp_path.iterdir()) == []


def test_recommendations_exclude_newly_rated_movies(spark, tables):
    recs_pdf = to_pandas(recommendations.rate_retrain_serve(spark, tables))
    submitted_pairs = {
        row[:2] for row in connect_duckdb(tables).sql(SUBMITTED_RATINGS).fetchall()
    }
    recommended_pairs = set(zip(recs_pdf["user_id"], recs_pdf["movie_id"]))
    assert len(recommended_pairs) == len(recs_pdf)
    assert recommended_pairs.isdisjoint(
        submitted_pairs | set(connect_duckdb(tables).sql(SEEN_PAIRS).fetchall())
    )
    served_users = set(recs_pdf["user_id"])
    submitters = {user_id for user_id, _ in submitted_pairs}
    assert served_users <= submitters and len(served_users) > 0.9 * len(submitters)
    for _, user_recs_pdf in recs_pdf.sort_values("rec_rank").groupby("user_id"):
        assert list(user_recs_pdf["rec_rank"]) == list(
            range(1, min(len(user_recs_pdf), 10) + 1)
        )
        assert user_recs_pdf["score"].is_monotonic_decreasing
