"""DuckDB reference SQL for the queries on the stored model."""

from reelwise.plans.shared_sql import (
    CLEANED_RATINGS,
    DOT_PRODUCT,
    MOVIE_GENRES,
    SEEN_PAIRS,
)

MODEL_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, {side}_id AS entity_id, count(*) AS rating_count,
        count(features) > 0 AS has_vector
    FROM {SEEN_PAIRS} LEFT JOIN {side}_factors USING ({side}_id) GROUP BY {side}_id
    """ for side in ("user", "movie"))

UNSEEN_CANDIDATE_COUNTS = f"""
    WITH seen AS (SELECT *, true AS rated FROM {SEEN_PAIRS}),
    pairs AS (
        SELECT * FROM (SELECT DISTINCT user_id FROM seen), (SELECT DISTINCT movie_id FROM seen)
    )
    SELECT user_id, count(rated) AS seen_count, count(*) FILTER (rated IS NULL) AS candidate_count,
        count(*) FILTER (rated IS NULL AND u.features IS NOT NULL AND m.features IS NOT NULL)
            AS scorable_count
    FROM pairs
    LEFT JOIN seen USING (user_id, movie_id)
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id)
    GROUP BY user_id
"""

SCORE_PAIRS = f"""
    SELECT user_id, movie_id, rating, {DOT_PRODUCT} AS prediction
    FROM ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
"""

STORED_MODEL_RMSE = f"""
    SELECT count(*) AS rating_count, count({DOT_PRODUCT}) AS scored_count,
        sqrt(avg((rating - {DOT_PRODUCT}) ** 2)) AS rmse
    FROM {CLEANED_RATINGS}
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id)
"""

RMSE_BY_GENRE = f"""
    SELECT genre, count(*) AS scored_count, avg(rating) AS avg_rating, avg({DOT_PRODUCT}) AS avg_prediction,
        sqrt(avg((rating - {DOT_PRODUCT}) ** 2)) AS rmse
    FROM {CLEANED_RATINGS}
    JOIN user_factors u USING (user_id)
    JOIN movie_factors m USING (movie_id)
    JOIN {MOVIE_GENRES} USING (movie_id)
    GROUP BY genre
"""
