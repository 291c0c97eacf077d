"""DuckDB reference SQL for the rating queries."""

from reelwise.plans.shared_sql import (
    CLEANED_RATINGS,
    IS_COMPLETE,
    DECODED_MESSAGES,
    IS_ON_RATING_SCALE,
    SUBMITTED_RATINGS,
    TITLE_IDS,
)

_PAYLOAD = """json_object(
    'userId', user_id, 'movieId', movie_id, 'rating', rating, 'timestamp', rated_at
)::VARCHAR"""

VALIDATE_SUBMISSIONS = f"""
    SELECT submission_id,
        CASE
            WHEN user_id IS NULL OR user_id NOT BETWEEN 1 AND 9999 THEN 'bad_user'
            WHEN NOT {IS_ON_RATING_SCALE} THEN 'bad_rating'
            ELSE 'valid'
        END AS status
    FROM submissions
"""

RESOLVE_TITLES = f"""
    SELECT submission_id, user_id, movie_id, rating FROM submissions JOIN {TITLE_IDS} USING (title)
"""

SUBMIT_RATINGS = f"SELECT *, {_PAYLOAD} AS payload FROM {SUBMITTED_RATINGS}"

REPLAY_HISTORY = f"SELECT *, {_PAYLOAD} AS payload FROM ratings WHERE {IS_COMPLETE}"

DECODE_MESSAGES = f"""
    SELECT message_id, status,
        if(status = 'valid', user_id, NULL) AS user_id,
        if(status = 'valid', movie_id, NULL) AS movie_id,
        if(status = 'valid', rating, NULL) AS rating,
        if(status = 'valid', rated_at, NULL) AS rated_at
    FROM {DECODED_MESSAGES}
"""

BACKFILL_RATING_LOG = (
    f"SELECT * FROM rating_log UNION ALL SELECT * FROM ratings WHERE {IS_COMPLETE}"
)

UPSERT_CURRENT_RATINGS = f"""
    SELECT user_id, movie_id, rating, rated_at,
        CASE
            WHEN bool_and(live) OVER pair THEN 'inserted' WHEN live THEN 'updated' ELSE 'unchanged'
        END AS outcome
    FROM (SELECT *, false AS live FROM ratings UNION ALL SELECT *, true FROM rating_log)
    WHERE {IS_COMPLETE}
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, rating DESC, live) = 1
"""

AUDIT_RATINGS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (NOT complete) AS incomplete_rows,
        count(*) FILTER (complete) - count(DISTINCT pair) FILTER (complete) AS superseded_rows,
        count(DISTINCT pair) FILTER (complete) AS clean_rows,
        count(*) FILTER (complete AND NOT {IS_ON_RATING_SCALE}) AS off_scale_rows,
        count(*) FILTER (complete AND known IS NULL) AS unknown_movie_rows
    FROM (SELECT *, {IS_COMPLETE} AS complete, [user_id, movie_id] AS pair FROM {table})
    LEFT JOIN (SELECT DISTINCT movie_id, true AS known FROM movies) USING (movie_id)
    """ for table in ("ratings", "rating_log"))

CLEAN_RATINGS = f"SELECT * FROM {CLEANED_RATINGS}"

TOP_MOVIES_PER_USER = f"""
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS place,
        movie_id, rating
    FROM {CLEANED_RATINGS} QUALIFY place <= 10
"""
