"""Expected results of the streaming jobs, expressed as DuckDB batch queries."""

from reelwise.plans.shared_sql import (
    DECODED_MESSAGES,
    DOT_PRODUCT,
    LIST_ENTRIES,
    PARSED_LISTS,
    RECEIVED_RATINGS,
    SEEN_PAIRS,
    SUBMITTED_RATINGS,
    build_top_action_titles_sql,
    build_top_unseen_sql,
)

INGEST_JOB = f"SELECT * FROM {RECEIVED_RATINGS}"

QUARANTINED_MESSAGES = (
    f"SELECT status AS reason, payload FROM {DECODED_MESSAGES} WHERE status <> 'valid'"
)

STREAM_SUBMISSIONS_TO_LOG = f"SELECT * FROM {SUBMITTED_RATINGS}"

STREAM_LATEST_RATINGS = f"""
    SELECT * FROM {RECEIVED_RATINGS}
    WINDOW latest_first AS (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC)
    QUALIFY row_number() OVER latest_first = 1
"""

STREAM_INGEST_HEALTH = f"""
    SELECT (floor(epoch(arrived_at) / 3600) * 3600)::BIGINT AS hour_start,
        count(*) FILTER (status = 'valid') AS valid_count,
        count(*) FILTER (status <> 'valid') AS rejected_count,
        count(*) FILTER (status = 'valid' AND floor(epoch(arrived_at)) - rated_at > 3600)
            AS late_count
    FROM {DECODED_MESSAGES} GROUP BY hour_start
"""

STREAM_RATINGS_DISTRIBUTION = f"""
    SELECT rating, count(*) AS rating_count FROM {RECEIVED_RATINGS} GROUP BY rating
"""

STREAM_OVERVIEW_TOTALS = f"""
    SELECT count(*) AS total_ratings, count(DISTINCT user_id) AS total_users,
        count(DISTINCT movie_id) AS rated_movies,
        min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
    FROM {RECEIVED_RATINGS}
"""

STREAM_TOP_RATED_ACTION = build_top_action_titles_sql(RECEIVED_RATINGS)

STREAM_MODEL_ERROR = f"""
    SELECT rated_at - (rated_at % 86400 + 86400) % 86400 AS day_start, count(*) AS rating_count,
        count({DOT_PRODUCT}) AS scored_count, sqrt(avg((rating - {DOT_PRODUCT}) ** 2)) AS rmse
    FROM {RECEIVED_RATINGS}
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id)
    GROUP BY day_start
"""

STREAM_DROP_RATED_FROM_LISTS = f"""
    SELECT store_key, row_number() OVER (PARTITION BY store_key ORDER BY rec_rank)::INT AS rec_rank,
        movie_id, score
    FROM {LIST_ENTRIES}
    ANTI JOIN (SELECT 'user:' || user_id AS store_key, movie_id FROM {RECEIVED_RATINGS})
        USING (store_key, movie_id)
"""

STREAM_REFRESH_RECOMMENDATIONS = build_top_unseen_sql(
    users=RECEIVED_RATINGS,
    pool=SEEN_PAIRS,
    seen=f"(SELECT * FROM {SEEN_PAIRS} UNION SELECT user_id, movie_id FROM {RECEIVED_RATINGS})",
)

SYNC_LISTS_TO_CLIENT = f"""
    WITH published AS (
        SELECT 'user:' || user_id AS store_key, coalesce(
            list(struct_pack(movie_id, score) ORDER BY rec_rank) FILTER (rec_rank > 0), []
        ) AS items
        FROM (SELECT DISTINCT user_id FROM {SEEN_PAIRS})
        LEFT JOIN ({build_top_unseen_sql(users=SEEN_PAIRS, pool=SEEN_PAIRS, seen=SEEN_PAIRS)}) USING (user_id)
        GROUP BY user_id
    ),
    stored AS (
        FROM published UNION ALL FROM {PARSED_LISTS} ANTI JOIN published USING (store_key)
    ),
    pruned AS (
        SELECT *, [item FOR item IN items IF NOT list_contains(rated, item.movie_id)] AS kept
        FROM stored JOIN (
            SELECT 'user:' || user_id AS store_key, list(movie_id) AS rated
            FROM {RECEIVED_RATINGS} GROUP BY user_id
        ) USING (store_key)
    )
    SELECT phase, store_key, [item.movie_id FOR item IN items] AS movie_ids,
        items[1].score AS top_score
    FROM (
        SELECT 'publish' AS phase, * FROM (FROM published EXCEPT FROM {PARSED_LISTS})
        UNION ALL
        SELECT 'stream', store_key, kept FROM pruned WHERE len(kept) < len(items)
    )
"""
