"""DuckDB reference SQL for the recommendation queries."""

from reelwise.plans.shared_sql import (
    IS_COMPLETE,
    DECODED_MESSAGES,
    DOT_PRODUCT,
    LIST_ENTRIES,
    POSTERS,
    PARSED_LISTS,
    SEARCH_KEY,
    SEEN_PAIRS,
    build_top_unseen_sql,
)

_DEDUPED_ENTRIES = f"""(
    SELECT * FROM {LIST_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY store_key, movie_id ORDER BY rec_rank) = 1
)"""
_RATED_PAIRS = f"(SELECT 'user:' || user_id AS store_key, movie_id, true AS rated FROM {SEEN_PAIRS})"

RECOMMEND_UNSEEN = build_top_unseen_sql(
    users=SEEN_PAIRS, pool=SEEN_PAIRS, seen=SEEN_PAIRS
)

RECOMMEND_IN_GENRE = build_top_unseen_sql(
    users="lookup_requests",
    pool=f"{SEEN_PAIRS} JOIN movies USING (movie_id) WHERE contains(genres, 'Action')",
    seen=SEEN_PAIRS,
)

LOOKUP_STORED_LISTS = """
    SELECT request_id, store_key, payload, coalesce(payload <> '', false) AS has_list
    FROM (SELECT *, 'user:' || user_id AS store_key FROM lookup_requests)
    LEFT JOIN stored_lists USING (store_key)
"""

UNPACK_STORED_LISTS = f"SELECT * FROM {LIST_ENTRIES}"

RECOMMENDED_MOVIES = f"""
    SELECT store_key, movie_id, title, genres, rec_rank, score
    FROM {_DEDUPED_ENTRIES} JOIN movies USING (movie_id)
"""

SERVE_RECOMMENDATIONS = f"""
    WITH titles AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id),
    answers AS (
        SELECT *, coalesce(url, 'assets/placeholder.png') AS poster
        FROM {_DEDUPED_ENTRIES}
        JOIN (SELECT *, {SEARCH_KEY} AS search_key FROM titles) USING (movie_id)
        LEFT JOIN {POSTERS} USING (search_key)
    )
    SELECT request_id, user_id, movie_id, rec_rank, score, title, poster
    FROM lookup_requests LEFT JOIN answers ON store_key = 'user:' || user_id
"""

AUDIT_STORED_LISTS = f"""
    SELECT store_key, store_key IN (SELECT store_key FROM {PARSED_LISTS}) AS readable,
        count(movie_id) AS entry_count, count(DISTINCT movie_id) AS movie_count,
        count(DISTINCT movie_id) FILTER (known IS NULL) AS unknown_count,
        count(DISTINCT movie_id) FILTER (rated) AS rated_count
    FROM stored_lists
    LEFT JOIN {LIST_ENTRIES} USING (store_key)
    LEFT JOIN (SELECT DISTINCT movie_id, true AS known FROM movies) USING (movie_id)
    LEFT JOIN {_RATED_PAIRS} USING (store_key, movie_id)
    GROUP BY store_key
"""

RECOMMENDATION_EXPOSURE = f"""
    SELECT movie_id, count(DISTINCT store_key) AS list_count, min(rec_rank) AS best_rank,
        count(user_id) AS rater_count
    FROM (SELECT * FROM {LIST_ENTRIES} UNION ALL BY NAME SELECT * FROM {SEEN_PAIRS}) GROUP BY movie_id
"""

_LIST_AGGREGATES = """
    coalesce(list(movie_id ORDER BY rec_rank) FILTER (rec_rank > 0), []) AS movie_ids,
    max(score) AS top_score,
    coalesce(
        to_json(list({movieId: movie_id, rating: score} ORDER BY rec_rank) FILTER (rec_rank > 0)),
        '[]'
    )::VARCHAR AS payload
"""

PUBLISH_RECOMMENDATIONS = f"""
    WITH written AS (
        SELECT 'user:' || user_id AS store_key, {_LIST_AGGREGATES}
        FROM (SELECT DISTINCT user_id FROM {SEEN_PAIRS}) LEFT JOIN ({RECOMMEND_UNSEEN}) USING (user_id)
        GROUP BY user_id
    )
    SELECT store_key,
        CASE
            WHEN written.payload IS NULL THEN 'kept'
            WHEN stored_lists.payload IS NULL THEN 'inserted'
            ELSE 'replaced'
        END AS outcome,
        movie_ids, top_score, coalesce(written.payload, stored_lists.payload) AS payload
    FROM written FULL JOIN stored_lists USING (store_key)
"""

REPAIR_STORED_LISTS = f"""
    WITH best AS (
        SELECT *,
            row_number() OVER (PARTITION BY store_key ORDER BY score DESC, movie_id) AS rec_rank
        FROM (SELECT store_key, movie_id, max(score) AS score FROM {LIST_ENTRIES} GROUP BY ALL)
        ANTI JOIN {_RATED_PAIRS} USING (store_key, movie_id)
        QUALIFY rec_rank <= 10
    )
    SELECT store_key, {_LIST_AGGREGATES}
    FROM (SELECT store_key FROM stored_lists) LEFT JOIN best USING (store_key)
    WHERE starts_with(store_key, 'user:') GROUP BY store_key
"""

LOOKUP_ONE_USER = (
    f"SELECT * EXCLUDE (store_key) FROM {LIST_ENTRIES} WHERE store_key = 'user:6041'"
)

BACKTEST_RECOMMENDATIONS = f"""
    WITH past AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {IS_COMPLETE}),
    liked AS (
        SELECT DISTINCT user_id, movie_id, 1 AS hit FROM rating_log WHERE {IS_COMPLETE} AND rating >= 4
    ),
    candidates AS (
        SELECT user_id, movie_id, {DOT_PRODUCT} AS model, raters::DOUBLE AS popular
        FROM user_factors u, movie_factors m
        JOIN (SELECT movie_id, count(*) AS raters FROM past GROUP BY movie_id) USING (movie_id)
    ),
    listed AS (
        SELECT *, count(hit) OVER (PARTITION BY method, user_id) AS wanted,
            row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, movie_id) AS place
        FROM (FROM candidates UNPIVOT (score FOR method IN (model, popular)))
        ANTI JOIN past USING (user_id, movie_id)
        LEFT JOIN liked USING (user_id, movie_id)
        QUALIFY place <= 10 AND wanted > 0
    )
    SELECT method, count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
        count(hit) AS hit_count, count(hit) / 10 / nullif(user_count, 0) AS precision_at_10,
        sum(coalesce(hit, 0) / wanted) / user_count AS recall_at_10,
        sum(
            coalesce(hit, 0) / log2(place + 1)
            / list_sum([1 / log2(i + 2) FOR i IN range(least(wanted, 10))])
        ) / user_count AS ndcg_at_10
    FROM (VALUES ('model'), ('popular')) methods(method) LEFT JOIN listed USING (method)
    GROUP BY method
"""

RECOMMENDATION_UPTAKE = f"""
    WITH requests AS (
        SELECT user_id, requested_at, [entry.movie_id FOR entry IN items] AS movie_ids,
            floor(epoch(requested_at) / 86400)::BIGINT * 86400 AS day_start
        FROM lookup_requests LEFT JOIN {PARSED_LISTS} ON store_key = 'user:' || user_id
    ),
    events AS (
        SELECT day_start, rating, coalesce(list_contains(movie_ids, movie_id), false) AS listed
        FROM (FROM {DECODED_MESSAGES} WHERE status = 'valid') m
        ASOF JOIN requests r ON m.user_id = r.user_id AND arrived_at >= requested_at
        UNION ALL BY NAME
        SELECT day_start, coalesce(len(movie_ids) > 0, false) AS served FROM requests
    )
    SELECT day_start, count(served) AS request_count, count(*) FILTER (served) AS served_count,
        count(*) FILTER (listed) AS listed_count, count(*) FILTER (NOT listed) AS other_count,
        avg(rating) FILTER (listed) AS listed_avg, avg(rating) FILTER (NOT listed) AS other_avg
    FROM events GROUP BY day_start
"""
