"""Shared DuckDB SQL expressions and subqueries."""

SUFFIX_YEAR = r"try_cast(regexp_extract(title, '(?s)([0-9]{4}).\z', 1) AS INT)"
PATTERN_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT)"
FINITE_RATING = "CASE WHEN isfinite(rating) THEN rating END"
IS_ON_RATING_SCALE = "coalesce(rating IN (1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), false)"
IS_COMPLETE = """coalesce(
    user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating),
    false
)"""
SEARCH_KEY = r"""regexp_replace(
    string_split(title, '(')[1], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
)"""
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

GENRE_ROWS = (
    "(SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)"
)
MOVIE_GENRES = f"(SELECT DISTINCT movie_id, genre FROM {GENRE_ROWS} WHERE genre <> '')"
TITLE_IDS = """(
    SELECT title, min(movie_id) AS movie_id FROM movies WHERE movie_id IS NOT NULL GROUP BY title
)"""
SEEN_PAIRS = (
    "(SELECT DISTINCT user_id, movie_id FROM rating_log WHERE isfinite(rating))"
)
CLEANED_RATINGS = """(
    SELECT * FROM rating_log WHERE isfinite(rating)
    WINDOW latest_first AS (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC)
    QUALIFY row_number() OVER latest_first = 1
)"""
SUBMITTED_RATINGS = f"""(
    SELECT user_id, movie_id, rating, floor(epoch(submitted_at))::BIGINT AS rated_at
    FROM submissions JOIN {TITLE_IDS} USING (title)
    WHERE user_id BETWEEN 1 AND 9999 AND {IS_ON_RATING_SCALE}
)"""

POSTERS = """(
    SELECT search_key, doc ->> 'Poster' AS url
    FROM (SELECT search_key, try_cast(body AS JSON) AS doc FROM poster_responses)
    WHERE (doc ->> 'Response') = 'True' AND json_type(doc, 'Poster') = 'VARCHAR' AND url <> 'N/A'
)"""


def _json_integer_sql(json_expr: str, key: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({json_expr} ->> '{key}' AS BIGINT) END"""


def _json_number_sql(json_expr: str, key: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast({json_expr} ->> '{key}' AS DOUBLE) END"""


DECODED_MESSAGES = f"""(
    SELECT *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR typed < given THEN 'malformed'
            WHEN given < 4 THEN 'missing_field'
            WHEN NOT isfinite(rating) THEN 'not_finite'
            ELSE 'valid'
        END AS status
    FROM (
        SELECT *,
            {_json_integer_sql("doc", "userId")} AS user_id,
            {_json_integer_sql("doc", "movieId")} AS movie_id,
            {_json_number_sql("doc", "rating")} AS rating,
            {_json_integer_sql("doc", "timestamp")} AS rated_at,
            list_count([user_id, movie_id, rating, rated_at]) AS typed,
            list_count(doc ->> ['userId', 'movieId', 'rating', 'timestamp']) AS given
        FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM rating_messages)
    )
)"""
RECEIVED_RATINGS = f"(SELECT user_id, movie_id, rating, rated_at FROM {DECODED_MESSAGES} WHERE status = 'valid')"

PARSED_LISTS = f"""(
    SELECT store_key, items
    FROM (
        SELECT store_key, list_transform(try_cast(doc AS JSON[]), lambda item: struct_pack(
            movie_id := {_json_integer_sql("item", "movieId")}, score := {_json_number_sql("item", "rating")}
        )) AS items
        FROM (SELECT store_key, try_cast(payload AS JSON) AS doc FROM stored_lists)
        WHERE json_type(doc) = 'ARRAY'
    )
    WHERE len(list_filter(items, lambda e: e.movie_id IS NULL OR e.score IS NULL)) = 0
)"""
LIST_ENTRIES = f"""(
    SELECT store_key, generate_subscripts(items, 1)::INT AS rec_rank,
        unnest(items, recursive := true)
    FROM {PARSED_LISTS}
)"""


def build_top_unseen_sql(users: str, pool: str, seen: str) -> str:
    """Build SQL for each user's top ten unseen movies, scoring all pairs by brute force."""
    return f"""
        SELECT user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rec_rank,
            movie_id, score
        FROM (
            SELECT user_id, movie_id, {DOT_PRODUCT} AS score
            FROM user_factors u, movie_factors m
            WHERE user_id IN (SELECT user_id FROM {users})
                AND movie_id IN (SELECT movie_id FROM {pool})
        ) ANTI JOIN {seen} USING (user_id, movie_id)
        QUALIFY rec_rank <= 10
    """


def build_top_action_titles_sql(ratings_relation: str) -> str:
    """Build SQL for the ten highest-rated Action titles with at least ten ratings."""
    return f"""
        SELECT (row_number() OVER best_first)::INT AS place, *
        FROM (
            SELECT title, avg({FINITE_RATING}) AS avg_rating, count(*) AS rating_count
            FROM {ratings_relation} JOIN movies USING (movie_id)
            WHERE contains(genres, 'Action') GROUP BY title HAVING count(*) >= 10
        )
        WINDOW best_first AS (ORDER BY avg_rating DESC NULLS LAST, title NULLS FIRST)
        QUALIFY place <= 10
    """
