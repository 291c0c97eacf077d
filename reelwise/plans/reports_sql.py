"""DuckDB reference SQL for the report queries."""

from reelwise.plans.shared_sql import (
    FINITE_RATING,
    GENRE_ROWS,
    MOVIE_GENRES,
    PATTERN_YEAR,
    SUFFIX_YEAR,
    build_top_action_titles_sql,
)

OVERVIEW_TOTALS = """
    SELECT (SELECT count(*) FROM movies) AS total_movies,
        count(DISTINCT user_id) AS total_users, count(*) AS total_ratings
    FROM ratings
"""

GENRE_COUNTS = f"SELECT genre, count(*) AS movie_count FROM {GENRE_ROWS} GROUP BY genre"

TOP_GENRES = f"""
    SELECT *, row_number() OVER (ORDER BY movie_count DESC, genre)::INT AS place
    FROM ({GENRE_COUNTS}) QUALIFY place <= 15
"""

TOP_RELEASE_YEARS = f"""
    SELECT {SUFFIX_YEAR} AS release_year, count(*) AS movie_count,
        row_number() OVER (ORDER BY movie_count DESC, release_year)::INT AS place
    FROM movies WHERE release_year IS NOT NULL GROUP BY release_year QUALIFY place <= 10
"""

MOVIES_PER_YEAR = f"""
    SELECT {PATTERN_YEAR} AS release_year, count(movie_id) AS movie_count,
        row_number() OVER (ORDER BY movie_count DESC, release_year)::INT AS place
    FROM movies WHERE release_year IS NOT NULL GROUP BY release_year
"""

RATINGS_DISTRIBUTION = f"""
    SELECT {FINITE_RATING} AS rating, count(*) AS rating_count FROM ratings GROUP BY 1
"""

RATING_STATISTICS = f"""
    SELECT min(value) AS min_rating, max(value) AS max_rating, avg(value) AS mean_rating,
        quantile_disc(value, 0.5) AS median_rating, count(*) AS total_count
    FROM (SELECT {FINITE_RATING} AS value FROM ratings)
"""

TITLE_RATINGS = f"""
    SELECT title, avg({FINITE_RATING}) AS avg_rating, count(*) AS rating_count
    FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY title HAVING count(*) >= 10
"""

TOP_RATED_ACTION = build_top_action_titles_sql("ratings")

TOP_RATED_PER_GENRE = f"""
    SELECT genre,
        row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, title)::INT AS place,
        title, avg(rating) AS avg_rating, count(*) AS rating_count
    FROM ratings
    JOIN movies USING (movie_id)
    JOIN (SELECT DISTINCT genre FROM {GENRE_ROWS} WHERE genre <> '') ON contains(genres, genre)
    WHERE title IS NOT NULL AND isfinite(rating)
    GROUP BY genre, title QUALIFY place <= 10
"""

AVG_RATING_BY_YEAR = f"""
    SELECT {SUFFIX_YEAR} AS release_year, avg({FINITE_RATING}) AS avg_rating,
        count(*) AS rating_count
    FROM ratings JOIN movies USING (movie_id) WHERE release_year IS NOT NULL GROUP BY release_year
"""

RATING_TREND_BY_YEAR = f"""
    SELECT {PATTERN_YEAR} AS release_year, avg({FINITE_RATING}) AS avg_rating
    FROM ratings JOIN movies USING (movie_id) WHERE release_year IS NOT NULL GROUP BY release_year
"""

GENRE_RATINGS_WITH_LIVE = f"""
    SELECT genre,
        count(*) FILTER (NOT live) AS history_count, avg(rating) FILTER (NOT live) AS history_avg,
        count(*) FILTER (live) AS live_count, avg(rating) FILTER (live) AS live_avg,
        avg(rating) AS avg_rating
    FROM (SELECT *, false AS live FROM ratings UNION ALL SELECT *, true FROM rating_log)
    JOIN {MOVIE_GENRES} USING (movie_id)
    WHERE isfinite(rating) GROUP BY genre
"""

FREQUENT_TITLES = """
    SELECT title, count(*) AS rating_count
    FROM ratings JOIN movies USING (movie_id) WHERE title IS NOT NULL
    GROUP BY title QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

# Exact counts used to check the accuracy of approx_users_per_genre.
EXACT_USERS_PER_GENRE = f"""
    SELECT genre, count(*) AS rating_count, count(DISTINCT user_id) AS user_count
    FROM ratings JOIN {MOVIE_GENRES} USING (movie_id) WHERE user_id IS NOT NULL GROUP BY genre
"""
