"""DuckDB reference SQL for the catalog queries."""

from reelwise.plans.shared_sql import (
    GENRE_ROWS,
    PATTERN_YEAR,
    POSTERS,
    SEARCH_KEY,
    SUFFIX_YEAR,
)

MERGED_RATINGS = f"""
    SELECT ratings.*, title, genres, {SUFFIX_YEAR} AS release_year
    FROM ratings LEFT JOIN movies USING (movie_id)
"""

RELEASE_YEARS = f"""
    SELECT movie_id, title, {SUFFIX_YEAR} AS suffix_year, {PATTERN_YEAR} AS pattern_year,
        suffix_year IS DISTINCT FROM pattern_year AS years_differ
    FROM movies
"""

MOVIE_GENRE_ROWS = f"SELECT * FROM {GENRE_ROWS}"

GENRE_VOCABULARY = f"""
    SELECT genre, row_number() OVER (ORDER BY genre)::INT AS place FROM {GENRE_ROWS} GROUP BY genre
"""

RATINGS_IN_GENRE = """
    SELECT ratings.*, title
    FROM ratings JOIN movies USING (movie_id) WHERE contains(genres, 'Action')
"""

MOVIE_POSTERS = f"""
    SELECT movie_id, title, search_key, coalesce(url, 'assets/placeholder.png') AS poster
    FROM (SELECT *, {SEARCH_KEY} AS search_key FROM movies) LEFT JOIN {POSTERS} USING (search_key)
"""

MISSING_POSTER_KEYS = f"""
    SELECT search_key, count(*) AS movie_count
    FROM (SELECT {SEARCH_KEY} AS search_key FROM movies)
    ANTI JOIN poster_responses USING (search_key)
    WHERE search_key <> '' GROUP BY search_key
"""
