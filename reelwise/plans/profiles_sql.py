"""DuckDB reference SQL for the data profiling queries."""

from reelwise.plans.shared_sql import FINITE_RATING, PATTERN_YEAR

_NUMERIC_COLUMNS = ("user_id", "movie_id", "rating", "rated_at", "release_year")
_CATEGORICAL_COLUMNS = ("title", "genres")

_MERGED_CTE = f"""
    WITH merged AS (
        SELECT user_id, ratings.movie_id, {FINITE_RATING} AS rating, rated_at, title, genres,
            {PATTERN_YEAR} AS release_year
        FROM ratings LEFT JOIN movies USING (movie_id)
    )
"""
_UNPIVOTED_NUMERIC = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM merged"
    for name in _NUMERIC_COLUMNS
)
_SUMMARY_AGGREGATES = """
    count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
"""


def _histograms(values_sql: str, bins: int) -> str:
    return f"""
        WITH numbers AS (SELECT * FROM ({values_sql}) WHERE x IS NOT NULL),
        ranges AS (
            SELECT column_name, if(min(x) = max(x), 0.5, 0) AS pad,
                min(x) - pad AS lo, max(x) + pad AS hi
            FROM numbers GROUP BY column_name
        ),
        counts AS (
            SELECT column_name, least(floor((x - lo) * {bins} / (hi - lo)) + 1, {bins}) AS bin_no,
                count(*) AS n
            FROM numbers JOIN ranges USING (column_name) GROUP BY ALL
        )
        SELECT column_name, bin_no::INT AS bin_no,
            lo + (bin_no - 1) * (hi - lo) / {bins} AS bin_low,
            lo + bin_no * (hi - lo) / {bins} AS bin_high, coalesce(n, 0) AS value_count
        FROM (SELECT *, unnest(generate_series(1, {bins})) AS bin_no FROM ranges)
        LEFT JOIN counts USING (column_name, bin_no)
    """


PREVIEW_MOVIES = """
    SELECT row_number() OVER (ORDER BY movie_id, title, genres)::INT AS place, *
    FROM movies QUALIFY place <= 10
"""

PREVIEW_RATINGS = """
    SELECT row_number() OVER (ORDER BY user_id, rated_at, movie_id, rating)::INT AS place, *
    FROM ratings QUALIFY place <= 10
"""

RATING_SUMMARY = (
    f"SELECT {_SUMMARY_AGGREGATES} FROM (SELECT {FINITE_RATING} AS x FROM ratings)"
)

_RATING_BINS = _histograms(
    f"SELECT 'rating' AS column_name, {FINITE_RATING} AS x FROM ratings", 10
)
RATING_HISTOGRAM = f"""
    SELECT bin_no, bin_low, bin_high, value_count AS rating_count FROM ({_RATING_BINS})
"""

NUMERIC_HISTOGRAMS = (
    f"{_MERGED_CTE} SELECT * FROM ({_histograms(_UNPIVOTED_NUMERIC, 20)})"
)

COLUMN_KINDS = _MERGED_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{kind}' AS kind, count({name}) AS value_count,
        count(*) - count({name}) AS missing_count FROM merged"""
    for kind, columns in (
        ("numeric", _NUMERIC_COLUMNS),
        ("categorical", _CATEGORICAL_COLUMNS),
    )
    for name in columns
)

NUMERIC_VALUES = (
    f"{_MERGED_CTE} SELECT * FROM ({_UNPIVOTED_NUMERIC}) WHERE x IS NOT NULL"
)

NUMERIC_SUMMARY = f"""
    SELECT column_name, {_SUMMARY_AGGREGATES}
    FROM (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name)
    LEFT JOIN ({NUMERIC_VALUES}) USING (column_name) GROUP BY column_name
"""

BOX_STATISTICS = f"""
    SELECT column_name, q1, q2, q3,
        min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({NUMERIC_VALUES}) JOIN ({NUMERIC_SUMMARY}) USING (column_name)
    )
    GROUP BY ALL
"""

CORRELATION_MATRIX = _MERGED_CTE + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM merged WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

CATEGORY_COUNTS = _MERGED_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS category, count(*) AS value_count
        FROM merged WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in _CATEGORICAL_COLUMNS
)

TOP_CATEGORIES = f"""
    SELECT column_name, (row_number() OVER ranking)::INT AS place, category, value_count
    FROM ({CATEGORY_COUNTS})
    WINDOW ranking AS (PARTITION BY column_name ORDER BY value_count DESC, category)
    QUALIFY place <= 10
"""

RATING_SERIES = f"""
    {_MERGED_CTE}
    SELECT row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) - 1 AS row_index, rating
    FROM merged
"""
