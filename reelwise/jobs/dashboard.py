"""Precompute the datasets for the nine dashboard views so that a page only has to read a table."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions.titles import year_from_pattern
from reelwise.operators import catalog, profiling, reports
from reelwise.operators.frames import create_local_df
from reelwise.operators.merged import enrich_ratings
from reelwise.operators.profiling import NumericProfile
from reelwise.session import run_concurrently
from reelwise.sources.versions import latest_version_path, stage_new_version

MOVIE_ORDER = ("movie_id", "title", "genres")
RATING_ORDER = ("user_id", "rated_at", "movie_id", "rating")
SERIES_ORDER = ("rated_at", "user_id", "movie_id", "rating")
RATING_BINS = 10

# Maximum value of the slider that sets how many categories to show.
MAX_TOP_CATEGORIES = 30

_Builder = Callable[[], DataFrame]


def _view_builders(
    movies: DataFrame, ratings: DataFrame
) -> dict[str, dict[str, _Builder]]:
    """Return builders keyed by view and dataset name. Shared inputs are computed up front."""

    def profile_numeric_columns() -> tuple[DataFrame, ...]:
        release_years = catalog.with_release_year(movies, year_from_pattern).drop(
            "title", "genres"
        )
        enriched = enrich_ratings(ratings, release_years)
        # Adding the row index materializes the joined rows, so later passes don't repeat the join.
        series = profiling.numeric_series(enriched, enriched.columns, SERIES_ORDER)
        profile = NumericProfile(series, enriched.columns)
        return series, profile.summary(), *profile.boxes_and_histograms()

    (user_stats, movie_stats, rating_counts), (
        series,
        summary,
        box_plots,
        histograms,
    ) = run_concurrently(
        movies.sparkSession,
        [partial(reports.roll_up, ratings), profile_numeric_columns],
    )
    rating_profile = reports.rating_profile(rating_counts)
    category_counts = profiling.value_counts(
        reports.rated_catalog(movie_stats, movies), weight="rating_count"
    )
    return {
        "overview": {
            "totals": lambda: reports.overview_totals(
                movies, user_stats, weight="rating_count"
            ),
            "first_movies": lambda: profiling.preview(movies, MOVIE_ORDER),
            "first_ratings": lambda: profiling.preview(ratings, RATING_ORDER),
            "rating_summary": rating_profile.summary,
        },
        "genre_popularity": {
            "top_genres": lambda: reports.top_genres(movies),
            "all_genres": lambda: reports.genre_counts(movies),
        },
        "ratings_distribution": {
            "values": lambda: rating_counts.dropna(subset="rating"),
            "histogram": lambda: rating_profile.histograms(RATING_BINS),
        },
        "movies_per_year": {"years": lambda: reports.movies_per_year(movies)},
        "top_rated_per_genre": {
            "genres": lambda: catalog.genre_vocabulary(movies),
            "titles": lambda: reports.top_rated_per_genre(movie_stats, movies),
        },
        "rating_by_year": {
            "years": lambda: reports.avg_rating_by_year(
                movie_stats, movies, year_from_pattern
            ),
        },
        "correlation": {
            "matrix": lambda: profiling.correlation_matrix(series.drop("row_index"))
        },
        "numeric_columns": {
            "summary": lambda: summary,
            "boxes": lambda: box_plots,
            "histograms": lambda: histograms,
            "series": lambda: series,
        },
        "categorical_columns": {
            "top_values": lambda: profiling.top_values(
                category_counts, MAX_TOP_CATEGORIES
            ),
            "all_values": lambda: category_counts,
        },
    }


def build_dashboard(
    movies: DataFrame, ratings: DataFrame, output_dir: str
) -> DataFrame:
    """Write each view's datasets as Parquet under ``output_dir`` and return their row counts.

    All views are committed as one version, so a page never mixes data from different runs.
    """
    spark = movies.sparkSession

    def write_dataset(
        base_dir: str, view: str, dataset: str, build: _Builder
    ) -> tuple[str, str, StructType]:
        df = build()
        df.write.parquet(posixpath.join(base_dir, view, dataset))
        return view, dataset, df.schema

    views = _view_builders(movies, ratings)
    with stage_new_version(spark, output_dir) as staging_dir:
        write_tasks = [
            partial(write_dataset, staging_dir, v, *item)
            for v in views
            for item in views[v].items()
        ]
        datasets = run_concurrently(spark, write_tasks, at_once=len(write_tasks))
    return _sizes(spark, latest_version_path(spark, output_dir), datasets)


def _sizes(spark: SparkSession, version_dir: str, datasets: list[tuple]) -> DataFrame:
    """Read back each written dataset and return its row count."""
    zero_counts = [(view, dataset, 0) for view, dataset, _ in datasets]
    counts = create_local_df(spark, zero_counts, "view string, dataset string, n int")
    for view, dataset, schema in datasets:
        df = spark.read.schema(schema).parquet(
            posixpath.join(version_dir, view, dataset)
        )
        counts = counts.union(df.select(F.lit(view), F.lit(dataset), F.lit(1)))
    return counts.groupBy("view", "dataset").agg(F.sum("n").alias("row_count"))


def read_dataset(
    spark: SparkSession, output_dir: str, view: str, dataset: str
) -> DataFrame:
    """Read a dataset from the latest dashboard version under ``output_dir``."""
    return spark.read.parquet(
        posixpath.join(latest_version_path(spark, output_dir), view, dataset)
    )
