"""Save and load factor models as two Parquet tables: user factors and movie factors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from reelwise.operators.factors import FactorModel
from reelwise.session import run_concurrently
from reelwise.sources.tables import read_tables, table_path
from reelwise.sources.versions import latest_version_path, stage_new_version

_TABLES = ("user_factors", "movie_factors")


def read_factor_tables(spark: SparkSession, folder: str) -> FactorModel:
    """Read a model from the ``user_factors`` and ``movie_factors`` tables in ``folder``."""
    return FactorModel(*read_tables(spark, folder, *_TABLES))


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest model version from ``path``, preserving its saved precision."""
    folder = latest_version_path(spark, path)
    return FactorModel(
        *(spark.read.parquet(table_path(folder, name)) for name in _TABLES)
    )


def save_model(model: FactorModel, path: str) -> FactorModel:
    """Atomically save both factor tables as a new version and return the reloaded model."""
    spark = model.users.sparkSession
    with stage_new_version(spark, path) as folder:
        factor_tables = zip((model.users, model.movies), _TABLES)
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, table_path(folder, name))
                for df, name in factor_tables
            ],
        )
    return load_model(spark, path)
