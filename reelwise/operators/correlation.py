"""Pearson correlations with pairwise deletion of missing values.

Each column pair is correlated over the rows where both are non-null. Instead of tracking separate
moments for every pair, rows are grouped by null pattern. Moments are computed once per pattern and
shared across pairs, and each pair then pools the patterns in which both its columns are present.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.frames import create_local_df
from reelwise.operators.quantiles import finite_values


def _moments_per_pattern(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute one row of moments per null pattern and column pair present in that pattern."""

    def moments_sql(col: str) -> str:
        return f"struct(avg({col}) AS mean, var_pop({col}) AS var, min({col}) AS low, max({col}) AS high)"

    agg_exprs = [
        F.expr(
            f"struct({pair_id} AS couple, count(*) AS n, {moments_sql(a)} AS a, {moments_sql(b)} AS b, "
            f"{f'var_pop({a})' if a == b else f'covar_pop({a}, {b})'} AS cov)"
        )
        for pair_id, (a, b) in enumerate(pairs)
    ]
    return (
        df.groupBy([F.col(name).isNull() for name in df.columns])
        .agg(F.inline(F.array(agg_exprs)))
        .filter(F.col("cov").isNotNull())
    )


def _pool_correlations(moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by pooling within-pattern and between-pattern covariance."""
    n = F.col("n")
    pair_window = Window.partitionBy("couple")

    def center_mean(side: str) -> Column:
        mean = F.col(side)["mean"]
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def comoment(within: str, left: str, right: str) -> Column:
        return F.sum(n * (F.col(within) + F.col(left) * F.col(right)))

    denominator = F.sqrt(comoment("a.var", "da", "da") * comoment("b.var", "db", "db"))
    pearson = F.try_divide(comoment("cov", "da", "db"), denominator)
    # Detect constant columns with min/max, since their computed variance may not be exactly zero.
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    return (
        moments.withColumns({"da": center_mean("a"), "db": center_mean("b")})
        .groupBy("couple")
        .agg(
            F.sum(n).alias("pair_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation row per ordered column pair, computed in a single pass over ``df``."""
    aliases = {f"v{i}": name for i, name in enumerate(columns)}
    values = df.select(
        [finite_values(name).alias(alias) for alias, name in aliases.items()]
    )
    pairs = list(combinations_with_replacement(sorted(aliases), 2))
    matrix = create_local_df(
        df.sparkSession,
        [
            (pairs.index((min(a, b), max(a, b))), aliases[a], aliases[b])
            for a, b in product(aliases, repeat=2)
        ],
        "couple int, col_a string, col_b string",
    )
    # Safe to broadcast: there is at most one row per column pair.
    correlations = F.broadcast(_pool_correlations(_moments_per_pattern(values, pairs)))
    return (
        matrix.join(correlations, "couple", "left")
        .fillna({"pair_count": 0})
        .drop("couple")
    )
