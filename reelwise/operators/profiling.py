"""Column profiling for any DataFrame. Null and non-finite values are treated as missing.

Most profiles accept ``weight``, the name of a frequency weight column giving the number of
observations each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from reelwise.operators.correlation import compute_correlations
from reelwise.operators.frames import (
    group_by_task,
    column,
    all_not_null,
    create_local_df,
)
from reelwise.operators.quantiles import (
    count_where,
    exact_quantiles,
    finite_values,
    compute_column_stats,
    order_statistics,
    row_weight,
)
from reelwise.operators.ranking import add_row_index, top_n, top_per_group

QUARTILES = (0.25, 0.5, 0.75)

_SUMMARY_SCHEMA = (
    "column_name string, value_count bigint, mean_value double, std_dev double, min_value double, "
    "q1 double, q2 double, q3 double, max_value double"
)
_BOX_PLOT_SCHEMA = (
    "column_name string, q1 double, q2 double, q3 double, whisker_low double, whisker_high double, "
    "outlier_count bigint"
)
_HISTOGRAM_SCHEMA = "column_name string, bin_no int, bin_low double, bin_high double, value_count bigint"


def classify_columns(rows: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric column names and the categorical (string) column names."""
    fields = rows.schema.fields
    return (
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
        [field.name for field in fields if isinstance(field.dataType, StringType)],
    )


def _resolve_numeric_columns(
    rows: DataFrame, names: Sequence[str] | None, weight: str | None = None
) -> list[str]:
    names = [name for name in names or classify_columns(rows)[0] if name != weight]
    if not names:
        raise ValueError("there is no numeric column to profile")
    return names


def _explode_records(records: Sequence[dict[str, Column]]) -> Column:
    """Build an expression that explodes ``records`` into one row each."""
    structs = [
        F.struct(*[value.alias(key) for key, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(structs))


class NumericProfile:
    """Exact statistics for numeric columns (all by default), reusing scan results across methods.

    The input is scanned several times and only aggregates are shuffled. Materialize it first if it
    is expensive to compute or can change between scans.
    """

    def __init__(
        self,
        rows: DataFrame,
        names: Sequence[str] | None = None,
        weight: str | None = None,
    ):
        self._rows, self._weight = rows, weight
        self.extents = compute_column_stats(
            rows, _resolve_numeric_columns(rows, names, weight), weight
        )

    @cached_property
    def quartiles(self) -> dict[str, list[float | None]]:
        """The three interpolated quartiles of each column."""
        quantiles = exact_quantiles(self._rows, self.extents, QUARTILES, self._weight)
        return {
            name: quantiles.get(name, [None] * len(QUARTILES)) for name in self.extents
        }

    def lower_median(self, name: str) -> float | None:
        """Return a column's median, using the lower middle value when the count is even."""
        if not self.extents[name].count:
            return None
        median_key = name, (self.extents[name].count - 1) // 2
        return order_statistics(self._rows, self.extents, [median_key], self._weight)[
            median_key
        ]

    def summary(self) -> DataFrame:
        """Return each column's count, mean, sample standard deviation, min, quartiles and max."""
        rows = [
            (
                name,
                stats.count,
                stats.mean,
                stats.deviation,
                stats.low,
                *self.quartiles[name],
                stats.high,
            )
            for name, stats in self.extents.items()
        ]
        return create_local_df(self._rows.sparkSession, rows, _SUMMARY_SCHEMA)

    def boxes(self, iqr_factor: float = 1.5) -> DataFrame:
        """Return box plot quartiles, whiskers and outlier counts for each non-empty column.

        Whiskers extend to the furthest values within ``iqr_factor`` times the IQR of the box.
        """
        return self._boxes(self._count_bins(1, iqr_factor))

    def histograms(self, num_bins: int = 20) -> DataFrame:
        """Count values in equal-width bins between each column's min and max, including empty bins.

        A value on an inner edge falls in the upper bin. A constant column uses a range of width one
        centred on its value, and an empty column produces no rows.
        """
        return self._histograms(self._count_bins(num_bins), num_bins)

    def boxes_and_histograms(
        self, iqr_factor: float = 1.5, num_bins: int = 20
    ) -> tuple[DataFrame, ...]:
        """Return box plot statistics and histograms from a single binning pass."""
        bins_by_column = self._count_bins(num_bins, iqr_factor)
        return self._boxes(bins_by_column), self._histograms(bins_by_column, num_bins)

    def _count_bins(
        self, num_bins: int, iqr_factor: float | None = None
    ) -> dict[str, dict[int, Row]]:
        """Compute the total, outlier count and inlier min/max per column and non-empty bin."""
        bins_by_column = {
            name: {} for name, stats in self.extents.items() if stats.count
        }
        names, records = list(bins_by_column), []
        for column_idx, name in enumerate(names):
            stats, value, is_inlier = (
                self.extents[name],
                finite_values(name),
                F.lit(False),
            )
            bin_idx = F.lit(num_bins // 2).cast("bigint")
            if stats.low < stats.high:
                scaled = (value - stats.low) * num_bins / (stats.high - stats.low)
                bin_idx = F.least(F.floor(scaled), F.lit(num_bins - 1))
            if iqr_factor is not None:
                q1, _, q3 = self.quartiles[name]
                is_inlier = value.between(
                    q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1)
                )
            bin_key = F.when(value.isNotNull(), column_idx * num_bins + bin_idx)
            records.append({"cell": bin_key, "inlier": F.when(is_inlier, value)})
        if records:
            binned = self._rows.select(
                _explode_records(records), row_weight(self._weight).alias("weight")
            )
            bin_stats = binned.groupBy("cell").agg(
                F.sum("weight").alias("total"),
                count_where(F.isnull("inlier"), "weight").alias("outliers"),
                F.min("inlier").alias("low"),
                F.max("inlier").alias("high"),
            )
            for row in bin_stats.filter(all_not_null("cell")).collect():
                bins_by_column[names[row.cell // num_bins]][row.cell % num_bins] = row
        return bins_by_column

    def _boxes(self, bins_by_column: dict[str, dict[int, Row]]) -> DataFrame:
        rows = []
        for name, bins in bins_by_column.items():
            inlier_bounds = [
                x for row in bins.values() for x in (row.low, row.high) if x is not None
            ]
            whiskers = min(inlier_bounds, default=None), max(
                inlier_bounds, default=None
            )
            outlier_count = sum(row.outliers for row in bins.values())
            rows.append((name, *self.quartiles[name], *whiskers, outlier_count))
        return create_local_df(self._rows.sparkSession, rows, _BOX_PLOT_SCHEMA)

    def _histograms(
        self, bins_by_column: dict[str, dict[int, Row]], num_bins: int
    ) -> DataFrame:
        rows = []
        for name, bins in bins_by_column.items():
            low = self.extents[name].low
            high = self.extents[name].high
            low, width = (low, high - low) if low < high else (low - 0.5, 1.0)
            for i in range(num_bins):
                edges = low + i * width / num_bins, low + (i + 1) * width / num_bins
                rows.append((name, i + 1, *edges, bins[i].total if i in bins else 0))
        return create_local_df(self._rows.sparkSession, rows, _HISTOGRAM_SCHEMA)


def describe_numeric(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return each numeric column's count, mean, sample stddev, min, exact quartiles and max."""
    return NumericProfile(rows, names).summary()


def approx_quartiles(
    rows: DataFrame, names: Sequence[str] | None = None, sketch_size: int = 8192
) -> DataFrame:
    """Compute each column's exact count and approximate quartiles in one pass with a KLL sketch.

    Each quartile is a value from the input. At the default sketch size, the rank error is below
    0.04% with 99% confidence.
    """
    partials, records = [], []
    for i, name in enumerate(_resolve_numeric_columns(rows, names)):
        partials.append(
            F.kll_sketch_agg_double(finite_values(name), sketch_size).alias(f"s{i}")
        )
        merged = F.kll_merge_agg_double(f"s{i}", sketch_size)
        records.append({"column_name": F.lit(name), "sketch": merged})
    sketches = group_by_task(rows).agg(*partials).select(_explode_records(records))
    count = F.kll_sketch_get_n_double("sketch")
    quartiles = [
        F.when(count > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(
            f"q{i}"
        )
        for i, p in enumerate(QUARTILES, 1)
    ]
    return sketches.select("column_name", count.alias("value_count"), *quartiles)


def correlation_matrix(
    rows: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both have a value.

    The result is null if either column is constant in those rows. All pairs share a single pass.
    """
    return compute_correlations(rows, _resolve_numeric_columns(rows, names))


def summarize_column_kinds(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the kind, valid count and missing count of each numeric or string column."""
    numeric, categorical = classify_columns(rows)
    column_specs = [
        (name, "numeric", finite_values(name)) for name in numeric if name != weight
    ]
    column_specs += [(name, "categorical", column(name)) for name in categorical]
    records = [
        {
            "column_name": F.lit(name),
            "kind": F.lit(kind),
            "value_count": count_where(value.isNotNull(), weight),
            "missing_count": count_where(value.isNull(), weight),
        }
        for name, kind, value in column_specs
    ]
    return rows.select(_explode_records(records))


def value_counts(
    rows: DataFrame, names: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Count the occurrences of each non-null value in each categorical column."""
    names = names or classify_columns(rows)[1]
    if not names:
        raise ValueError("there is no categorical column to profile")
    records = [
        {"column_name": F.lit(name), "category": column(name).cast("string")}
        for name in names
    ]
    return (
        rows.select(_explode_records(records), row_weight(weight).alias("weight"))
        .filter(all_not_null("category"))
        .groupBy("column_name", "category")
        .agg(F.sum("weight").alias("value_count"))
    )


def top_values(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return each column's ``n`` most frequent values from the output of :func:`value_counts`."""
    ranked = top_per_group(
        counts, "column_name", [F.desc("value_count"), "category"], n
    )
    return ranked.select("column_name", "place", "category", "value_count")


def preview(rows: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows, sorted ascending with nulls last because tables are unordered."""
    top_rows = top_n(rows, [column(name).asc_nulls_last() for name in order_by], n)
    return top_rows.select("place", *map(column, rows.columns))


def numeric_series(
    rows: DataFrame, names: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the given columns with a ``row_index`` assigned by ascending ``order_by``, nulls last."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    cleaned = rows.withColumns({name: finite_values(name) for name in float_columns})
    sort_keys = [column(name).asc_nulls_last() for name in order_by]
    return add_row_index(cleaned, sort_keys, "row_index", keep=names)
