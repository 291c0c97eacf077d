"""Exact k-nearest-neighbour search over unit vectors too numerous to broadcast.

The vector space is partitioned into regions with roughly equal movie counts. Each movie first
searches its home region to get its k-th highest cosine similarity, and is then shuffled only to the
other regions close enough to meet that threshold. Region boundaries are fitted on a bounded sample;
they affect performance but never the result.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators import vector_search
from reelwise.operators.frames import create_local_df
from reelwise.operators.movie_shards import merge_top_k_entries
from reelwise.operators.ranking import top_per_group
from reelwise.scratch import materialize

SAMPLE_MOVIES = 100_000

_PROBES_SCHEMA = (
    "user_id bigint, features array<double>, floor double, home bigint, region bigint"
)


def find_nearest_neighbours(
    unit_vectors: DataFrame, k: int, movies_per_region: int
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours as ``entries``, with its id as ``user_id``."""
    sample = unit_vectors.orderBy(F.xxhash64("movie_id")).limit(SAMPLE_MOVIES).toArrow()
    num_regions = math.ceil(unit_vectors.count() / movies_per_region)
    partitioner = vector_search.SpatialPartitioner(
        vector_search.feature_matrix(sample), num_regions
    )

    # An infinite score threshold routes each movie to its home region only.
    assigned = materialize(
        unit_vectors.selectExpr(
            "bigint(movie_id) AS user_id", "features", "double('inf') AS floor"
        )
        .withColumn("home", F.lit(None).cast("bigint"))
        .mapInArrow(partitioner.send, _PROBES_SCHEMA)
        .select("user_id", "features", "region"),
        "regions",
    )
    # Ties are broken by lowest id, so only the first k + 1 duplicates of a vector can be neighbours.
    top_per_vector = top_per_group(assigned, "features", ["user_id"], k + 1)
    candidates = materialize(
        top_per_vector.selectExpr("user_id AS movie_id", "features", "region"),
        "candidates",
    )

    home_queries = assigned.withColumn("floor", F.lit(float("-inf")))
    home_results = materialize(
        _search(home_queries, candidates, k, movies_per_region), "lists"
    )
    thresholds = home_results.select(
        "user_id", F.get("entries", k - 1)["score"].alias("floor")
    )
    cross_region_queries = (
        assigned.join(thresholds, "user_id", "left")
        .selectExpr(
            "user_id",
            "features",
            "nvl(floor, double('-inf')) AS floor",
            "region AS home",
        )
        .mapInArrow(partitioner.send, _PROBES_SCHEMA)
        .filter(F.col("region") != F.col("home"))
    )
    return merge_top_k_entries(
        home_results.unionByName(
            _search(cross_region_queries, candidates, k, movies_per_region)
        ),
        k,
    )


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, queries_per_tile: int
) -> DataFrame:
    """Find each query's top ``k`` in its region, hashing queries into tiles of bounded size."""

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return vector_search.find_nearest_neighbors(query_table, candidate_table, k)

    # Safe to collect: there is only one row per region.
    tile_counts = (
        queries.groupBy("region").agg(F.ceil(F.count("*") / queries_per_tile)).collect()
    )
    tiles = F.broadcast(
        create_local_df(
            queries.sparkSession, tile_counts, "region bigint, tiles bigint"
        )
    )
    tile_id = F.pmod(F.xxhash64("user_id"), F.col("tiles")).alias("tile")
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    tiled_queries = queries.join(tiles, "region").select(
        "region", tile_id, "user_id", "features", "floor"
    )
    tiled_candidates = candidates.join(tiles, "region").select(
        "region", all_tile_ids, "movie_id", "features"
    )
    return (
        tiled_queries.groupBy("region", "tile")
        .cogroup(tiled_candidates.groupBy("region", "tile"))
        .applyInArrow(search_tile, vector_search.LISTS_SCHEMA)
        .filter(F.size("entries") > 0)
    )
