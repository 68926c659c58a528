"""Cluster embeddings by cosine similarity to find semantic duplicates, such as paraphrases and translations.

Identical vectors are deduplicated into one node, and NN-descent finds the links between nodes. Recall is estimated by
brute-force search on a sample of nodes, and the search is retried with additional trees while it is too low.

Near-duplicates can produce far too many pairs to materialize. In components where a neighbour list reached its maximum
size, links are counted exactly instead. Vectors within half the threshold angle of the component's centroid are all
linked to each other, so a cluster of near-duplicates takes linear time. Only pairs involving the remaining vectors are
compared, in tiles that emit counts rather than pairs.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from patchmine.llm.joins import skew_aware_join
from patchmine.llm.neighbour_graph import NeighbourGraph, required_trees
from patchmine.llm.vectors import (
    cosine,
    is_finite_nonzero,
    scale_by_max_abs,
    split_batch_by_key,
    to_unit_matrix,
)
from patchmine.operators.components import connected_components
from patchmine.sources.scratch import Scratch

logger = logging.getLogger(__name__)

# Approximate number of vectors along each side of a similarity matrix tile.
_TILE_SIDE = 1024

# Prevents floating-point rounding from linking a pair that is just outside the threshold.
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the approximate nearest neighbour search.

    Neighbour lists start at size ``neighbours`` and double up to ``max_neighbours``. The number of trees, with leaves
    of ``leaf_size``, is chosen to miss about ``miss_rate`` of the isolated pairs exactly at the threshold. Recall is
    measured by brute force on a sample of ``audited_nodes`` nodes. While their mean recall is below ``min_recall``, the
    search is retried with twice as many new trees, up to ``attempts`` attempts in total.
    """

    neighbours: int = 8
    max_neighbours: int = 32
    leaf_size: int = 64
    miss_rate: float = 0.002
    audited_nodes: int = 1_000
    min_recall: float = 0.98
    attempts: int = 4
    seed: int = 0


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its component) and a ``kept`` flag.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding`` is at least
    ``min_cosine``. There are no false positives. ``audited_recall`` is the result of the last recall check, or null if
    the sample had no links.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different lengths are not compared. Every input row produces one output row and counts as a
    separate vector regardless of its id, so all rows sharing the minimum id are kept, and a null id is kept only if
    its component has no non-null id. Other columns are ignored, and empty input produces empty output.
    """
    if (
        not 0 < min_cosine < 1
        or not 0 < search.neighbours <= search.max_neighbours
        or search.attempts < 1
    ):
        raise ValueError(
            "the cosine must lie between 0 and 1, and a search needs neighbours and an attempt"
        )
    spark = embeddings.sparkSession
    prepared = _prepare_embeddings(embeddings)
    with Scratch(spark) as scratch:
        by_vector = prepared.filter("comparable").groupBy("space", "vector", "digest")
        distinct_vectors = by_vector.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes = scratch.stage(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        linked_nodes, recall = _search_with_recall_check(
            scratch, nodes, min_cosine, search
        )

        component_stats = linked_nodes.groupBy("component").agg(
            F.min("first_id").alias("least_id"), count("*").alias("nodes")
        )
        node_components = skew_aware_join(
            linked_nodes.drop("first_id"),
            *scratch.stage_and_count(component_stats),
            "component",
            "nodes",
        )
        duplicate_nodes = (
            nodes.join(node_components, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                "digest",
                "copies",
                "coalesce(reach, copies) - 1 AS n_links",
                "coalesce(least_id, first_id) AS least_id",
            )
        )
        row_components = skew_aware_join(
            prepared.filter("comparable").select("vec_id", "digest"),
            *scratch.stage_and_count(duplicate_nodes),
            key="digest",
            size="copies",
            how="left",
        ).unionByName(
            prepared.filter("NOT comparable").select("vec_id"), allowMissingColumns=True
        )
        component_id = coalesce("least_id", "vec_id")
        result = row_components.select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).cast("double").alias("audited_recall"),
        )
        return Scratch(spark).stage(result)


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each row's id, ``comparable`` flag, ``space`` and ``vector``, and a 128-bit ``digest`` of the last two."""
    # Squared single-precision values fit in a double, so they need no rescaling.
    is_float32 = isinstance(
        embeddings.schema["embedding"].dataType.elementType, FloatType
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        (col("label").isNotNull() & is_finite_nonzero("embedding")).alias("comparable"),
        xxhash64("label", size("embedding")).alias("space"),
        (
            col("embedding")
            if is_float32
            else scale_by_max_abs(col("embedding").cast("array<double>"))
        ).alias("vector"),
    ).withColumn(
        "digest", struct(*(xxhash64(lit(salt), "space", "vector") for salt in range(2)))
    )


def _search_with_recall_check(
    scratch: Scratch, nodes: DataFrame, min_cosine: float, search: SearchConfig
) -> tuple[DataFrame, float | None]:
    """Search until the recall check passes or attempts run out, and return the linked node summary and the recall."""
    graph = NeighbourGraph(
        scratch, nodes, min_cosine, search.neighbours, search.max_neighbours
    )
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    num_trees = required_trees(
        min_cosine, max_space_size, search.leaf_size, search.miss_rate
    )
    ground_truth = scratch.stage(
        _exact_neighbour_counts(nodes, min_cosine, search.audited_nodes)
    )
    for attempt in range(search.attempts):
        first_seed = search.seed + num_trees * (2**attempt - 1)
        graph.descend(
            graph.leaf_mates(
                range(first_seed, first_seed + num_trees * 2**attempt), search.leaf_size
            )
        )
        linked_nodes = scratch.stage(
            _summarize_linked_nodes(scratch, nodes, graph, min_cosine)
        )
        node_recall = (coalesce("reach", "copies") - col("copies")) / (
            col("true_reach") - col("copies")
        )
        recall = (
            ground_truth.join(linked_nodes, "node", "left")
            .agg(avg(node_recall))
            .first()[0]
        )
        if recall is None or recall >= search.min_recall:
            return linked_nodes, recall
        logger.warning(
            "the audited recall is %.3f after attempt %d of %d",
            recall,
            attempt + 1,
            search.attempts,
        )
    return linked_nodes, recall


def _exact_neighbour_counts(
    nodes: DataFrame, min_cosine: float, sample_size: int
) -> DataFrame:
    """Return ``copies`` and the brute-force ``true_reach`` for each sampled node that has at least one link."""
    sample = (
        nodes.orderBy("digest")
        .limit(sample_size)
        .select("space", "node", "copies", "vector")
        .toArrow()
    )
    batches = sample.sort_by("space").combine_chunks().to_batches()
    groups = (rows for batch in batches for rows in split_batch_by_key(batch, "space"))
    queries_by_space = nodes.sparkSession.sparkContext.broadcast(
        {
            rows["space"][0].as_py(): (
                rows.select(["node", "copies"]),
                to_unit_matrix(rows["vector"]),
            )
            for rows in groups
        }
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, _TILE_SIDE)
            for batch in batches
            for start in range(0, len(batch), _TILE_SIDE)
        )
        for rows in (
            rows
            for block in blocks
            for rows in split_batch_by_key(block.sort_by("space"), "space")
        ):
            if queries := queries_by_space.value.get(rows["space"][0].as_py()):
                match_counts = (
                    queries[1] @ to_unit_matrix(rows["vector"]).T >= min_cosine
                ) @ rows["copies"].to_numpy()
                yield queries[0].append_column("reach", pa.array(match_counts)).filter(
                    match_counts > 0
                )

    partial_counts = nodes.select("space", "copies", "vector").mapInArrow(
        count_matches, "node long, copies long, reach long"
    )
    return (
        partial_counts.groupBy("node", "copies")
        .agg(F.sum("reach").alias("true_reach"))
        .filter("true_reach > copies")
    )


def _summarize_linked_nodes(
    scratch: Scratch, nodes: DataFrame, graph: NeighbourGraph, min_cosine: float
) -> DataFrame:
    """Return each linked ``node`` with its ``first_id``, ``component`` and ``reach`` (own plus neighbour row count)."""
    members = scratch.stage(
        connected_components(graph.links()).join(nodes, "node").drop("space", "digest")
    )
    symmetric_links = graph.links().selectExpr("stack(2, a, b, b, a) AS (node, other)")
    neighbour_copies = symmetric_links.join(
        members.selectExpr("node AS other", "copies"), "other"
    ).select("node", "copies")
    partial_counts = neighbour_copies.union(
        members.select("node", "copies")
    ).withColumn("exact", lit(False))

    saturated_nodes = (
        graph.lists().filter("crowded").select("node", "crowded").distinct()
    )
    by_component = members.join(saturated_nodes, "node", "left").groupBy("component")
    component_stats = by_component.agg(
        count("*").alias("members"), F.max("crowded").alias("crowded")
    )
    dense_components, num_dense = scratch.stage_and_count(
        component_stats.filter("crowded").drop("crowded")
    )
    if num_dense:
        dense_members = scratch.stage(
            skew_aware_join(
                members.drop("first_id"),
                dense_components,
                num_dense,
                "component",
                "members",
            )
        )
        partial_counts = partial_counts.union(
            _count_neighbours_in_components(
                scratch, dense_members, min_cosine
            ).withColumn("exact", lit(True))
        )
    total = coalesce(F.sum(when(col("exact"), col("copies"))), F.sum("copies")).alias(
        "reach"
    )
    return members.select("node", "first_id", "component").join(
        partial_counts.groupBy("node").agg(total), "node"
    )


def _count_neighbours_in_components(
    scratch: Scratch, members: DataFrame, min_cosine: float
) -> DataFrame:
    """Return partial counts (``node``, ``copies``) that sum to each member's exact ``reach`` within its component."""
    elements = members.select(
        "component", "members", posexplode("vector").alias("axis", "value")
    )
    means = elements.groupBy("component", "members", "axis").agg(
        avg("value").alias("value")
    )
    centroid = sort_array(collect_list(struct("axis", "value")))["value"].alias(
        "centre"
    )
    centroids, metrics = scratch.stage_and_measure(
        means.groupBy("component", "members").agg(centroid),
        numbers=F.sum(size("centre")),
    )
    half_angle = math.acos(min_cosine) / 2 - _ANGLE_MARGIN
    is_central = coalesce(
        cosine("vector", "centre") >= math.cos(half_angle), lit(False)
    )
    with_centroids = skew_aware_join(
        members.drop("members"), centroids, metrics["numbers"], "component", "members"
    )
    members = scratch.stage(
        with_centroids.select(
            "component", "node", "copies", "vector", is_central.alias("central")
        )
    )

    component_stats = members.groupBy("component").agg(
        count("*").alias("members"),
        F.sum(when(col("central"), col("copies"))).alias("central_copies"),
        ceil(count_if(~col("central")) / _TILE_SIDE).alias("outer_blocks"),
        ceil(count_if("central") / _TILE_SIDE).alias("central_blocks"),
    )
    with_stats = skew_aware_join(
        members, *scratch.stage_and_count(component_stats), "component", "members"
    )
    return (
        with_stats.filter("central")
        .select("node", "central_copies")
        .union(_compare_tiles(with_stats, min_cosine))
    )


def _compare_tiles(members: DataFrame, min_cosine: float) -> DataFrame:
    """Count the matching rows (``copies``) per ``node`` and tile. Central blocks are only compared with outer ones."""

    def count_matches(tile: pa.Table) -> pa.Table:
        low, high = (
            tile.filter(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        adjacency = (
            to_unit_matrix(low["vector"].combine_chunks())
            @ to_unit_matrix(high["vector"].combine_chunks()).T
            >= min_cosine
        )
        counts = [
            pa.table(
                {"node": low["node"], "copies": adjacency @ high["copies"].to_numpy()}
            )
        ]
        if tile["low"][0] != tile["high"][0]:
            counts.append(
                pa.table(
                    {
                        "node": high["node"],
                        "copies": low["copies"].to_numpy() @ adjacency,
                    }
                )
            )
        return pa.concat_tables(counts)

    def process_tile(tile: pa.Table) -> pa.Table:
        has_both_blocks = np.isin(
            [tile["low"][0].as_py(), tile["high"][0].as_py()], tile["block"].to_numpy()
        ).all()
        return (
            count_matches(tile)
            if has_both_blocks
            else tile.select(["node", "copies"]).slice(0, 0)
        )

    outer_blocks = col("outer_blocks")
    central_blocks = col("central_blocks")
    node_hash = xxhash64("node")
    block = when(
        col("central"), outer_blocks + pmod(node_hash, central_blocks)
    ).otherwise(pmod(node_hash, outer_blocks))
    paired_blocks = sequence(
        lit(0),
        when(col("central"), outer_blocks).otherwise(outer_blocks + central_blocks) - 1,
    )
    replicated = (
        members.filter(outer_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
    )
    tile_keys = [
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ]
    tiles = replicated.select(
        "component", "node", "copies", "vector", "block", *tile_keys
    ).groupBy("component", "low", "high")
    return tiles.applyInArrow(process_tile, "node long, copies long")
