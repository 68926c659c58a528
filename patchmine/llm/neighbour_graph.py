"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass self-joins the neighbour lists, scores the new pairs,
and adds each as a candidate to the lists of both endpoints, until no new pairs are found. The lists are initialized
from the leaves of random projection trees, because random initialization cannot find an isolated similar pair among
unrelated vectors.

The nodes table has a numeric ``node`` id, a ``vector``, and a ``space``; only nodes in the same space are compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    row_number,
    when,
)

from patchmine.llm.vectors import cosine, split_batch_by_key, to_unit_matrix
from patchmine.sources.scratch import Scratch

_CODE_BITS = 62


def required_trees(
    min_cosine: float, num_nodes: int, leaf_size: int, miss_rate: float
) -> int:
    """Return the number of trees at which a pair at ``min_cosine`` shares no leaf with probability about ``miss_rate``.

    Leaves are split by row count rather than along the hyperplanes, which costs about one extra tree level.
    """
    same_leaf_prob = (1 - math.acos(min_cosine) / math.pi) ** (
        1 + math.log2(max(num_nodes / leaf_size, 1))
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-same_leaf_prob))


class NeighbourGraph:
    """The pairs scored so far and the neighbour lists derived from them.

    A link is a pair whose cosine similarity is at least ``min_cosine``. Each list starts with a capacity of
    ``neighbours``, which doubles whenever all its entries are links. A node with at least ``max_neighbours`` links is
    marked ``crowded``: it has too many to list, so it is no longer expanded and the caller counts its links separately.
    Lists exclude nodes that are too dissimilar to be reached through two links.
    """

    def __init__(
        self,
        scratch: Scratch,
        nodes: DataFrame,
        min_cosine: float,
        neighbours: int,
        max_neighbours: int,
    ):
        self._scratch, self._nodes = scratch, nodes
        self._min_cosine = min_cosine
        self._horizon = 2 * min_cosine**2 - 1
        self._neighbours = neighbours
        self._max_neighbours = max_neighbours
        self._passes = 0
        self._measured = nodes.limit(0).selectExpr(
            "node AS a", "node AS b", "0D AS cosine", "0 AS pass"
        )

    def links(self) -> DataFrame:
        """Return the distinct pairs ``a``, ``b`` whose cosine similarity meets the threshold."""
        return self._measured.filter(col("cosine") >= self._min_cosine).select("a", "b")

    def lists(self) -> DataFrame:
        """Return ``node``, ``neighbour`` rows, flagging pairs from the latest pass (``fresh``) and ``crowded`` nodes."""
        candidates = self._measured.filter(col("cosine") >= self._horizon)
        nearest = _top_k_neighbours(_symmetrize_pairs(candidates), self._max_neighbours)
        link_count = count_if(col("cosine") >= self._min_cosine).over(
            Window.partitionBy("node")
        )
        doublings = when(
            link_count >= self._neighbours,
            length(F.bin(floor(link_count / self._neighbours))),
        ).otherwise(0)
        with_capacity = nearest.withColumns(
            {"room": self._neighbours * F.pow(2, doublings), "links": link_count}
        )
        return with_capacity.filter(col("rank") <= col("room")).select(
            "node",
            "neighbour",
            (col("pass") == self._passes).alias("fresh"),
            (col("links") >= self._max_neighbours).alias("crowded"),
        )

    def leaf_mates(self, trees: range, leaf_size: int) -> DataFrame:
        """Pair each ``node`` with its nearest same-leaf neighbours, using one tree per seed in ``trees``.

        Each tree sorts the nodes by which side of each random hyperplane they fall on, and a leaf is a contiguous slice
        of that order. This bounds leaf size however the vectors cluster. Vectors are quantized to int8 for the shuffle.
        """
        schema = "tree long, code long, node long, vector array<tinyint>"
        encoded = self._nodes.select("space", "node", "vector").mapInArrow(
            partial(_compute_projection_codes, trees), schema
        )
        ordered = encoded.repartitionByRange(
            "tree", "code", "node"
        ).sortWithinPartitions("tree", "code", "node")
        search = partial(_search_leaves, leaf_size, self._neighbours, self._horizon)
        candidates = ordered.drop("code").mapInArrow(
            search, "node long, neighbour long, cosine double"
        )
        deduplicated = (
            candidates.repartition("node")
            .groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"))
        )
        return _top_k_neighbours(deduplicated, self._neighbours).select(
            "node", "neighbour"
        )

    def descend(self, pairs: DataFrame) -> None:
        """Score the ``node``, ``neighbour`` pairs, then expand to neighbours of neighbours until convergence."""
        pairs, pair_count = self._scratch.stage_and_count(pairs)
        if not pair_count:
            return
        # NN-descent only visits nodes that already appear in a pair, so the other vectors need not be shuffled.
        paired_nodes = pairs.union(self._measured.select("a", "b")).select(
            explode(array("node", "neighbour")).alias("node")
        )
        vectors = self._scratch.stage(
            self._nodes.join(paired_nodes.distinct(), "node", "left_semi").select(
                "node", "vector"
            )
        )
        while self._measure(pairs, vectors):
            neighbour_lists = self._scratch.stage(self.lists())
            first_hop = neighbour_lists.filter("NOT crowded").selectExpr(
                "node", "neighbour AS via", "fresh AS first_is_fresh"
            )
            two_hops = first_hop.join(
                neighbour_lists.withColumnRenamed("node", "via"), "via"
            )
            pairs = two_hops.filter("(fresh OR first_is_fresh) AND node != neighbour")

    def _measure(self, pairs: DataFrame, vectors: DataFrame) -> int:
        """Record the exact cosine similarity of unscored pairs and return how many qualify for a neighbour list."""
        self._passes += 1
        candidates = pairs.select(
            least("node", "neighbour"), greatest("node", "neighbour"), lit(self._passes)
        )
        all_pairs = (
            self._measured.drop("cosine")
            .union(candidates)
            .groupBy("a", "b")
            .agg(F.min("pass").alias("pass"))
        )
        new_pairs = all_pairs.filter(col("pass") == self._passes)
        joined = new_pairs.join(vectors.toDF("a", "a_vector"), "a").join(
            vectors.toDF("b", "b_vector"), "b"
        )
        scored, metrics = self._scratch.stage_and_measure(
            joined.select(
                "a", "b", cosine("a_vector", "b_vector").alias("cosine"), "pass"
            ),
            near=count_if(col("cosine") >= self._horizon),
        )
        self._measured = self._measured.union(scored)
        return metrics["near"]


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "cosine", "pass"
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return each node's ``k`` nearest neighbours with their ``rank``. Hub nodes are limited to ``k`` before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _compute_projection_codes(
    trees: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        rows
        for batch in batches
        for rows in split_batch_by_key(batch.sort_by("space"), "space")
    ):
        normalized = to_unit_matrix(rows["vector"])
        space = rows["space"][0].as_py()
        quantized = np.rint(
            127 * normalized / np.abs(normalized).max(axis=1, keepdims=True)
        ).astype(np.int8)
        vectors = pa.ListArray.from_arrays(
            normalized.shape[1] * np.arange(len(normalized) + 1), quantized.ravel()
        )
        for seed in trees:
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (normalized.shape[1], _CODE_BITS)
            )
            codes = (normalized @ hyperplanes > 0) @ (1 << np.arange(_CODE_BITS))
            tree_ids = np.full(len(normalized), space ^ seed)
            yield pa.record_batch(
                {
                    "tree": tree_ids,
                    "code": codes,
                    "node": rows["node"],
                    "vector": vectors,
                }
            )


def _search_leaves(
    leaf_size: int, neighbours: int, horizon: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        rows for batch in batches for rows in split_batch_by_key(batch, "tree")
    ):
        nodes = rows["node"].to_numpy()
        normalized = to_unit_matrix(rows["vector"])
        candidates = []
        for leaf in np.array_split(
            np.arange(len(rows)), math.ceil(len(rows) / leaf_size)
        ):
            cosines = normalized[leaf] @ normalized[leaf].T
            np.fill_diagonal(cosines, -np.inf)
            nearest = np.argsort(-cosines, axis=1)[:, :neighbours]
            node_idx, rank_idx = np.nonzero(
                np.take_along_axis(cosines, nearest, axis=1) >= horizon
            )
            neighbour_idx = nearest[node_idx, rank_idx]
            candidates.append(
                (
                    nodes[leaf[node_idx]],
                    nodes[leaf[neighbour_idx]],
                    cosines[node_idx, neighbour_idx],
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*candidates))),
            names=["node", "neighbour", "cosine"],
        )
