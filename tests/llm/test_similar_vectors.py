import math

import numpy as np
import pytest

from patchmine.llm.neighbour_graph import NeighbourGraph
from patchmine.llm.similar_vectors import SearchConfig, find_similar_vectors
from patchmine.sources.scratch import Scratch
from tests.helpers import create_df, rows
from tests.llm.corpus import with_conflicting_columns

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, data, element_type: str = "float"):
    return with_conflicting_columns(
        create_df(
            spark, f"vec_id long, embedding array<{element_type}>, label int", data
        )
    )


def create_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return embeddings(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )


def generate_clusters(seed: int, *cluster_specs: tuple[int, int, float]) -> np.ndarray:
    """Generate ``count`` clusters per ``(count, size, noise)`` spec, each ``size`` noisy copies of a random vector."""
    normal = np.random.default_rng(seed).standard_normal
    clusters = [
        np.repeat(normal((count, 32)), size, axis=0)
        + noise * normal((count * size, 32))
        for count, size, noise in cluster_specs
    ]
    return np.concatenate(clusters).astype(np.float32)


def reference_similarity_groups(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float = 0.93
) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, component_ids = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    ), np.arange(len(vectors))
    while (
        (
            propagated_ids := np.where(
                adjacency, component_ids, len(component_ids)
            ).min(axis=1)
        )
        < component_ids
    ).any():
        component_ids = propagated_ids
    return [
        (row, adjacency[row].sum() - 1, component_ids[row], component_ids[row] == row)
        for row in range(len(vectors))
    ]


def test_pairs_duplicates_and_clusters_match_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("patchmine.llm.similar_vectors._TILE_SIDE", 16)
    vectors = generate_clusters(
        1,
        (600, 1, 0),
        (60, 2, 0.1),
        (8, 24, 0.2),
        (3, 10, 0),
        (1, 400, 0.05),
        (1, 240, 0.2),
    )
    vectors = np.concatenate([vectors, vectors[-40:]])
    labels = np.arange(len(vectors)) // 2 % 2
    result_df = find_similar_vectors(create_embeddings_df(spark, vectors, labels))
    assert rows(result_df, *RESULT_COLUMNS) == reference_similarity_groups(
        vectors, labels
    )
    assert set(rows(result_df, "audited_recall")) == {(1.0,)}


def test_nn_descent_expands_ring_to_complete_graph_and_grows_neighbour_lists(spark):
    data = [
        (0, node, vector)
        for node, vector in enumerate(generate_clusters(2, (1, 20, 0.05)).tolist())
    ]
    nodes_df = create_df(spark, "space long, node long, vector array<float>", data)
    graph = NeighbourGraph(
        Scratch(spark), nodes_df, 0.93, neighbours=2, max_neighbours=32
    )
    graph.descend(nodes_df.selectExpr("node", "(node + 1) % 20 AS neighbour"))
    assert graph.links().count() == 190
    assert rows(graph.lists().groupBy("node", "crowded").count()) == [
        (node, False, 19) for node in range(20)
    ]


def test_low_recall_is_reported_and_retried_with_more_trees(spark):
    vectors = generate_clusters(3, (400, 2, 0.2))
    labels = np.zeros(800, int)
    expected_links = sum(row[1] for row in reference_similarity_groups(vectors, labels))
    recalls = []
    for attempts in (1, 4):
        low_recall_config = SearchConfig(
            leaf_size=16, miss_rate=0.4, min_recall=0.9, attempts=attempts
        )
        result_df = find_similar_vectors(
            create_embeddings_df(spark, vectors, labels), search=low_recall_config
        )
        actual = rows(result_df, "n_links", "audited_recall")
        recalls.append(actual[0][1])
        assert recalls[-1] == pytest.approx(
            sum(n_links for n_links, _ in actual) / expected_links
        )
    assert recalls[0] < 0.9 <= recalls[1]


def test_threshold_boundary_transitive_links_and_edge_cases(spark):
    def make_vector(threshold_fraction: float, norm: float = 1) -> list[float]:
        angle = threshold_fraction * math.acos(0.93)
        return [norm * math.cos(angle), norm * math.sin(angle)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-math.inf, 0.0],
    ] * 2
    data = [
        (3, make_vector(0, 1e200), 0),
        (2, make_vector(0.9999999), 0),
        (1, make_vector(1.9999997, 1e-200), 0),
        (4, make_vector(2.9999999), 0),
    ]
    data += [
        (5, make_vector(0), 1),
        (5, make_vector(0), 1),
        (None, make_vector(0), 1),
        (6, make_vector(0), None),
        (7, make_vector(0), None),
        (8, [1, 0, 0], 0),
    ]
    data += [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 9)]
    assert rows(
        find_similar_vectors(embeddings(spark, data, "double")), *RESULT_COLUMNS
    ) == [
        (None, 2, 5, False),
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        *[(5, 2, 5, True)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in range(6, 23)),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_vectors(embeddings(spark, [])).count() == 0
    with pytest.raises(ValueError, match="cosine"):
        find_similar_vectors(embeddings(spark, []), min_cosine=1.5)
