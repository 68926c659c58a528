import random

from patchmine.analytics import clusters
from patchmine.operators.components import connected_components
from tests import samples
from tests.helpers import create_df, rows, settings


def reference_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def test_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("patchmine.operators.components._EDGES_PER_CHUNK", 100)
    rng = random.Random(4)
    chain_edges = [
        (f"chain{index:03d}", f"chain{index + 1:03d}") for index in range(150)
    ]
    star_edges = [("hub", f"leaf{index}") for index in range(200)]
    random_edges = [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *star_edges,
        ("alone", "alone"),
        ("", "é🙂"),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = rows(
            connected_components(create_df(spark, "a string, b string", edges))
        )
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert len(labels) == len(dict(labels))
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)


def test_clusters_cves_by_valid_hash_and_repositories_by_full_hash(spark):
    links = [
        ("A", "p", "a" * 40),
        ("B", "q", "A" * 40),
        ("B", "q", "b" * 7),
        ("C", "r", "b" * 7),
        ("C", "r", "b" * 7),
        ("D", "r", "a" * 7),
        ("E", "p", "12"),
        ("F", "s", "12"),
    ]
    columns = ("cve_id", "repo", "commit_hash")
    repository_df = samples.stored(
        spark, "repository", [dict(zip(columns, link)) for link in links]
    )
    assert rows(clusters.cve_fix_clusters(repository_df)) == [
        *[(cve, "A", 3, 2) for cve in "ABC"],
        ("D", "D", 1, 1),
        ("E", "E", 1, 0),
        ("F", "F", 1, 0),
    ]
    assert rows(clusters.repository_families(repository_df)) == [
        ("p", "p", 2, 3),
        ("q", "p", 2, 3),
        ("r", "r", 1, 2),
        ("s", "s", 1, 1),
    ]
