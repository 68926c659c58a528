"""Longest common extension (LCE) queries within texts, using suffix trees.

One tree is built per text with Ukkonen's online algorithm (Algorithmica, 1995). The longest common prefix of two
suffixes has the string depth of the lowest common ancestor of their leaves, which is the shallowest node an Euler tour
visits between the two leaves (Bender and Farach-Colton, "The LCA problem revisited", 2000).
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from patchmine.llm.words import counts_to_offsets


@dataclass(frozen=True)
class SuffixTrees:
    """Euler tours of the suffix trees for a batch of concatenated texts.

    ``depths`` holds the string depth of the node reached at each step. ``visits`` holds the step at which the tour
    exits each suffix's leaf. Children are traversed in symbol order, so ``visits`` also sorts the suffixes of a text.
    """

    depths: np.ndarray
    visits: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "SuffixTrees":
        """Build the trees for the texts delimited by ``offsets``. Each must end in a sentinel it has nowhere else."""
        trees = [
            _build_suffix_tree(symbols[start:end].tolist())
            for start, end in pairwise(offsets.tolist())
        ]
        depths, fanouts, labels, children = map(np.concatenate, zip(*trees))
        roots = counts_to_offsets([len(tree[0]) for tree in trees])
        parents = np.repeat(np.arange(len(depths)), fanouts)
        children = children[np.argsort(parents * (labels.max() + 1) + labels)]
        node_text_ids = np.repeat(np.arange(len(trees)), np.diff(roots))
        edge_text_ids = node_text_ids[parents]
        is_leaf = children < 0

        successors = _euler_tour_successors(
            np.where(is_leaf, -1, children + roots[edge_text_ids]), fanouts
        )
        step_text_ids = np.concatenate([edge_text_ids, node_text_ids])
        tour_positions = np.cumsum(np.bincount(step_text_ids))[
            step_text_ids
        ] - _compute_list_ranks(successors)
        tour_depths = np.empty(len(tour_positions), np.int32)
        visits = np.empty(len(symbols), np.int64)
        tour_depths[tour_positions] = np.concatenate([depths[parents], depths])
        visits[(~children + offsets[edge_text_ids])[is_leaf]] = tour_positions[
            : len(children)
        ][is_leaf]
        return cls(tour_depths, visits)

    def common_lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension for each pair of distinct positions in the same text.

        Each pair is a range minimum query, answered by two lookups in a sparse table. The table is built level by
        level, so only one level is held in memory at a time.
        """
        endpoints = self.visits[first], self.visits[second]
        start = np.minimum(*endpoints)
        end = np.maximum(*endpoints)
        levels = (np.frexp(end - start)[1] - 1).astype(np.int8)
        lengths = np.empty(len(start), np.int64)
        minima = self.depths
        for level in range(levels.max(initial=-1) + 1):
            width = 1 << level
            queries = np.flatnonzero(levels == level)
            lengths[queries] = np.minimum(
                minima[start[queries]], minima[end[queries] - width]
            )
            minima = np.minimum(minima[:-width], minima[width:])
        return lengths


def _build_suffix_tree(text: list[int]) -> tuple[np.ndarray, ...]:
    """Return the depth and fanout of each internal node (root first), and the first symbol and child of each edge.

    The leaf for the suffix at ``i`` is encoded as ``~i``. Suffixes from ``suffix_start`` onwards have no leaf yet, and
    the longest of them ends at or below ``active_node``. Each internal node stores the start of one suffix that passes
    through it, from which its edge label is read.
    """
    root, active_node, suffix_start = {}, 0, 0
    children = [root]
    depths = [0]
    starts = [0]
    suffix_links = [0]
    for end, symbol in enumerate(text):
        pending_node = 0
        while suffix_start < end:
            edges = children[active_node]
            label = text[suffix_start + depths[active_node]]
            if label in edges:
                child, length = edges[label], end - suffix_start
                if child > 0 and depths[child] <= length:
                    active_node = child
                    continue
                edge_symbol = text[(starts[child] if child > 0 else ~child) + length]
                if edge_symbol == symbol:
                    if pending_node:
                        suffix_links[pending_node] = active_node
                    break
                edges[label] = split_node = len(depths)
                children.append({edge_symbol: child, symbol: ~suffix_start})
                depths.append(length)
                starts.append(suffix_start)
                suffix_links.append(0)
                if pending_node:
                    suffix_links[pending_node] = split_node
                pending_node = split_node
            else:
                edges[label] = ~suffix_start
                if pending_node:
                    suffix_links[pending_node], pending_node = active_node, 0
            suffix_start += 1
            active_node = suffix_links[active_node]
        else:
            # Only the single-symbol suffix remains, which is the case after most words of a text.
            if symbol not in root:
                root[symbol] = ~end
                suffix_start += 1
    columns = (
        depths,
        map(len, children),
        chain.from_iterable(children),
        chain.from_iterable(map(dict.values, children)),
    )
    return tuple(np.fromiter(column, np.int64) for column in columns)


def _euler_tour_successors(children: np.ndarray, fanouts: np.ndarray) -> np.ndarray:
    """Return the successor of each Euler tour step, given edges sorted by parent, with -1 for a leaf child.

    Steps are indexed with one ascent per edge first, then one entry per internal node. The index after the last step
    is the end-of-tour sentinel.
    """
    num_edges = len(children)
    internal_edges = np.flatnonzero(children >= 0)
    offsets = counts_to_offsets(fanouts)
    down_steps = np.arange(num_edges + 1)
    down_steps[internal_edges] = num_edges + children[internal_edges]
    up_steps = np.full(len(fanouts), num_edges + len(fanouts))
    up_steps[children[internal_edges]] = internal_edges
    successors = np.concatenate([down_steps[1:], down_steps[offsets[:-1]]])
    successors[offsets[1:] - 1] = up_steps
    return successors


def _compute_list_ranks(successors: np.ndarray) -> np.ndarray:
    """Count the steps from each step (inclusive) to the end of its tour, using pointer doubling."""
    sentinel = len(successors)
    pointers = np.append(successors, sentinel)
    ranks = np.append(np.ones(sentinel, np.int32), np.int32(0))
    while pointers.min() < sentinel:
        ranks += ranks[pointers]
        pointers = pointers[pointers]
    return ranks[:-1]
