"""Per-shard Vamana search graph (Subramanya et al., 2019), built in batches."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from epipanel.llm.ragged import concat_ranges

# Sentinel for an empty slot in a list of nodes.
NO_NODE = -1

# Number of searches or pruning passes vectorised into one array operation.
_BATCH_SIZE = 256
_BATCHES = 32


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Each node keeps up to ``degree`` edges, selected by a beam search of width ``build_beam``.
    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target than the node
    is. Values above 1 relax the rule, retaining edges that shorten searches.
    """

    degree: int = 48
    build_beam: int = 64
    alpha: float = 1.2


@dataclass(frozen=True)
class Graph:
    """``edges[i]`` lists the out-neighbours of ``points[i]``. Searches start at ``entry``."""

    points: np.ndarray
    edges: np.ndarray
    entry: int

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``width`` nodes found by inner product, and all nodes expanded."""
        rows = np.arange(len(queries))[:, None]
        # The extra last column is the one indexed by NO_NODE.
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, NO_NODE] = True
        expanded = seen.copy()
        beam = np.full((len(queries), width), NO_NODE, np.int32)
        costs = np.full(beam.shape, np.inf, np.float32)

        candidates = np.full((len(queries), 1), self.entry, np.int32)
        path = []
        while True:
            candidates = np.where(seen[rows, candidates], NO_NODE, candidates)
            seen[rows, candidates] = True
            inner_products = (
                self.points.take(candidates, axis=0) @ queries[:, :, None]
            )[:, :, 0]
            costs = np.hstack(
                [costs, np.where(candidates == NO_NODE, np.inf, -inner_products)]
            )
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, :width]
            beam = np.hstack([beam, candidates])[rows, top_indices]
            costs = costs[rows, top_indices]

            next_nodes = beam[rows, expanded[rows, beam].argmin(axis=1, keepdims=True)]
            next_nodes[expanded[rows, next_nodes]] = NO_NODE
            if (next_nodes == NO_NODE).all():
                return beam, np.hstack(path)
            expanded[rows, next_nodes] = True
            path.append(next_nodes)
            candidates = np.where(
                next_nodes == NO_NODE, NO_NODE, self.edges[next_nodes[:, 0]]
            )


def rescale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale ``vectors`` to avoid overflow in products and cast to float32, preserving rankings."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a graph over distinct ``vectors`` for maximum inner product search.

    Nodes are inserted in random order, in batches that grow with the graph. Each node's edges are
    chosen by pruning the search path for its own vector, then reverse edges are added. One extra
    edge points to the next node in insertion order, so pruning cannot leave a node unreachable.
    """
    points = rescale_vectors(vectors)
    entry = int(np.argmax(points @ points.mean(axis=0)))
    graph = Graph(
        points, np.full((len(points), settings.degree), NO_NODE, np.int32), entry
    )

    insertion_order = np.random.default_rng(0).permutation(len(points)).astype(np.int32)
    batch_bounds = (
        np.unique(np.geomspace(1, len(points) + 1, _BATCHES).round().astype(int)) - 1
    )
    for start, stop in pairwise(batch_bounds):
        for nodes in split_into_batches(insertion_order[start:stop]):
            _, path = graph.search(
                rescale_vectors(vectors[nodes], axis=1), settings.build_beam
            )
            _robust_prune(graph, nodes, path, settings)
        _add_reverse_edges(graph, insertion_order[start:stop], settings)
    ring_edges = np.roll(insertion_order, -1)[np.argsort(insertion_order)]
    ring_edges[(graph.edges == ring_edges[:, None]).any(axis=1)] = NO_NODE
    return Graph(points, np.column_stack([graph.edges, ring_edges]), entry)


def split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BATCH_SIZE] for start in range(0, len(rows), _BATCH_SIZE)
    ]


def _robust_prune(
    graph: Graph, nodes: np.ndarray, new_candidates: np.ndarray, settings: GraphSettings
) -> None:
    """Reselect each node's edges in place from its current neighbours and ``new_candidates``.

    Candidates are considered by descending inner product. Those at least as close to the node as to
    any selected neighbour come first; remaining slots go to those that pass only the relaxed rule.
    Distances use normalised vectors, otherwise a few high-norm vectors would occlude all others.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(np.hstack([graph.edges[nodes], new_candidates]), axis=1)
    is_invalid = (np.diff(candidates, prepend=NO_NODE) == 0) | (
        candidates == nodes[:, None]
    )
    candidate_points = graph.points.take(candidates, axis=0)
    node_points = graph.points[nodes, None]
    score_ranks = np.argsort(
        -(candidate_points @ node_points.mT)[:, :, 0], axis=1, kind="stable"
    ).argsort(axis=1)
    offsets = _normalize_vectors(candidate_points) - _normalize_vectors(node_points)
    inner_products = offsets @ offsets.mT

    # Both distances are squared: to the node, and to the nearest neighbour selected so far.
    dist_to_node = inner_products.diagonal(axis1=1, axis2=2).copy()
    dist_to_selected = np.where(is_invalid, -1, np.inf).astype(np.float32)
    for slot in range(settings.degree):
        is_eligible = settings.alpha**2 * dist_to_selected >= dist_to_node
        ranks = np.where(
            is_eligible,
            score_ranks + candidates.shape[1] * (dist_to_selected < dist_to_node),
            np.inf,
        )
        selected = ranks.argmin(axis=1)
        graph.edges[nodes, slot] = np.where(
            is_eligible[rows, selected], candidates[rows, selected], NO_NODE
        )
        dist_to_selected = np.minimum(
            dist_to_selected,
            dist_to_node
            + dist_to_node[rows, selected, None]
            - 2 * inner_products[rows, selected],
        )
        dist_to_selected[rows, selected] = -1


def _normalize_vectors(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("...i,...i", points, points))[..., None]
    return points / np.maximum(norms, np.sqrt(np.finfo(points.dtype).tiny))


def _add_reverse_edges(
    graph: Graph, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges to ``nodes``, pruning up to ``degree`` per out-neighbour in each round."""
    sources, slots = np.nonzero(graph.edges[nodes] != NO_NODE)
    targets = graph.edges[nodes[sources], slots]
    target_order = np.argsort(targets, kind="stable")
    sources = nodes[sources[target_order]]
    targets = targets[target_order]
    in_degrees = np.unique_counts(targets).counts
    round_ids, slots = np.divmod(
        concat_ranges(np.zeros_like(in_degrees), in_degrees), settings.degree
    )
    for round_id in np.unique(round_ids):
        in_round = round_ids == round_id
        unique_targets, target_rows = np.unique_inverse(targets[in_round])
        candidates = np.full(
            (len(unique_targets), slots[in_round].max() + 1), NO_NODE, np.int32
        )
        candidates[target_rows, slots[in_round]] = sources[in_round]
        for rows in split_into_batches(np.arange(len(unique_targets))):
            _robust_prune(graph, unique_targets[rows], candidates[rows], settings)
