"""NumPy kernels that run inside Spark tasks, on partitions or groups sized to fit in memory."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collapse_edges(
    batches: Iterator[pd.DataFrame], seed: int, max_edges: int
) -> Iterator[pd.DataFrame]:
    """Map each ``node`` to its component's ``root`` (the node with the lowest ``rank``) within each chunk of edges."""
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= max_edges:
            yield _contract_to_stars(pd.concat(chunk), seed)
            chunk = []
    if chunk:
        yield _contract_to_stars(pd.concat(chunk), seed)


def _contract_to_stars(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = pd.util.hash_array(pd.util.hash_array(endpoints) + np.uint64(seed)).view(
        np.int64
    )
    ranks, first_idx, node_idx = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_idx], np.split(node_idx, 2)
    root = np.arange(len(nodes))
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    return pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def search_outwards(memberships: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source breadth-first search over complete components, starting from the ``on_frontier`` nodes."""
    node_idx, nodes = pd.factorize(memberships["node"])
    link_idx, links = pd.factorize(memberships["link"])
    edge_sources = np.concatenate([node_idx, link_idx + len(nodes)])
    adjacency = np.concatenate([link_idx + len(nodes), node_idx])[
        np.argsort(edge_sources)
    ]
    degree = np.bincount(edge_sources)
    offset = np.cumsum(degree) - degree

    is_origin = memberships["on_frontier"].to_numpy()
    distances = np.full(len(nodes) + len(links), -1)
    origin = np.full(len(distances), np.iinfo(np.int64).max)
    origin[node_idx[is_origin]] = memberships["origin"].to_numpy()[is_origin]
    frontier = np.unique(node_idx[is_origin])
    depth = 0
    while len(frontier):
        distances[frontier] = depth
        counts = degree[frontier]
        sources = np.repeat(frontier, counts)
        targets = adjacency[
            offset[sources]
            + np.arange(len(sources))
            - np.repeat(np.cumsum(counts) - counts, counts)
        ]
        is_unvisited = distances[targets] < 0
        np.minimum.at(origin, targets[is_unvisited], origin[sources[is_unvisited]])
        frontier = np.unique(targets[is_unvisited])
        depth = depth + 1
    reached_idx = np.flatnonzero(distances[: len(nodes)] > 0)
    return pd.DataFrame(
        {
            "node": nodes[reached_idx],
            "hops": distances[reached_idx] // 2,
            "origin": origin[reached_idx],
        }
    )


def absorption_chances(moves: pd.DataFrame) -> pd.DataFrame:
    """Compute each state's probability of ever reaching a goal state, given one Markov chain's transition counts."""
    states, source_idx = np.unique(moves["state"], return_inverse=True)
    transition_counts = moves["moves"].to_numpy()
    has_next = ~moves["is_last"].to_numpy()
    observations = np.bincount(source_idx, weights=transition_counts)
    is_goal = np.isin(states, moves["state"][moves["is_goal"]])
    transition_matrix = np.zeros((len(states), len(states)))
    transition_matrix[
        source_idx[has_next], np.searchsorted(states, moves["next_state"][has_next])
    ] = transition_counts[has_next]
    transition_matrix /= observations[:, None]

    can_reach_goal = is_goal
    while (
        (expanded := can_reach_goal | (transition_matrix @ can_reach_goal > 0))
        != can_reach_goal
    ).any():
        can_reach_goal = expanded
    is_transient = can_reach_goal & ~is_goal
    probabilities = is_goal.astype(float)
    probabilities[is_transient] = np.linalg.solve(
        np.eye(is_transient.sum())
        - transition_matrix[np.ix_(is_transient, is_transient)],
        transition_matrix[is_transient] @ is_goal,
    )
    columns = {
        "state": states,
        "observations": observations.astype(np.int64),
        "chance": probabilities.clip(0, 1),
    }
    return pd.DataFrame({"chain": moves["chain"].iloc[0], **columns})
