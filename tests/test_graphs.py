"""Compare connected components and PageRank with exact reference solutions."""

import random

import numpy as np

from lobbylens.operators.graphs import connected_components, page_rank
from tests.support import create_df, rows


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(399, leaf) for leaf in range(300, 399)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    edges += [(700, 700), edges[0], edges[0][::-1]]

    components = []
    for edge in edges:
        to_merge = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in to_merge] + [
            set(edge).union(*to_merge)
        ]
    expected = sorted(
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    )
    assert (
        rows(connected_components(create_df(spark, edges, "a bigint, b bigint")))
        == expected
    )


def test_page_rank_solves_the_linear_system(spark):
    rng = np.random.default_rng(2)
    n_nodes = 3000
    damping = 0.85
    weights = rng.integers(1, 9, (n_nodes, n_nodes)) * (
        rng.random((n_nodes, n_nodes)) < 0.001
    )
    hub = 0
    dangling = slice(1, 200)
    cycle = [200, 201, 202]
    unreachable = 203
    weights[:, hub] = weights[hub, ::2] = 3
    weights[dangling] = weights[cycle] = weights[:, unreachable] = 0
    weights[cycle, np.roll(cycle, 1)] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n_nodes
    )
    expected = np.linalg.solve(
        np.eye(n_nodes) - damping * transition_matrix.T,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )

    edges = [
        (int(a), int(b), transition_matrix[a, b]) for a, b in zip(*weights.nonzero())
    ]
    edges_df = create_df(spark, edges, "source bigint, target bigint, share double")
    scores_df = page_rank(spark.range(n_nodes).toDF("node"), edges_df, damping)
    assert np.abs([score for _, score in rows(scores_df)] - expected).sum() <= 2e-9
