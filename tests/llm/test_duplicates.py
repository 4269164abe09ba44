from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import brute_force_components, table
from tidelog.llm.duplicates import connected_components, find_local_roots


def reference_component_ids(nodes, edges):
    edges = set(edges)
    components = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    return {node: component_id for node, (component_id, _) in components.items()}


@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_local_root_is_min_index_in_component(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(25, left, right))
    ) == reference_component_ids(range(25), edges)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(40)] + [(199, n) for n in range(100, 199)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    actual = dict(
        connected_components(table(spark, edges, "node long, root long")).collect()
    )
    expected = reference_component_ids({node for edge in edges for node in edge}, edges)
    assert {
        a: min(b for b in actual if actual[b] == actual[a]) for a in actual
    } == expected
