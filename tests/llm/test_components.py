"""Tests for connected components, using naive relabelling as the reference."""

import random
from itertools import pairwise

from tests.llm.corpora import component_labels
from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.llm.components import connected_components


def test_labels_chains_stars_and_cycles_with_min_node_id():
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 99)),
        (40, 41),
        (41, 42),
        (42, 40),
    ]
    expected_labels = component_labels(100, edges)
    result = connected_components(
        make_df("one bigint, other bigint", [*edges, *edges, (45, 45), (46, None)])
    )
    assert collect_sorted(result.rows) == [
        (node, expected_labels[node])
        for node in sorted({node for edge in edges for node in edge})
    ]
