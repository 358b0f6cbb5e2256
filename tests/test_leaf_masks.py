"""Compare bitmask-based forest scoring with per-tree traversal."""

import math
import random

import pytest

from shelfwise.functions.leaf_masks import LeafMasks
from shelfwise.operators.forest import Forest, Node
from shelfwise.sources.workspace import create_local_dataframe

FEATURES = ("a", "b", "c")
FEATURE_VALUES = [-math.inf, -1.0, 0.0, 0.25, 0.5, 2.0, math.inf]


def generate_forest(leaf_counts: list[int], rng: random.Random) -> list[Node]:
    nodes = []

    def add_subtree(tree_id: int, depth: int, n_leaves: int) -> int:
        if n_leaves == 1:
            nodes.append(
                Node(
                    len(nodes),
                    tree_id,
                    depth,
                    True,
                    "",
                    0.0,
                    len(nodes),
                    len(nodes),
                    float(len(nodes)),
                )
            )
        else:
            n_left = rng.randrange(1, n_leaves)
            child_ids = add_subtree(tree_id, depth + 1, n_left), add_subtree(
                tree_id, depth + 1, n_leaves - n_left
            )
            split = rng.choice([*FEATURES, "unknown"]), rng.choice(FEATURE_VALUES)
            nodes.append(
                Node(len(nodes), tree_id, depth, False, *split, *child_ids, 0.0)
            )
        return len(nodes) - 1

    for tree_id, n_leaves in enumerate(leaf_counts):
        add_subtree(tree_id, 0, n_leaves)
    return nodes


def predict_by_traversal(nodes: list[Node], node: Node, row: dict) -> float:
    while not node.is_leaf:
        node = nodes[
            (
                node.left_id
                if row.get(node.feature_name, 0) <= node.threshold
                else node.right_id
            )
        ]
    return node.node_value


@pytest.mark.parametrize(
    ("sizes", "by_masks"),
    [([1, 2, 7, 63, 64], True), ([3, 65], False), ([1, 1], False)],
)
def test_small_trees_use_leaf_masks_and_all_scores_match_traversal(
    spark, monkeypatch, sizes, by_masks
):
    rng = random.Random(0)
    built_masks = []
    build_masks = LeafMasks.of
    nodes = generate_forest(sizes, rng)
    rows = [rng.choices([*FEATURE_VALUES, 0.1, math.nan], k=3) for _ in range(500)]
    with monkeypatch.context() as patch:
        spy = type(
            "Watched",
            (),
            {
                "of": lambda *args: built_masks.append(build_masks(*args))
                or built_masks[-1]
            },
        )
        patch.setattr("shelfwise.operators.forest.LeafMasks", spy)
        score = Forest(nodes, FEATURES).score("features")
    scored = (
        create_local_dataframe(
            spark, [(row,) for row in rows], "features array<double>"
        )
        .select("features", score)
        .collect()
    )
    roots = [node for node in nodes if node.node_depth == 0]
    assert (built_masks[0] is not None) == by_masks and len(scored) == len(rows)
    for row, actual in scored:
        assert actual == sum(
            predict_by_traversal(nodes, root, dict(zip(FEATURES, row)))
            for root in roots
        )
