import itertools
import math

import numpy as np
import pytest

from riskloom.operators.preprocessing import FeatureScaling
from riskloom.serving.models import BOOSTED, LINEAR, ServedModel, load_model_by_alias
from riskloom.serving.trees import Node, TreeEnsemble
from riskloom.sources.tables import read_table, create_small_df
from tests.brute_force import shapley_values, expected_ensemble_output


def make_random_tree(tree_id, feature_names, rng, depth, split_probability):
    """Build a random tree whose leftmost path has full depth and cycles through the features, so deep trees repeat some."""
    node_ids, nodes = itertools.count(), []

    def build_subtree(level, cover, is_leftmost):
        node_id = next(node_ids)
        if level == depth or not (is_leftmost or rng.random() < split_probability):
            nodes.append(
                Node(tree_id, node_id, None, None, None, None, rng.normal(), cover)
            )
            return node_id
        feature = (
            feature_names[level % len(feature_names)]
            if is_leftmost
            else str(rng.choice(feature_names))
        )
        left_cover = int(cover * rng.uniform(0.2, 0.8))
        children = build_subtree(level + 1, left_cover, is_leftmost), build_subtree(
            level + 1, cover - left_cover, False
        )
        nodes.append(
            Node(
                tree_id,
                node_id,
                feature,
                float(rng.integers(-1, 2)),
                *children,
                None,
                cover,
            )
        )
        return node_id

    build_subtree(0, 10**12, True)
    return nodes


@pytest.mark.parametrize(
    "width, depth, branching", [(3, 6, 0.8), (8, 8, 0.4), (10, 11, 0.2)]
)
def test_tree_attributions_match_brute_force_shapley_values(width, depth, branching):
    rng = np.random.default_rng(width)
    names = [f"f{i}" for i in range(width)]
    nodes = [
        node
        for tree_id, tree_depth in enumerate((depth, 2, 0))
        for node in make_random_tree(tree_id, names, rng, tree_depth, branching)
    ]
    ensemble = TreeEnsemble(nodes, [*names, "unused"])
    inputs = rng.integers(-2, 3, (4, width + 1)).astype(float)
    attributions = ensemble.attributions(inputs)
    for row, actual, total in zip(inputs, attributions, ensemble.total(inputs)):
        values = dict(zip([*names, "unused"], row))
        np.testing.assert_allclose(
            actual, list(shapley_values(nodes, values).values()), atol=1e-12
        )
        assert (
            total
            == pytest.approx(expected_ensemble_output(nodes, values))
            == actual.sum() + ensemble.expected_total()
        )
    assert ensemble.expected_total() == pytest.approx(
        expected_ensemble_output(nodes, {})
    )


FEATURES = (
    FeatureScaling("A", fill=3, mean=1, scale=2),
    FeatureScaling("B", fill=0, mean=10, scale=5),
)
STUMP = [
    Node(0, 0, "A", 1.0, 1, 2, None, 4),
    Node(0, 1, *[None] * 4, -1.0, 3),
    Node(0, 2, *[None] * 4, 3.0, 1),
]


@pytest.mark.parametrize(
    "model, margins",
    [
        (
            ServedModel(LINEAR, 0.5, 1.0, FEATURES, weights=[-1.0, 0.5]),
            [0, -1, -3, None],
        ),
        (ServedModel(BOOSTED, 0.5, 1.0, FEATURES, nodes=STUMP), [0, 0, 4, None]),
    ],
)
def test_matches_features_by_name_and_imputes_missing_values(spark, model, margins):
    rows = [(1, [10, None]), (2, [math.nan, math.inf]), (3, [10, 9]), (4, None)]
    inputs_df = model.with_inputs(
        create_small_df(spark, rows, "id int, feature_values array<double>"), ["B", "A"]
    )
    actual = sorted(model.with_attributions(model.with_scores(inputs_df)).collect())
    assert [row.input_data for row in actual] == [[1, 0], [1, -2], [4, 0], None]
    assert [row.margin for row in actual] == margins
    assert [
        row.base_value + sum(row.shap_values) for row in actual[:3]
    ] == pytest.approx(margins[:3])
    assert (actual[0].class_1, actual[0].prediction) == (0.5, "Rejected")
    assert (actual[3].prediction, actual[3].base_value, actual[3].shap_values) == (
        None,
        None,
        None,
    )


def test_alias_must_resolve_to_exactly_one_model(spark, tiny_dir):
    registry_df = read_table(spark, tiny_dir, "model_registry")
    with pytest.raises(LookupError):
        load_model_by_alias(registry_df, "nobody")
    with pytest.raises(ValueError, match="more than 1 model"):
        load_model_by_alias(registry_df.union(registry_df))
