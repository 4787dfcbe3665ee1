"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Features are small integer histogram bins. Each level of each tree takes one aggregation, and only the sums per node,
feature and bin are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import stored

# Gradients are summed as fixed-point integers at this scale, so the model does not depend on row order.
GRADIENT_SCALE = 1 << 20

# L2 regularization on leaf values, and the minimum loss reduction required to split a node.
LEAF_PENALTY = 1.0
MIN_GAIN = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes to ``2n`` if feature <= threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, of_nodes: bool = False, node: int = 1) -> str:
        """Return a SQL expression for a row's leaf value, or for the leaf's node id if ``of_nodes`` is set."""
        if node not in self.splits:
            return str(node) if of_nodes else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold}, {self.sql(of_nodes, 2 * node)}, {self.sql(of_nodes, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    """A tree ensemble whose positive-class log-odds are ``base`` plus the sum of the tree outputs."""

    base: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *map(Tree.sql, self.trees)])})))"
        )


def train_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    trees: int = 16,
    max_depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit the boolean ``label`` of all ``examples`` using Newton steps on the logistic loss. Nulls are not allowed.

    Training stops early when a tree has no split. Single-class or empty input produces a constant model.
    """
    counts = stored(
        examples.groupBy(*features).agg(
            F.count("*").alias("rows"), F.count_if("label").alias("positives")
        )
    )
    num_rows, num_positives = (
        total or 0 for total in counts.agg(F.sum("rows"), F.sum("positives")).first()
    )
    model = BoostedTrees(
        math.log((num_positives + 1) / (num_rows - num_positives + 1)), []
    )
    for _ in range(trees):
        tree = _grow_tree(
            counts.withColumn("probability", model.probability()),
            features,
            max_depth,
            learning_rate,
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    counts: DataFrame, features: Sequence[str], max_depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    for level in range(max_depth):
        prev_num_splits = len(tree.splits)
        for node, histograms in _build_histograms(
            counts, tree, level, features
        ).items():
            if best_split := _find_best_split(histograms):
                feature, threshold, *children = best_split
                tree.splits[node] = features[feature], threshold
                for child, (gradient, hessian) in enumerate(children, 2 * node):
                    tree.values[child] = (
                        -learning_rate * gradient / (hessian + LEAF_PENALTY)
                    )
        if len(tree.splits) == prev_num_splits:
            break
    return tree


def _build_histograms(
    counts: DataFrame, tree: Tree, level: int, features: Sequence[str]
) -> dict[int, dict[int, list]]:
    """Return sorted (bin, gradient sum, Hessian sum) tuples for one tree level, keyed by node and feature index."""
    entries = counts.selectExpr(
        f"{tree.sql(of_nodes=True)} AS node",
        f"bigint({GRADIENT_SCALE} * (rows * probability - positives)) AS gradient",
        f"bigint({GRADIENT_SCALE} * rows * probability * (1 - probability)) AS curvature",
        f"posexplode(array({', '.join(f'`{name}`' for name in features)})) AS (feature, bin)",
    )
    sums = (
        entries.filter(f"node >= {1 << level}")
        .groupBy("node", "feature", "bin")
        .sum("gradient", "curvature")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, bin_id, gradient, hessian in sorted(sums.collect()):
        histograms[node][feature].append(
            (bin_id, gradient / GRADIENT_SCALE, hessian / GRADIENT_SCALE)
        )
    return histograms


def _find_best_split(histograms: dict[int, list]) -> tuple | None:
    """Return the feature, threshold and left/right sums of the highest-gain split, if any. Ties keep the first."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + LEAF_PENALTY) / 2

    best_split, best_gain = None, MIN_GAIN
    for feature, bins in histograms.items():
        parent = sum(gradient for _, gradient, _ in bins), sum(
            hessian for _, _, hessian in bins
        )
        left = 0.0, 0.0
        for (bin_id, gradient, hessian), (next_bin_id, _, _) in pairwise(bins):
            left = left[0] + gradient, left[1] + hessian
            right = parent[0] - left[0], parent[1] - left[1]
            if (
                gain := leaf_score(*left) + leaf_score(*right) - leaf_score(*parent)
            ) > best_gain:
                best_split = (feature, (bin_id + next_bin_id) // 2, left, right)
                best_gain = gain
    return best_split
