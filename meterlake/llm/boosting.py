"""Gradient-boosted trees for binary classification, trained with DataFrame aggregations and scored in SQL.

Features are binned, and examples with identical bins are aggregated into one weighted cell. Each tree level then takes
one aggregation over the cells, and only a histogram by node, feature and bin is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from meterlake.workspace import materialize

CELLS_PER_TASK = 200_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; a split's gain must exceed ``min_gain``."""

    n_trees: int = 10
    depth: int = 3
    n_bins: int = 16
    rate: float = 0.6
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at 1. Node ``n`` routes a row to ``2n`` if feature <= threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf id if ``leaf_values`` is omitted."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    """A tree ensemble whose log-odds are ``base`` plus one leaf value from each tree."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, reading each feature from the column of the same name."""
        margin = " + ".join(
            [f"{self.base!r}D", *[tree.sql(tree.values) for tree in self.trees]]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees by minimising log loss over all examples with Newton steps. Features must be finite numbers."""
    cells = _bin_examples(examples, features, label, config.n_bins)
    n_cells, n_positive, n_total = cells.agg(
        count("*"), F.sum("_yes"), F.sum("_all")
    ).first()
    model = BoostedTrees(
        math.log((n_positive + 1) / (n_total - n_positive + 1)) if n_cells else 0.0
    )
    for _ in range(config.n_trees if n_cells else 0):
        predictions = cells.coalesce(math.ceil(n_cells / CELLS_PER_TASK)).withColumn(
            "_p", model.probability()
        )
        gradients = predictions.selectExpr(
            "*", "_yes - _all * _p AS _pull", "_all * _p * (1 - _p) AS _weight"
        )
        model.trees.append(_grow_tree(gradients, features, config))
    return model


def _bin_examples(
    examples: DataFrame, features: Sequence[str], label: str, n_bins: int
) -> DataFrame:
    """Count examples per combination of quantile bins. Each bin is keyed by its upper edge, infinity for the last."""
    probabilities = [i / n_bins for i in range(n_bins)]
    quantiles = examples.agg(
        *[
            percentile_approx(col(name).cast("double"), probabilities)
            for name in features
        ]
    ).first()

    def bucketize(name: str, edges: list[float] | None) -> Column:
        cases = " ".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        )
        return expr(f"CASE {cases} ELSE double('inf') END").alias(name)

    binned = examples.groupBy(*map(bucketize, features, quantiles))
    return materialize(
        binned.agg(count_if(label).alias("_yes"), count("*").alias("_all"))
    )


def _grow_tree(
    gradients: DataFrame, features: Sequence[str], config: BoostingConfig
) -> Tree:
    tree = Tree()
    stack_args = ", ".join(f"'{name}', `{name}`" for name in features)
    unpivot_expr = f"stack({len(features)}, {stack_args}) AS (feature, edge)"
    for level in range(config.depth):
        histograms = defaultdict(lambda: defaultdict(list))
        bin_stats = (
            gradients.selectExpr(
                f"{tree.sql()} AS node", "_pull", "_weight", unpivot_expr
            )
            .groupBy("node", "feature", "edge")
            .agg(F.sum("_pull").alias("pull"), F.sum("_weight").alias("weight"))
            .collect()
        )
        for row in sorted(bin_stats):
            if row.node >= 2**level:
                histograms[row.node][row.feature].append(row)
        if not any(
            [
                _split_node(tree, node, by_feature, config)
                for node, by_feature in histograms.items()
            ]
        ):
            break
    return tree


def _split_node(
    tree: Tree, node: int, histograms: dict[str, list[Row]], config: BoostingConfig
) -> bool:
    """Set a leaf's value and apply its best split if the gain exceeds ``min_gain``. Ties go to the first feature."""

    def leaf_value(neg_gradient: float, hessian: float) -> float:
        return neg_gradient / (hessian + config.ridge)

    best_gain = config.min_gain
    for feature, bins in histograms.items():
        *left_sums, total = zip(
            accumulate(row.pull for row in bins), accumulate(row.weight for row in bins)
        )
        tree.values[node] = config.rate * leaf_value(*total)
        for row, left in zip(bins, left_sums):
            right = total[0] - left[0], total[1] - left[1]
            gain = (
                left[0] * leaf_value(*left)
                + right[0] * leaf_value(*right)
                - total[0] * leaf_value(*total)
            ) / 2
            if gain > best_gain * (1 + 1e-9):
                best_gain, tree.splits[node] = gain, (feature, row.edge)
                tree.values |= {
                    2 * node: config.rate * leaf_value(*left),
                    2 * node + 1: config.rate * leaf_value(*right),
                }
    return node in tree.splits
