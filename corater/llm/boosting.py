"""Gradient-boosted trees for yes-or-no labels, trained and applied with SQL alone.

Each level of a tree takes one aggregation, which sums the gradients of the logistic loss by node, feature and value
(Friedman, 2001; second-order gains as in Chen and Guestrin, KDD 2016). Features are small whole numbers, so these
sums are a few thousand rows however many rows are labelled. The finished model is one arithmetic expression.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from corater.sources.workspace import materialize

N_TREES = 10
MAX_DEPTH = 3
LEARNING_RATE = 0.6
L2_PENALTY = 1.0
MIN_GAIN = 1e-3
# Newton steps overshoot in a leaf whose label is rare, so a leaf moves the log-odds by this much at most.
MAX_STEP = 4.0


class _Sums(NamedTuple):
    residual: float = 0.0
    curvature: float = 0.0

    def plus(self, other: "_Sums", sign: int = 1) -> "_Sums":
        return _Sums(
            self.residual + sign * other.residual,
            self.curvature + sign * other.curvature,
        )

    def step(self) -> float:
        return max(
            -MAX_STEP, min(MAX_STEP, self.residual / (self.curvature + L2_PENALTY))
        )

    def gain(self) -> float:
        return self.residual**2 / (self.curvature + L2_PENALTY)


@dataclass
class Tree:
    """Node ``i`` is a leaf, or sends rows with ``feature <= limit`` to node ``2i`` and the others to ``2i + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, of_leaf: Callable[[int], str], node: int = 1) -> str:
        """An expression that gives ``of_leaf`` of the leaf that a row falls in."""
        if node not in self.splits:
            return of_leaf(node)
        feature, limit = self.splits[node]
        return f"IF(`{feature}` <= {limit}, {self.sql(of_leaf, 2 * node)}, {self.sql(of_leaf, 2 * node + 1)})"

    def value(self) -> Column:
        """What this tree adds to a row's log-odds."""
        return expr(self.sql(lambda leaf: f"{self.values[leaf]:.6f}D"))


@dataclass(frozen=True)
class BoostedTrees:
    """A starting value for the log-odds, and the trees that correct it."""

    start: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        n_trees: int = N_TREES,
        max_depth: int = MAX_DEPTH,
        learning_rate: float = LEARNING_RATE,
    ) -> "BoostedTrees":
        """Learn the boolean ``label`` from all rows. With no rows, every probability is one half."""
        cells = materialize(
            rows.groupBy(*features).agg(
                count(label).alias("_n"), count_if(label).alias("_yes")
            )
        )
        n, yes = cells.agg(zeroifnull(F.sum("_n")), zeroifnull(F.sum("_yes"))).first()
        model = cls(math.log((yes + 0.5) / (n - yes + 0.5)))
        for _ in range(n_trees):
            tree, depth = Tree(), 0
            while depth < max_depth and _split_leaves(
                tree, depth, cells, features, model.probability(), learning_rate
            ):
                depth += 1
            if not tree.splits:
                break
            model = cls(model.start, (*model.trees, tree))
        return model

    def probability(self) -> Column:
        """The probability of yes, from the feature columns of a row."""
        return 1 / (
            1 + exp(-sum((tree.value() for tree in self.trees), lit(self.start)))
        )


def _split_leaves(
    tree: Tree,
    depth: int,
    cells: DataFrame,
    features: Sequence[str],
    so_far: Column,
    rate: float,
) -> bool:
    """Split the leaves at ``depth`` that gain by it, and tell whether any did."""
    n, p = col("_n"), col("_p")
    sums = (
        cells.withColumns({"_p": so_far, "_node": expr(tree.sql(str))})
        .where(col("_node") >= 2**depth)
        .select(
            "_node",
            "_n",
            "_yes",
            "_p",
            posexplode(array(*features)).alias("_feature", "_value"),
        )
        .groupBy("_node", "_feature", "_value")
        .agg(F.sum(col("_yes") - n * p), F.sum(n * p * (1 - p)))
    )
    histograms = defaultdict(dict)
    for node, feature, value, *gradients in sorted(sums.collect()):
        histograms[node, features[feature]][value] = _Sums(*gradients)

    best_gains: dict[int, float] = {}
    for (node, feature), histogram in histograms.items():
        whole = _Sums(*map(math.fsum, zip(*histogram.values(), strict=True)))
        low = _Sums()
        for limit in list(histogram)[:-1]:
            low = low.plus(histogram[limit])
            high = whole.plus(low, -1)
            gain = low.gain() + high.gain() - whole.gain()
            # A tie goes to the first split, whatever rounding the order of the rows has caused.
            if gain > best_gains.get(node, MIN_GAIN) * (1 + 1e-6):
                best_gains[node], tree.splits[node] = gain, (feature, limit)
                tree.values |= {
                    2 * node: rate * low.step(),
                    2 * node + 1: rate * high.step(),
                }
    return bool(best_gains)
