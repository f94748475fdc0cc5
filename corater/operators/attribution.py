"""Global feature importance and per-prediction feature attribution for a saved tree model.

Predictions are decomposed into exact Shapley values (Lundberg et al., Nature Machine Intelligence, 2020).
A feature's contribution is the change in the expected prediction from conditioning on its value, averaged over all
orderings of the four features. A leaf's contribution depends only on which of its four bounds a row satisfies, so it
is precomputed for all sixteen cases and tasks only sum lookup table entries.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corater.functions.kernels import sum_leaf_credits
from corater.operators.profiles import FEATURES
from corater.operators.skew import skew_safe_join, repartition_evenly
from corater.operators.tree_model import BINS, RatingModel
from corater.sources.workspace import materialize

CONTRIBUTION_COLUMNS = [f"from_{name}" for name in FEATURES]


def explain_predictions(features_df: DataFrame, model_path: str) -> DataFrame:
    """Append ``base_value``, the ``CONTRIBUTION_COLUMNS`` and the ``model_prediction`` that they sum to."""
    model = RatingModel.load(features_df.sparkSession, model_path)
    leaves = (
        leaf
        for tree in range(model.forest.n_trees)
        for leaf in model.forest.leaves(tree, len(FEATURES))
    )
    leaf_values, lower, upper, share = map(np.array, zip(*leaves, strict=True))
    shapley_table = _build_shapley_table(leaf_values, share)

    def add_contributions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf[CONTRIBUTION_COLUMNS] = sum_leaf_credits(
                pdf.to_numpy(), lower, upper, shapley_table
            )
            yield pdf

    scored_df = materialize(model.score(features_df, keep_bins=True))
    schema = ", ".join(f"{name} double" for name in (*BINS, *CONTRIBUTION_COLUMNS))
    contributions_df = repartition_evenly(
        scored_df.select(*BINS).distinct()
    ).mapInPandas(add_contributions, schema)
    base_value = lit(model.forest.base + float(leaf_values @ share.prod(axis=1))).alias(
        "base_value"
    )
    return skew_safe_join(scored_df, contributions_df, BINS).select(
        *features_df.columns, base_value, *CONTRIBUTION_COLUMNS, "model_prediction"
    )


def compute_feature_gains(spark: SparkSession, model_path: str) -> dict[str, float]:
    """Return each feature's total gain: the reduction in the sum of squared training errors from its splits."""
    forest = RatingModel.load(spark, model_path).forest
    return {
        name: float(forest.reduction[forest.feature == index].sum())
        for index, name in enumerate(FEATURES)
    }


def _build_shapley_table(leaf_values: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Return Shapley contributions by ``[leaf, pattern, feature]``, where a pattern is the set of bounds a row meets."""
    n_features = share.shape[1]
    subsets = np.array(
        [bits[::-1] for bits in product((False, True), repeat=n_features)]
    )
    table = np.zeros((len(leaf_values), len(subsets), n_features))
    for coalition in subsets:
        expected = leaf_values[:, None] * np.where(
            coalition, subsets[None, :, :], share[:, None, :]
        ).prod(axis=2)
        for feature, in_coalition in enumerate(coalition):
            n_others = int(coalition.sum()) - int(in_coalition)
            weight = 1 / (n_features * math.comb(n_features - 1, n_others))
            table[:, :, feature] += (weight if in_coalition else -weight) * expected
    return table
