"""Which categorical values drive a numeric target, by gradient-boosted regression trees."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.execution import create_local_df, materialize
from tillhouse.operators.encoding import IndicatorEncoder
from tillhouse.operators.ranking import add_row_numbers


@dataclass(frozen=True)
class Boosting:
    """Trees are added until one lowers the remaining error by less than the share ``min_gain``, or ``max_trees``.

    Each tree adds ``learning_rate`` times what it predicts of the residual. Reaching ``max_trees`` gives a
    ``RuntimeWarning``, as further trees might still have shifted the importances.
    """

    max_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.6
    min_gain: float = 0.002


def feature_importance(
    rows: DataFrame,
    attributes: Sequence[str],
    target: str,
    seed: int,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Per indicator ``feature``: its share of the model's gain (``importance``) and its ``list_rank``.

    ``baseline_rmse`` is the error of predicting the mean and ``model_rmse`` that of the model, both over the
    rows with a target. Rows with equal attributes are trained on as one weighted row with their mean target,
    which gives the same trees under squared loss.
    """
    variance = F.when(F.min(target) < F.max(target), F.var_pop(target)).otherwise(0.0)
    figures = [
        F.count(target).alias("weight"),
        F.avg(target).alias("label"),
        variance.alias("variance"),
    ]
    groups = materialize(rows.groupBy(*attributes).agg(*figures))
    indicators = IndicatorEncoder(groups, attributes)
    known = groups.filter("weight > 0")
    mean, within_groups, varies = known.selectExpr(
        "sum(weight * label) / sum(weight)",
        "sum(weight * variance) / sum(weight)",
        "max(label) - min(label) > 1e-9 * max(abs(label))",
    ).first()

    gains, errors = np.zeros(indicators.count), (0.0, 0.0)
    if varies:
        centred = _with_feature_vectors(known, indicators).withColumn(
            "label", F.col("label") - mean
        )
        gains, errors = _fit_gradient_boosting(centred, seed, boosting)
    shares = (gains / (gains.sum() or 1)).round(12)
    used = zip(
        np.flatnonzero(shares).tolist(), shares[shares != 0].tolist(), strict=True
    )
    rated = indicators.features().join(
        create_local_df(rows.sparkSession, used, "index int, share double"),
        "index",
        "left",
    )
    ranked = add_row_numbers(
        rated.fillna({"share": 0.0}), [F.desc("share"), "feature"], "place"
    )
    baseline, model = (
        None if within_groups is None else math.sqrt(within_groups + error)
        for error in errors
    )
    return ranked.selectExpr(
        "feature", "share AS importance", "int(place) AS list_rank"
    ).withColumns(
        {
            "baseline_rmse": F.lit(baseline).cast("double"),
            "model_rmse": F.lit(model).cast("double"),
        }
    )


def _fit_gradient_boosting(
    centred: DataFrame, seed: int, boosting: Boosting
) -> tuple[np.ndarray, tuple[float, float]]:
    """How much each feature lowers the mean squared error, and that error before and after boosting."""
    untrained = centred.selectExpr("sum(weight * label * label) / sum(weight)").first()[
        0
    ]
    scaled = materialize(
        centred.withColumn("label", F.col("label") / math.sqrt(untrained))
    )
    learner = GBTRegressor(
        weightCol="weight",
        seed=seed,
        maxIter=boosting.max_trees,
        maxDepth=boosting.max_depth,
        # MLlib fits each tree to twice the residual.
        stepSize=boosting.learning_rate / 2,
        validationIndicatorCol="judging",
        validationTol=boosting.min_gain,
    )
    # MLlib measures the gain only on rows that it doesn't learn from, so every row takes both parts.
    model = learner.fit(scaled.withColumn("judging", F.explode(F.lit([False, True]))))
    if model.getNumTrees == boosting.max_trees:
        warnings.warn(
            f"Boosting was still gaining after {boosting.max_trees} trees; raise max_trees.",
            RuntimeWarning,
        )
    errors = untrained * np.minimum.accumulate(
        [1, *model.evaluateEachIteration(scaled, "squared")]
    )
    gains = sum(
        gain * tree.featureImportances.toArray()
        for gain, tree in zip(-np.diff(errors), model.trees)
    )
    return gains, (errors[0], errors[-1])


def _with_feature_vectors(groups: DataFrame, indicators: IndicatorEncoder) -> DataFrame:
    """Sparse vectors marked as binary, so that MLlib doesn't sample for split points and miss rare values."""
    encoded = indicators.encode(groups, "indexes").withColumn(
        "indices", F.array_remove("indexes", -1)
    )
    # No SQL function makes a sparse vector, but the JSON reader fills one from its stored fields.
    fields = f"struct(0 AS type, {indicators.count} AS size, indices, array_repeat(1D, size(indices)) AS values)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({fields} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    binary = {
        "attrs": {"binary": [{"idx": index} for index in range(indicators.count)]},
        "num_attrs": indicators.count,
    }
    return encoded.select(
        parsed["vector"].alias("features", metadata={"ml_attr": binary}),
        "label",
        "weight",
    )
