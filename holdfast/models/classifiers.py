"""Candidate classifiers and the logistic regression hyperparameter grid."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

SEED = 42

# Default hyperparameter values for grid search.
REG_PARAMS = (0.0, 0.01, 0.1)
ELASTIC_NETS = (0.0, 0.5)
MAX_ITERS = (50, 100, 200)


@dataclass(frozen=True)
class LogisticSetting:
    """Logistic regression hyperparameters: regularization strength, L1 ratio and max iterations."""

    reg_param: float = 0.0
    elastic_net: float = 0.0
    max_iter: int = 100

    def __post_init__(self) -> None:
        if self.reg_param < 0 or not 0 <= self.elastic_net <= 1 or self.max_iter < 0:
            raise ValueError(f"not a valid logistic setting: {self}")

    def classifier(self) -> LogisticRegression:
        # The L1 ratio has no effect without regularization, so normalize it to 0 to let
        # equivalent fits be detected and reused.
        l1_ratio = self.elastic_net if self.reg_param else 0.0
        return LogisticRegression(
            regParam=self.reg_param, elasticNetParam=l1_ratio, maxIter=self.max_iter
        )


def logistic_grid(
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    max_iters: Sequence[int] = MAX_ITERS,
) -> tuple[LogisticSetting, ...]:
    """Return all hyperparameter combinations, with `max_iter` varying fastest."""
    return tuple(
        LogisticSetting(*params)
        for params in product(reg_params, elastic_nets, max_iters)
    )


DEFAULT_GRID = logistic_grid()


def logistic_regression() -> LogisticRegression:
    """Create an unregularized logistic regression with an intercept and at most 100 iterations."""
    return LogisticSetting().classifier()


def random_forest(seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=20, maxDepth=5, featureSubsetStrategy="sqrt", seed=seed
    )


def boosted_trees(seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, seed=seed)


CLASSIFIERS = {
    "logistic": logistic_regression,
    "forest": random_forest,
    "boosted": boosted_trees,
}


def standard_classifiers() -> dict[str, ProbabilisticClassifier]:
    """Create a new classifier for each model family, keyed by name."""
    return {name: factory() for name, factory in CLASSIFIERS.items()}


def get_model_family(model: Model) -> str:
    """Return a fitted model's family name in `CLASSIFIERS`, falling back to its class name."""
    families = {
        LogisticRegressionModel: "logistic",
        RandomForestClassificationModel: "forest",
        GBTClassificationModel: "boosted",
    }
    return families.get(type(model), type(model).__name__)
