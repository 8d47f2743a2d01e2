"""Linear models on unscaled features, with an unregularized intercept."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.functions.numbers import sigmoid, softplus
from clipwise.models.base import MissingLabelError, kept_for_passes
from clipwise.models.calibration import fit_sigmoids
from clipwise.models.least_squares import solve_least_squares
from clipwise.models.newton import Objective, minimise
from clipwise.models.packing import pack, unpack
from clipwise.operators.tables import column
from clipwise.schemas import DOUBLE, FEATURES, TEXT, layout
from clipwise.session import create_local_dataframe

# Approximate the hinge loss with progressively less smoothing. Each fit is warm-started from the
# previous one and uses a tolerance proportional to its smoothing.
_HINGE_SMOOTHING_SCHEDULE = (1.0, 0.2, 0.04, 0.008, 0.0016, 0.00032)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights on the original feature scale and its training ``objective``.

    ``link`` holds the slope and intercept of the sigmoid that maps a margin to a probability.
    If it is empty, the raw margin is the score.
    """

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    link: tuple[float, ...] = ()
    objective: float = math.nan

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        terms = (
            column(name) * w
            for name, w in zip(self.features, self.weights, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the score as a native column expression, which also works on streaming DataFrames."""
        if not self.link:
            return df.withColumn(output_col, self.margin())
        slope, intercept = self.link
        return df.withColumn(output_col, sigmoid(self.margin() * slope + intercept))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return a ``term``, ``weight``, ``objective`` row for each feature and the intercept."""
        terms = zip(
            (*self.features, "intercept"), (*self.weights, self.intercept), strict=True
        )
        return create_local_dataframe(
            spark,
            [(term, weight, self.objective) for term, weight in terms],
            layout(term=TEXT, weight=DOUBLE, objective=DOUBLE),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting any existing one."""
        spark.range(1, numPartitions=1).select(
            F.lit(list(self.features)).alias("features"),
            F.lit(list(self.weights)).alias("weights"),
            F.lit(self.intercept).alias("intercept"),
            F.lit(list(self.link)).cast("array<double>").alias("link"),
            F.lit(self.objective).alias("objective"),
        ).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        features, weights, intercept, link, objective = spark.read.parquet(path).first()
        return cls(tuple(features), tuple(weights), intercept, tuple(link), objective)


def fit_logistic(
    train: DataFrame, features: Sequence[str] = FEATURES, cost: float = 2.0
) -> LinearModel:
    """Fit logistic regression by minimizing ``||w||^2 / 2 + cost * sum(log loss)``."""
    with _cache_packed_blocks(train, features) as (packed_df, df):
        coefficients = minimise(
            packed_df, Objective(cost), _initial_log_odds_params(df)
        )
        model = _model_from_array(features, coefficients, link=(1.0, 0.0))
        return _with_objective(
            model, df, cost * F.sum(softplus(-_signed_margin(model))), l2=0.5
        )


def fit_svm(
    train: DataFrame, features: Sequence[str] = FEATURES, cost: float = 0.8
) -> LinearModel:
    """Fit a linear SVM by minimizing ``||w||^2 / 2 + cost * sum(hinge loss)``.

    Probabilities are calibrated by fitting a sigmoid to the training margins (Platt scaling).
    """
    with _cache_packed_blocks(train, features) as (packed_df, df):
        coefficients = _initial_log_odds_params(df)
        for smoothing in _HINGE_SMOOTHING_SCHEDULE:
            coefficients = minimise(
                packed_df, Objective(cost, 1.0, smoothing), coefficients, smoothing / 30
            )
        model = _model_from_array(features, coefficients)
        link = fit_sigmoids(model.score(df)).first()
        hinge = F.greatest(1 - _signed_margin(model), F.lit(0.0))
        model = replace(model, link=(link.slope, link.intercept))
        return _with_objective(model, df, cost * F.sum(hinge), l2=0.5)


def fit_ridge(
    train: DataFrame, features: Sequence[str] = FEATURES, alpha: float = 1.0
) -> LinearModel:
    """Fit ridge regression by minimizing ``sum(squared error) + alpha * ||w||^2``."""
    model = _model_from_array(
        features, solve_least_squares(train, features, 0.0, alpha, summed=True)
    )
    return _with_objective(model, train, F.sum(_squared_error(model)), l2=alpha)


def fit_elastic_net(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    alpha: float = 0.001,
    l1_share: float = 0.5,
) -> LinearModel:
    """Fit an elastic net by minimizing ``MSE / 2 + alpha * penalty``.

    The penalty is ``l1_share * ||w||_1 + (1 - l1_share) * ||w||^2 / 2``.
    """
    l1, l2 = alpha * l1_share, alpha * (1 - l1_share)
    model = _model_from_array(features, solve_least_squares(train, features, l1, l2))
    return _with_objective(
        model, train, F.avg(_squared_error(model)) / 2, l1=l1, l2=l2 / 2
    )


def fit_lasso(
    train: DataFrame, features: Sequence[str] = FEATURES, alpha: float = 0.001
) -> LinearModel:
    """Fit lasso regression by minimizing ``MSE / 2 + alpha * ||w||_1``."""
    return fit_elastic_net(train, features, alpha, l1_share=1.0)


@contextmanager
def _cache_packed_blocks(
    train: DataFrame, features: Sequence[str]
) -> Iterator[tuple[DataFrame, ...]]:
    """Cache the features and label as blocks of doubles; yield the blocks and an unpacked view."""
    numeric_df = train.select(
        *(column(name).cast("double") for name in (*features, "label"))
    )
    with kept_for_passes(pack(numeric_df)) as packed_df:
        yield packed_df, packed_df.mapInArrow(unpack, numeric_df.schema)


def _initial_log_odds_params(df: DataFrame) -> np.ndarray:
    positive_rate = df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        raise MissingLabelError("a classifier needs training rows of both labels")
    return np.append(
        np.zeros(len(df.columns) - 1), math.log(positive_rate / (1 - positive_rate))
    )


def _model_from_array(
    features: Sequence[str], coefficients: np.ndarray, link: tuple = ()
) -> LinearModel:
    *weights, intercept = coefficients.tolist()
    return LinearModel(tuple(features), tuple(weights), intercept, link)


def _signed_margin(model: LinearModel) -> Column:
    return (2 * F.col("label") - 1) * model.margin()


def _squared_error(model: LinearModel) -> Column:
    return F.pow(F.col("label") - model.margin(), 2)


def _with_objective(
    model: LinearModel, df: DataFrame, loss: Column, l1: float = 0.0, l2: float = 0.0
) -> LinearModel:
    penalty = sum(l1 * abs(weight) + l2 * weight**2 for weight in model.weights)
    return replace(model, objective=df.agg(loss).first()[0] + penalty)
