"""Linear models fitted with MLlib and scored with plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# Just enough regularisation to keep the fit solvable with constant or collinear features.
RIDGE_PENALTY = 1e-3

Terms = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named term. ``scale`` is a survival model's scale parameter."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    scale: float | None = None

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, terms: Terms
    ) -> "LinearModel":
        """Fit the estimator on ``examples``, which must contain the label columns it expects."""
        features = array_to_vector(
            array(*(term.cast("double") for term in terms.values()))
        )
        fitted: Model = estimator.fit(examples.withColumn("features", features))
        weights = dict(
            zip(terms, map(float, fitted.coefficients.toArray()), strict=True)
        )
        return cls(fitted.intercept, weights)

    def predict(self, terms: Terms) -> Column:
        weighted_terms = (terms[name] * weight for name, weight in self.weights.items())
        return sum(weighted_terms, lit(self.intercept))
