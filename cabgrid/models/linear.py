"""Linear models over SQL expressions, fitted with Spark ML and evaluated as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.functions.numbers import double_sql

# Minimal L2 regularisation to handle collinear features, such as a full set of indicator variables.
RIDGE = 1e-5


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and coefficients keyed by each feature's SQL expression."""

    intercept: float = 0.0
    coefficients: dict[str, float] = field(default_factory=dict)

    @property
    def sql(self) -> str:
        """SQL expression for the model's prediction."""
        terms = [
            f"{double_sql(coef)} * ({feature})"
            for feature, coef in self.coefficients.items()
        ]
        return f"({' + '.join([double_sql(self.intercept), *terms])})"


def fit_linear(
    df: DataFrame, label: str, features: Sequence[str], weight: str
) -> LinearModel:
    """Fit weighted least squares on a non-empty `df`. `label`, `features` and `weight` are SQL expressions."""
    training_data = df.select(
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
        expr(f"{label} AS label"),
        expr(f"{weight} AS weight"),
    )
    model = LinearRegression(weightCol="weight", solver="normal", regParam=RIDGE).fit(
        training_data
    )
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
