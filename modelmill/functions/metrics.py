"""Model metrics as aggregate expressions, computed in a single pass for any batch or streaming grouping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelmill.functions.numbers import finite_or_null

# Maps each metric column to the name it is logged under in a run.
METRIC_NAMES = {
    "mae": "mean_absolute_error",
    "mape": "mean_absolute_percentage_error",
    "r2": "r2_score",
}

# Double-precision machine epsilon. Avoids division by zero in MAPE when the actual is zero.
MAPE_EPSILON = 2.0**-52


@dataclass(frozen=True)
class RegressionMetrics:
    """Compares predictions with actuals. A row is scored if it has a non-null actual and a finite prediction."""

    actual: str
    prediction: str

    @property
    def signed(self) -> Column:
        """Signed error (prediction minus actual); null for unscored rows."""
        return finite_or_null(F.col(self.prediction).cast("double")) - F.col(
            self.actual
        )

    @property
    def absolute(self) -> Column:
        return F.abs(self.signed)

    def counts(self) -> list[Column]:
        return [F.count("*").alias("n_rows"), F.count(self.signed).alias("n_scored")]

    def metrics(self) -> list[Column]:
        """Return ``mae``, ``mape`` (a fraction) and ``r2``. ``r2`` needs two rows and is 1 or 0 for constant actuals."""
        error = self.signed
        actual = F.when(error.isNotNull(), F.col(self.actual).cast("double"))
        mse = F.avg(error * error)
        r2 = (
            F.when(F.count(error) < 2, None)
            .when(F.min(actual) == F.max(actual), (mse == 0).cast("double"))
            .otherwise(1 - F.try_divide(mse, F.var_pop(actual)))
        )
        return [
            F.avg(F.abs(error)).alias("mae"),
            F.avg(F.abs(error) / F.greatest(F.abs(actual), F.lit(MAPE_EPSILON))).alias(
                "mape"
            ),
            r2.alias("r2"),
        ]

    def bias(self) -> Column:
        return F.avg(self.signed).alias("bias")


class ClassificationMetrics(RegressionMetrics):
    """Compares probabilities with labels. A row is scored if its label is 0 or 1 and its probability is finite."""

    @property
    def signed(self) -> Column:
        return F.when(F.col(self.actual).isin(0, 1), super().signed)

    def metrics(self) -> list[Column]:
        """Return ``log_loss`` and ``accuracy``, classifying probabilities above 0.5 as positive."""
        is_correct = (F.col(self.prediction) > 0.5) == (F.col(self.actual) == 1)
        log_loss = -F.log(F.greatest(1 - self.absolute, F.lit(MAPE_EPSILON)))
        row_metrics = {"log_loss": log_loss, "accuracy": is_correct.cast("double")}
        return [
            F.avg(F.when(self.signed.isNotNull(), value)).alias(name)
            for name, value in row_metrics.items()
        ]
