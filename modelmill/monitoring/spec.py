"""Model monitor configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.dates import timestamp_ntz_lit, window_start
from modelmill.functions.metrics import ClassificationMetrics, RegressionMetrics
from modelmill.functions.numbers import finite_or_null
from modelmill.sources.frames import require_columns

WINDOW = "window_date"
VERSION = "version_name"
PAIR_KEYS = ("prediction_column", "actual_column")
REGRESSION = "regression"
CLASSIFICATION = "classification"


@dataclass(frozen=True)
class MonitorSpec:
    """Table and column configuration for a monitor.

    Rows are assigned to tumbling windows of ``window_days`` by their event ``time``, however late they arrive. With
    ``by_version``, metrics are computed separately for each model version. The ``drift_`` settings enable a second
    table that compares additional columns with the baseline.

    A monitor evaluates ``prediction`` against ``actual`` or, if given, each of ``predictions`` against the column at
    the same position in ``actuals``. Only the late-actuals stream does not support these lists.
    ``state_partitions`` applies to streaming monitors; see ``RefreshConfig``.
    """

    time: str
    ids: Sequence[str]
    actual: str
    prediction: str = "prediction"
    predictions: Sequence[str] = ()
    actuals: Sequence[str] = ()
    task: str = REGRESSION
    segments: Sequence[str] = ()
    window_days: int = 1
    refresh_minutes: int = 60
    state_partitions: int | None = None
    by_version: bool = True
    prediction_table: str = "predictions"
    baseline_table: str | None = None
    metrics_table: str = "monitor_metrics"
    drift_table: str = "monitor_drift"
    drift_numeric: Sequence[str] = ()
    drift_categorical: Sequence[str] = ()

    def __post_init__(self):
        if self.window_days < 1:
            raise ValueError("a window lasts at least one day")
        if self.refresh_minutes < 1:
            raise ValueError("refreshes are at least one minute apart")
        if self.task not in (REGRESSION, CLASSIFICATION):
            raise ValueError(
                f"the task is {REGRESSION} or {CLASSIFICATION}, not {self.task}"
            )
        if len(self.predictions) != len(self.actuals):
            raise ValueError(
                "predictions and actuals are paired by position, so the lists must be equally long"
            )

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """The distinct (prediction, actual) column pairs to evaluate."""
        return list(dict.fromkeys(zip(self.predictions, self.actuals))) or [
            (self.prediction, self.actual)
        ]

    @property
    def errors(self) -> RegressionMetrics:
        return (
            ClassificationMetrics if self.task == CLASSIFICATION else RegressionMetrics
        )(self.actual, self.prediction)

    @property
    def pair_errors(self) -> RegressionMetrics:
        """The ``errors`` metrics, configured for the output of ``by_pair``."""
        return replace(self.errors, actual="_actual", prediction="_prediction")

    def check(self, df: DataFrame, source_name: str = "the prediction table") -> None:
        monitored_columns = [
            *chain(*self.pairs),
            *self.segments,
            *self.drift_numeric,
            *self.drift_categorical,
        ]
        require_columns(
            df,
            [
                self.time,
                *self.ids,
                *monitored_columns,
                *([VERSION] if self.by_version else []),
            ],
            source_name,
        )

    def windowed(self, df: DataFrame) -> DataFrame:
        """Add ``window_date``, dropping rows with a null event time since they belong to no window."""
        event_time = F.col(self.time)
        return df.filter(event_time.isNotNull()).withColumn(
            WINDOW, window_start(event_time, self.window_days)
        )

    def by_pair(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per pair, with its column names and cleaned ``_prediction`` and ``_actual``.

        Non-finite values become null, as do classification actuals other than 0 and 1.
        """

        def build_pair_struct(prediction: str, actual: str) -> Column:
            actual_value = finite_or_null(F.col(actual).cast("double"))
            return F.struct(
                *(
                    F.lit(name).alias(key)
                    for key, name in zip(PAIR_KEYS, (prediction, actual))
                ),
                finite_or_null(F.col(prediction).cast("double")).alias("_prediction"),
                (
                    F.when(actual_value.isin(0.0, 1.0), actual_value)
                    if self.task == CLASSIFICATION
                    else actual_value
                ).alias("_actual"),
            )

        return df.select(
            "*", F.inline(F.array(*starmap(build_pair_struct, self.pairs)))
        )


def split_first_run(
    log: DataFrame, run_time_column: str = "scored_at"
) -> tuple[DataFrame, DataFrame]:
    """Split the log into the earliest scoring run, used as the baseline, and all later runs.

    The earliest timestamp is collected first so that the filter can be pushed down to the scan for file skipping.
    """
    first_run_time = timestamp_ntz_lit(log.agg(F.min(run_time_column)).first()[0])
    return log.filter(F.col(run_time_column) == first_run_time), log.filter(
        F.col(run_time_column) > first_run_time
    )
