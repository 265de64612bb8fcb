"""Random search over boosting hyperparameters (Bergstra and Bengio, 2012)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import get_type_hints

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.functions.draws import choice
from modelmill.models.boosting import BoostParams
from modelmill.models.model import Model, Trainer
from modelmill.models.preparation import TrainingData
from modelmill.sources.frames import literal_frame

PARAMETER_TYPES = get_type_hints(BoostParams)

_MAX_CONCURRENT_CALLBACKS = 3


@dataclass(frozen=True)
class SearchSpace:
    """Candidate values for each hyperparameter. Unlisted hyperparameters keep their defaults."""

    trials: int = 10
    choices: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_params := [
            name for name in self.choices if name not in PARAMETER_TYPES
        ]:
            raise ValueError(
                f"unknown parameters {', '.join(unknown_params)}; known are {', '.join(PARAMETER_TYPES)}"
            )
        if self.trials < 1 or not all(self.choices.values()):
            raise ValueError(
                "a search needs at least one trial and one value for each parameter"
            )
        for name, values in self.choices.items():
            for value in values:
                BoostParams(**{name: value})

    def draw(self, models_df: DataFrame, seed: int) -> DataFrame:
        """Sample hyperparameters per ``model_name`` and trial. They depend only on the seed, name and trial number."""
        trial_col = F.explode(F.sequence(F.lit(1), F.lit(self.trials))).alias("trial")
        keys = ["model_name", "trial"]
        param_exprs = (
            choice(
                [PARAMETER_TYPES[name](value) for value in values], seed, name, keys
            ).alias(name)
            for name, values in self.choices.items()
        )
        return (
            models_df.select("model_name")
            .distinct()
            .select("model_name", trial_col)
            .select(*keys, *param_exprs)
        )

    def plan(
        self, spark: SparkSession, model_name: str, seed: int
    ) -> dict[int, BoostParams]:
        """Return the sampled hyperparameters for one model, keyed by trial number."""
        trial_rows = self.draw(
            literal_frame(spark, [(model_name,)], "model_name string"), seed
        ).collect()
        return {
            row.trial: BoostParams(**{name: row[name] for name in self.choices})
            for row in sorted(trial_rows)
        }


def fit_trials(
    data: TrainingData,
    trials: Mapping[str, BoostParams],
    callback: Callable[[str, Model], None],
) -> None:
    """Fit all trials in shared data passes, running ``callback`` on each finished model while the rest keep training."""
    if not trials:
        return
    thread_target = inheritable_thread_target(data.rows.sparkSession)(callback)
    with Trainer(data) as trainer, ThreadPoolExecutor(
        _MAX_CONCURRENT_CALLBACKS
    ) as pool:
        futures = [
            pool.submit(thread_target, name, model)
            for name, model in trainer.fit(trials)
        ]
    for future in futures:
        future.result()
