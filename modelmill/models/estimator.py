"""Gradient-boosted trees as a ``pyspark.ml`` estimator, for use in a ``Pipeline`` or with ``pyspark.ml.tuning``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, fields
from typing import Any

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from modelmill.models.boosting import SQUARED_ERROR, Booster, BoostParams
from modelmill.models.model import Model
from modelmill.session import checkpoint_dataframe
from modelmill.sources.files import Folder
from modelmill.sources.frames import require_columns


class _BoostedTreesParams(
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "the columns that identify a row",
        TypeConverters.toListString,
    )
    objective = Param(
        Params._dummy(),
        "objective",
        "squared_error or logistic",
        TypeConverters.toString,
    )
    max_depth = Param(
        Params._dummy(), "max_depth", "the most tests on a path", TypeConverters.toInt
    )
    eta = Param(
        Params._dummy(),
        "eta",
        "the factor that shrinks every leaf",
        TypeConverters.toFloat,
    )
    n_estimators = Param(
        Params._dummy(), "n_estimators", "the number of trees", TypeConverters.toInt
    )
    subsample = Param(
        Params._dummy(),
        "subsample",
        "each tree's share of the rows",
        TypeConverters.toFloat,
    )
    reg_lambda = Param(
        Params._dummy(),
        "reg_lambda",
        "the L2 penalty on leaf values",
        TypeConverters.toFloat,
    )
    random_state = Param(
        Params._dummy(),
        "random_state",
        "the seed of the subsamples",
        TypeConverters.toInt,
    )
    min_child_weight = Param(
        Params._dummy(),
        "min_child_weight",
        "the fewest rows in a leaf",
        TypeConverters.toFloat,
    )
    gamma = Param(
        Params._dummy(), "gamma", "the least gain of a split", TypeConverters.toFloat
    )
    reg_alpha = Param(
        Params._dummy(),
        "reg_alpha",
        "the L1 penalty on leaf values",
        TypeConverters.toFloat,
    )
    colsample_bytree = Param(
        Params._dummy(),
        "colsample_bytree",
        "each tree's share of inputs",
        TypeConverters.toFloat,
    )

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(objective=SQUARED_ERROR, **asdict(BoostParams()))
        self._set(**kwargs)


class BoostedTrees(_BoostedTreesParams, ml.Estimator):
    """Estimator that trains directly on ``inputCols``, with no ``VectorAssembler`` or ``Imputer`` required.

    String columns are treated as categorical, and nulls are handled natively.
    """

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping]
    ) -> Iterator[tuple[int, BoostedTreesModel]]:
        """Fit one model per param map. Models with the same columns and objective share passes over the data."""
        groups = defaultdict(dict)
        for index, params in enumerate(paramMaps):
            trial = self.copy(params)
            groups[trial._problem()][index] = trial
        return iter(
            [
                result
                for config, trials in groups.items()
                for result in _fit_group(dataset, trials, *config)
            ]
        )

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        ((_, model),) = self.fitMultiple(dataset, [{}])
        return model

    def _problem(self) -> tuple:
        keys = self.getOrDefault(self.keyCols)
        objective = self.getOrDefault(self.objective)
        return tuple(keys), tuple(self.getInputCols()), self.getLabelCol(), objective

    def _boost_params(self) -> BoostParams:
        return BoostParams(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(BoostParams)
            }
        )


class BoostedTreesModel(_BoostedTreesParams, ml.Model):
    """Transformer that adds ``predictionCol``. Use ``fitted`` to explain predictions or to register the model."""

    def __init__(self, fitted: Model | None = None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.predict(dataset, self.getPredictionCol())


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(Folder(self.sparkSession, path) / "fitted")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        stage = super().load(path)
        stage.fitted = Model.load(Folder(self.sparkSession, path) / "fitted")
        return stage


def _fit_group(
    dataset: DataFrame,
    trials: Mapping[int, BoostedTrees],
    keys: Sequence[str],
    inputs: Sequence[str],
    label_col: str,
    objective: str,
) -> Iterator[tuple[int, BoostedTreesModel]]:
    columns = list(dict.fromkeys([*keys, *inputs, label_col]))
    require_columns(dataset, columns, "the training table")
    input_types = {
        name: dataset.schema[name].dataType.simpleString() for name in inputs
    }
    categorical = [name for name in inputs if input_types[name] == "string"]
    numeric = [name for name in inputs if name not in categorical]
    params_by_trial = {
        str(index): trial._boost_params() for index, trial in trials.items()
    }
    with Booster(
        checkpoint_dataframe(dataset.select(columns)),
        keys,
        label_col,
        numeric,
        categorical,
        objective,
    ) as booster:
        for name, forest in booster.fit_together(params_by_trial):
            stage = BoostedTreesModel(
                Model(forest, input_types=input_types, objective=objective)
            )
            trial = trials[int(name)]
            yield int(name), trial._copyValues(stage._resetUid(trial.uid))
