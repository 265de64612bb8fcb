"""A fitted tree ensemble bundled with the preprocessing and input schema used in training."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.models.boosting import LOGISTIC, SQUARED_ERROR, Booster, BoostParams
from modelmill.models.forest import Forest
from modelmill.models.preparation import ColumnTransform, TrainingData
from modelmill.sources.files import Folder
from modelmill.sources.frames import SchemaError, require_columns
from modelmill.sources.tables import Table

PREDICTION = "prediction"
_DESCRIPTION = "model.json"


@dataclass(frozen=True)
class Model:
    """Computes predictions and SHAP values from raw, unscaled features.

    ``transform`` and ``input_types`` are optional when the trees split directly on the raw features.
    """

    forest: Forest
    transform: ColumnTransform | None = None
    input_types: Mapping[str, str] | None = None
    objective: str = SQUARED_ERROR
    strict: bool = True

    @property
    def inputs(self) -> list[str]:
        return list(self.input_types or self.forest.features)

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column (a probability for logistic models). Rows a strict model cannot encode get null."""
        encoded_df, inputs, is_scorable = self._encode(df)
        score = self.forest.prediction(inputs)
        if self.objective == LOGISTIC:
            score = 1 / (1 + F.exp(-score))
        return encoded_df.select(
            *df.drop(output_col).columns, F.when(is_scorable, score).alias(output_col)
        )

    def scorable(self, df: DataFrame) -> DataFrame:
        """Return the rows that the model can score."""
        encoded_df, _, is_scorable = self._encode(df)
        return encoded_df.filter(is_scorable).select(df.columns)

    def staged_errors(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return partial error sums over the scorable rows after each boosting round."""
        encoded_df, inputs, is_scorable = self._encode(df)
        return self.forest.staged_errors(
            encoded_df.filter(is_scorable),
            label_col,
            inputs,
            self.objective == LOGISTIC,
        )

    def contributions(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        features: Sequence[str],
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return ``keep_cols``, a ``contributions`` array of (``feature``, ``shap_value``) and the ``prediction``.

        For a logistic model, SHAP values and predictions are in log-odds. Features not used in any split contribute 0,
        and unscorable rows are dropped. Computing SHAP values costs far more than a shuffle, so rows are first
        repartitioned evenly into ``num_partitions`` partitions, or rebalanced by adaptive query execution if unset.

        Explode the array with an outer generator such as ``inline_outer``. For non-outer generators, Spark adds a
        filter that computes the array a second time.
        """
        valid_df = self.scorable(df).select(
            *dict.fromkeys([*keep_cols, *features, *self.inputs])
        )
        encoded_df, inputs, _ = self._encode(
            valid_df.repartition(num_partitions)
            if num_partitions
            else valid_df.hint("rebalance")
        )
        ordered_inputs = {name: inputs.get(name, F.col(name)) for name in features}
        shap_values = self.forest.contributions(
            ordered_inputs, self.transform.roles.nominal if self.transform else ()
        )
        pairs = F.arrays_zip(
            F.lit(list(features)).alias("feature"), shap_values.alias("shap_value")
        )
        return encoded_df.select(
            *keep_cols,
            pairs.alias("contributions"),
            self.forest.prediction(inputs).alias(PREDICTION),
        )

    def explain(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        features: Sequence[str],
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return SHAP values in long format, with one row per input row and feature.

        An input row's SHAP values plus ``base_value`` sum to its prediction.
        """
        exploded = F.inline_outer("contributions")
        base_value = F.lit(self.forest.base_value).alias("base_value")
        return self.contributions(df, keep_cols, features, num_partitions).select(
            *keep_cols, exploded, base_value, PREDICTION
        )

    def save(self, folder: Folder) -> None:
        """Save the model. The metadata file is written last and commits the save by referencing the artifacts."""
        attempt_id = uuid.uuid4().hex
        Table(folder / attempt_id / "trees").create(self.forest.frame(folder.spark))
        if self.transform:
            self.transform.save(folder / attempt_id / "transform")
        metadata = {
            "input_types": self.input_types,
            "objective": self.objective,
            "strict": self.strict,
        }
        folder.create_json(
            _DESCRIPTION,
            {"parts": attempt_id, "has_transform": bool(self.transform), **metadata},
        )

    @staticmethod
    def is_stored(folder: Folder) -> bool:
        return (folder / _DESCRIPTION).exists()

    @classmethod
    def load(cls, folder: Folder) -> Model:
        metadata = folder.read_json(_DESCRIPTION)
        artifact_dir = folder / metadata.pop("parts")
        transform = (
            ColumnTransform.load(artifact_dir / "transform")
            if metadata.pop("has_transform")
            else None
        )
        return cls(
            Forest(Table(artifact_dir / "trees").read().toArrow()),
            transform,
            **metadata,
        )

    def _check(self, df: DataFrame) -> None:
        require_columns(df, self.inputs, "the table to score")
        actual_types = dict(df.dtypes)
        for name, expected in (self.input_types or {}).items():
            if (actual_types[name] == "string") != (expected == "string"):
                raise SchemaError(
                    f"the model was fitted with {name} as {expected}, but it is {actual_types[name]}"
                )

    def _encode(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column], Column]:
        self._check(df)
        if self.transform is None:
            return df, {name: F.col(name) for name in self.inputs}, F.lit(True)
        encoded_df, inputs = _tree_inputs(self.transform, df)
        is_scorable = F.lit(True)
        for name in self.transform.roles.text if self.strict else ():
            is_scorable &= inputs[name].isNotNull()
        return encoded_df, inputs, is_scorable


class Trainer:
    """Context manager that encodes and caches a training set once and fits models to it."""

    def __init__(self, data: TrainingData):
        self._data = data
        spec = data.spec
        roles = data.spec.columns
        dtypes = dict(data.training.dtypes)
        self._input_types = {name: dtypes[name] for name in roles.features}
        encoded_df, inputs = _tree_inputs(data.transform, data.training)
        train_df = encoded_df.select(
            *data.keys,
            roles.target,
            *(column.alias(name) for name, column in inputs.items()),
        )
        numeric = [name for name in inputs if name not in roles.nominal]
        self._booster = Booster(
            train_df,
            data.keys,
            roles.target,
            numeric,
            roles.nominal,
            spec.objective,
            spec.resolution,
        )

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *exc_info) -> None:
        self._booster.__exit__(*exc_info)

    def fit(
        self, params_by_name: Mapping[str, BoostParams]
    ) -> Iterator[tuple[str, Model]]:
        """Fit the named models in shared passes over the data, yielding each as soon as it finishes."""
        spec = self._data.spec
        for name, forest in self._booster.fit_together(params_by_name):
            yield name, Model(
                forest,
                self._data.transform,
                self._input_types,
                spec.objective,
                spec.strict,
            )


def fit_model(data: TrainingData, params: BoostParams) -> Model:
    with Trainer(data) as trainer:
        ((_, model),) = trainer.fit({data.spec.name: params})
    return model


def _tree_inputs(
    transform: ColumnTransform, df: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Encode the features, casting nominal indexes to strings so that the trees treat them as categorical.

    An equality split on a one-hot index is equivalent to a split on the corresponding indicator column.
    """
    encoded_df, inputs = transform.encode(df)
    return encoded_df, inputs | {
        name: inputs[name].cast("string") for name in transform.roles.nominal
    }
