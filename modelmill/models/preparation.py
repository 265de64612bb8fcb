"""Dataset splitting, row validation and feature preprocessing for model training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from modelmill.functions.metrics import METRIC_NAMES
from modelmill.functions.numbers import finite_or_null
from modelmill.functions.rules import first_match
from modelmill.models.binning import DEFAULT_RESOLUTION, Resolution
from modelmill.models.boosting import LOGISTIC, SQUARED_ERROR
from modelmill.operators.encoding import MinMaxScaler, OneHotEncoder, ordinal_code
from modelmill.operators.split import (
    SPLIT,
    TRAIN,
    VALIDATION,
    check_validation_fraction,
    filter_split,
    assign_split_by_hash,
)
from modelmill.sources.files import Folder
from modelmill.sources.frames import SchemaError, require_columns

STATUS, OK = "status", "ok"


@dataclass(frozen=True)
class ColumnRoles:
    """A model's target and feature columns. ``ordinal`` maps each ordinal column to its categories, lowest first."""

    target: str
    features: Sequence[str]
    numeric: Sequence[str] = ()
    nominal: Sequence[str] = ()
    ordinal: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self):
        assigned_columns = [*self.numeric, *self.text]
        if len(set(assigned_columns)) < len(assigned_columns) or not set(
            assigned_columns
        ) <= set(self.features):
            raise ValueError(
                "every numeric, nominal and ordinal column must be a feature and have only one role"
            )
        if not self.features or self.target in self.features:
            raise ValueError(
                "a model needs features, and its target cannot be one of them"
            )

    @property
    def text(self) -> list[str]:
        return [*self.nominal, *self.ordinal]

    @property
    def passthrough(self) -> list[str]:
        """Features with no assigned role, which are passed to the model unchanged."""
        return [
            name for name in self.features if name not in (*self.numeric, *self.text)
        ]

    def check(self, df: DataFrame) -> None:
        require_columns(df, [*self.features, self.target], "the dataset")
        numeric_columns = [*self.numeric, *self.passthrough, self.target]
        invalid_columns = [
            name
            for name in numeric_columns
            if not isinstance(df.schema[name].dataType, NumericType | BooleanType)
        ]
        if invalid_columns:
            raise SchemaError(
                f"the columns {', '.join(invalid_columns)} must hold numbers"
            )


@dataclass(frozen=True)
class ModelSpec:
    """Model configuration: columns, objective, train/validation split and the metric used to compare versions.

    If ``strict`` is set, rows with a category that cannot be encoded are rejected. Otherwise it is treated as missing.
    """

    name: str
    experiment: str
    columns: ColumnRoles
    objective: str = SQUARED_ERROR
    strict: bool = True
    resolution: Resolution = DEFAULT_RESOLUTION
    validation_share: float = 0.2
    seed: int = 42
    metric: str = METRIC_NAMES["mape"]
    mode: str = "min"

    def __post_init__(self):
        check_validation_fraction(self.validation_share)
        if self.mode not in ("min", "max"):
            raise ValueError(f"a metric's mode is min or max, not {self.mode}")

    def side(self, keys: Sequence[str]) -> Column:
        return assign_split_by_hash(keys, self.validation_share, self.seed)

    def is_labelled(self) -> Column:
        label = F.col(self.columns.target).cast("double")
        return (
            label.isin(0.0, 1.0).eqNullSafe(True)
            if self.objective == LOGISTIC
            else finite_or_null(label).isNotNull()
        )

    def split(self, dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys, split assignment, features and target of the labelled rows."""
        self.columns.check(dataset)
        split_col = self.side(keys).alias(SPLIT)
        return dataset.filter(self.is_labelled()).select(
            *keys, split_col, *self.columns.features, self.columns.target
        )


@dataclass(frozen=True)
class ColumnTransform:
    """Scales numeric columns, one-hot encodes nominal columns and integer-encodes ordinal columns."""

    roles: ColumnRoles
    scaler: MinMaxScaler
    encoder: OneHotEncoder

    @classmethod
    def fit(cls, train_df: DataFrame, roles: ColumnRoles) -> ColumnTransform:
        return cls(
            roles,
            MinMaxScaler.fit(train_df, roles.numeric),
            OneHotEncoder.fit(train_df, roles.nominal),
        )

    def encode(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` with category indices joined on, and an encoding expression per feature to select from it.

        Nominal features are represented by their category index, which is equivalent to the full one-hot vector.
        """
        feature_exprs = {
            **{name: self.scaler.scaled(name) for name in self.roles.numeric},
            **{name: self.encoder.index(name) for name in self.roles.nominal},
            **{
                name: ordinal_code(F.col(name), order)
                for name, order in self.roles.ordinal.items()
            },
            **{name: F.col(name) for name in self.roles.passthrough},
        }
        return self.encoder.indexed(df), feature_exprs

    def matrix(
        self,
        df: DataFrame,
        leading_columns: Sequence[str] = (),
        trailing_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Build the feature matrix, ordered as scaled numeric, ``<column>_indicators``, ``<column>_code``, passthrough."""
        indexed_df, feature_exprs = self.encode(df)
        return indexed_df.select(
            *leading_columns,
            *(feature_exprs[name].alias(name) for name in self.roles.numeric),
            *(
                self.encoder.indicators(name).alias(f"{name}_indicators")
                for name in self.roles.nominal
            ),
            *(feature_exprs[name].alias(f"{name}_code") for name in self.roles.ordinal),
            *self.roles.passthrough,
            *trailing_columns,
        )

    def save(self, folder: Folder) -> None:
        self.scaler.save(folder)
        self.encoder.save(folder)
        folder.create_json("roles.json", asdict(self.roles))

    @classmethod
    def load(cls, folder: Folder) -> ColumnTransform:
        return cls(
            ColumnRoles(**folder.read_json("roles.json")),
            MinMaxScaler.load(folder),
            OneHotEncoder.load(folder),
        )


class TrainingData:
    """A split and validated dataset, with preprocessing fitted on its valid training rows.

    ``rows`` is the dataset with ``split`` and ``status`` columns added. The status is the first match among
    ``no_features``, ``no_label``, ``bad_<ordinal column>``, ``unseen_<nominal column>`` and ``ok``. The dataset is
    scanned several times, so it should be materialised or checkpointed.
    """

    def __init__(
        self, dataset: DataFrame, spec: ModelSpec, keys: Sequence[str], time_column: str
    ):
        roles = spec.columns
        roles.check(dataset)
        require_columns(dataset, [*keys, time_column], "the dataset")
        self.spec, self.keys = spec, list(keys)

        rejection_rules = [
            (F.col(time_column).isNull(), "no_features"),
            (~spec.is_labelled(), "no_label"),
        ]
        if spec.strict:
            for name, order in roles.ordinal.items():
                rejection_rules.append(
                    (ordinal_code(F.col(name), order).isNull(), f"bad_{name}")
                )
        self.rows = dataset.withColumns(
            {SPLIT: spec.side(keys), STATUS: first_match(rejection_rules, OK)}
        )
        self.training = filter_split(self.accepted, TRAIN)
        self.transform = ColumnTransform.fit(self.training, roles)

        if spec.strict:
            encoder = self.transform.encoder
            unseen_category_rules = [
                (encoder.index(name).isNull(), f"unseen_{name}")
                for name in roles.nominal
            ]
            status = first_match(
                [(F.col(STATUS) != OK, F.col(STATUS)), *unseen_category_rules], OK
            )
            self.rows = (
                encoder.indexed(self.rows)
                .withColumn(STATUS, status)
                .select(self.rows.columns)
            )

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.col(STATUS) == OK)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(F.col(STATUS) != OK)

    @property
    def validation(self) -> DataFrame:
        return filter_split(self.accepted, VALIDATION)
