"""Persistent storage for the model registry: runs, models, promotions and tags."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelmill.functions.dates import timestamp_ntz_lit, utc_now
from modelmill.models.forest import load_forests
from modelmill.models.model import Model
from modelmill.operators.ordered import with_row_number
from modelmill.registry.promotions import default_versions
from modelmill.registry.runs import best_versions
from modelmill.sources.files import Folder
from modelmill.sources.frames import literal_frame
from modelmill.sources.inputs import source_path
from modelmill.sources.schemas import SCHEMAS
from modelmill.sources.tables import Table

LIVE_TAG = "live_model_version"

_RUNS = "model_runs"
_PROMOTIONS = "model_promotions"
_TREES = "model_trees"
_TAGS = "model_tags"
_MODEL_PREFIX = "model-"
_VERSION_PREFIX = "version-"
_SCHEMAS = SCHEMAS | {_TAGS: "model_name string, tag_name string, version_name string"}


class Run(NamedTuple):
    version: str
    params: Mapping[str, Any]
    metrics: dict[str, float | None]


class Registry:
    """Model registry. Each version's model is either saved with its preprocessing or imported as plain trees."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def attach(self, data_dir: str) -> Registry:
        """Initialize an empty registry from exported run, promotion and tree tables, which are read in place."""
        for name in (_RUNS, _PROMOTIONS, _TREES):
            export_folder = Folder(self.folder.spark, source_path(data_dir, name))
            if export_folder.exists():
                self._table(name).adopt(
                    StructType.fromDDL(_SCHEMAS[name]), export_folder
                )
        return self

    def runs(self, model_name: str | None = None) -> DataFrame:
        return self._read(_RUNS, model_name)

    def promotions(self, model_name: str | None = None) -> DataFrame:
        return self._read(_PROMOTIONS, model_name)

    def imported_trees(self, model_name: str | None = None) -> DataFrame:
        return self._read(_TREES, model_name)

    def tags(self, model_name: str | None = None) -> DataFrame:
        return self._read(_TAGS, model_name)

    def record_runs(self, runs: DataFrame) -> None:
        """Append the runs whose ``run_id`` is not recorded yet."""
        self._table(_RUNS).append_new(runs, "run_id")

    def recorded_versions(self, model_name: str, versions: Sequence[str]) -> set[str]:
        """Return the subset of ``versions`` that have a recorded run."""
        runs = self.runs(model_name).filter(F.col("version_name").isin(list(versions)))
        return {run.version_name for run in runs.select("version_name").collect()}

    def record_versions(
        self, experiment: str, model_name: str, runs: Sequence[Run]
    ) -> None:
        """Append the runs whose version is not recorded yet, assigning sequential run ids in input order."""
        recorded = self.recorded_versions(model_name, [run.version for run in runs])
        if new_runs := [run for run in runs if run.version not in recorded]:
            first_id = (self.runs().agg(F.max("run_id")).first()[0] or 0) + 1
            now = utc_now()
            rows = [
                (
                    run_id,
                    experiment,
                    model_name,
                    version,
                    now,
                    {name: str(params[name]) for name in params},
                    metrics,
                )
                for run_id, (version, params, metrics) in enumerate(new_runs, first_id)
            ]
            self._table(_RUNS).append(
                literal_frame(self.folder.spark, rows, _SCHEMAS[_RUNS]).coalesce(1)
            )

    def save_model(self, model_name: str, version: str, model: Model) -> None:
        model.save(self._model_folder(model_name, version))

    def has_saved_model(self, model_name: str, version: str) -> bool:
        return Model.is_stored(self._model_folder(model_name, version))

    def load_model(self, model_name: str, version: str | None) -> Model | None:
        """Load a model version, or return None if ``version`` is None or has no stored model."""
        if version is None:
            return None
        if self.has_saved_model(model_name, version):
            return Model.load(self._model_folder(model_name, version))
        forests = dict(
            load_forests(
                self.imported_trees(model_name).filter(F.col("version_name") == version)
            )
        )
        return Model(forests[version]) if forests else None

    def trained_models(self) -> list[str]:
        """Return the names of models with at least one trained (not imported) version."""
        return [
            name.removeprefix(_MODEL_PREFIX)
            for name in (self.folder / "models").names()
        ]

    def stored_models(self, model_name: str) -> Iterator[tuple[str, Model]]:
        """Lazily load and yield ``(version, model)`` for every trained or imported version."""
        folder_names = self._model_folder(model_name).names()
        trained = [name.removeprefix(_VERSION_PREFIX) for name in folder_names]
        trained = [
            version for version in trained if self.has_saved_model(model_name, version)
        ]
        yield from (
            (version, self.load_model(model_name, version)) for version in trained
        )
        imported = self.imported_trees(model_name).filter(
            ~F.col("version_name").isin(trained)
        )
        yield from (
            (version, Model(forest)) for version, forest in load_forests(imported)
        )

    def best_version(self, model_name: str, metric: str, mode: str) -> str | None:
        best = best_versions(self.runs(model_name), metric, mode).collect()
        return best[0].version_name if best else None

    def default_version(
        self, model_name: str, as_of: datetime | None = None
    ) -> str | None:
        default = default_versions(self.promotions(model_name), as_of).collect()
        return default[0].version_name if default else None

    def promote(self, versions: DataFrame, promoted_at: datetime | None = None) -> None:
        """Tag each (``model_name``, ``version_name``) as live and make it the default from ``promoted_at`` (or now).

        The promotion log is append-only, and a version that is already the default is not logged again.
        """
        versions = versions.select("model_name", "version_name")
        tags = versions.select(
            "model_name", F.lit(LIVE_TAG).alias("tag_name"), "version_name"
        )
        self._table(_TAGS).upsert(tags, ["model_name", "tag_name"])

        promotions = self.promotions()
        current = default_versions(promotions).select(
            "model_name", F.col("version_name").alias("old"), "promoted_at"
        )
        changed = versions.join(current, "model_name", "left").filter(
            ~F.col("version_name").eqNullSafe(F.col("old"))
        )
        last_id = promotions.agg(F.max("promotion_id")).first()[0] or 0
        self._table(_PROMOTIONS).append(
            with_row_number(changed, ["model_name"], "position").select(
                (F.col("position") + last_id).alias("promotion_id"),
                "model_name",
                "version_name",
                # Guard against clock skew: a promotion must not sort before the one it replaces.
                F.greatest(
                    timestamp_ntz_lit(promoted_at or utc_now()), "promoted_at"
                ).alias("promoted_at"),
            )
        )

    def promote_version(
        self, model_name: str, version: str, promoted_at: datetime | None = None
    ) -> None:
        """Promote a single version by name. Also used to roll back a model."""
        df = literal_frame(
            self.folder.spark,
            [(model_name, version)],
            "model_name string, version_name string",
        )
        self.promote(df, promoted_at)

    def _table(self, name: str) -> Table:
        return Table(self.folder / name)

    def _read(self, name: str, model_name: str | None) -> DataFrame:
        df = self._table(name).read(empty_schema=_SCHEMAS[name])
        return (
            df if model_name is None else df.filter(F.col("model_name") == model_name)
        )

    def _model_folder(self, model_name: str, version: str | None = None) -> Folder:
        folder = self.folder / "models" / f"{_MODEL_PREFIX}{model_name}"
        return folder if version is None else folder / f"{_VERSION_PREFIX}{version}"
