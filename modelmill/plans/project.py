"""The project context passed to every stage, and the result type stages return."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelmill.config import Config
from modelmill.registry.store import Registry
from modelmill.sources.datasets import Dataset
from modelmill.sources.inputs import read_source
from modelmill.sources.store import Store
from modelmill.sources.tables import Table

DONE, SKIPPED = "done", "skipped"


@dataclass(frozen=True)
class StageResult:
    """A stage's outcome: ``done``, or ``skipped`` if its input does not exist yet. Failures raise an exception."""

    status: str
    details: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Project:
    """A project's configuration, source table location and output store.

    ``run_at`` is the logical run time assigned by the scheduler, defaulting to the current time. It is used to take
    snapshots, timestamp promotions and look up scheduled scoring runs.
    """

    config: Config
    sources: str
    store: Store
    run_at: datetime | None = None

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def registry(self) -> Registry:
        return Registry(self.store.root / "registry")

    @property
    def view_table(self) -> Table:
        view = self.config.view
        sql_view_names = self.config.outputs.views(f"{view.name}__{view.version}")
        return self.store.feature_view(
            view.name, view.version, view.partitioning, sql_view_names
        )

    @property
    def dataset(self) -> Dataset:
        return self.store.dataset(
            self.config.dataset.name,
            self.config.outputs.views(self.config.dataset.name),
        )

    @property
    def predictions(self) -> Table:
        return self.output(self.config.monitor.prediction_table)

    @property
    def baseline(self) -> Table | None:
        name = self.config.monitor.baseline_table
        return self.output(name) if name else None

    @property
    def metrics(self) -> Table:
        return self.output(self.config.monitor.metrics_table)

    def output(self, name: str) -> Table:
        """Return an output table that can be queried in SQL by its configured name."""
        return self.store.table(name, None, self.config.outputs.views(name))

    def model_table(self, suffix: str, partitioning: str | None = None) -> Table:
        """Return a table prefixed with the model name, so that several projects can share a store."""
        return self.store.table(f"{self.config.model.name}_{suffix}", partitioning)

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.sources, name)

    def view_sources(self) -> tuple[DataFrame, DataFrame]:
        """Read the profile and activity tables of the configured view."""
        view = self.config.view
        return self.source(view.profile.table), self.source(view.activity.table)
