"""Retrain on newer data and compare the models on a shared validation set before promoting one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from modelmill.models.boosting import BoostParams
from modelmill.models.evaluation import run_metrics
from modelmill.models.model import Model, fit_model
from modelmill.models.preparation import TrainingData
from modelmill.plans.project import DONE, StageResult, Project
from modelmill.registry.runs import best_versions
from modelmill.registry.store import Run
from modelmill.session import checkpoint_dataframe, run_concurrently
from modelmill.sources.frames import literal_frame


def retrain(
    project: Project, dataset_versions: Sequence[str], params: BoostParams
) -> StageResult:
    """Train a model for each dataset version that lacks one, save it under that version name, and promote the best.

    Metrics from different datasets are not comparable, so all models are evaluated on the last version's validation
    set, filtered to the rows that every model can score. Ties go to the earlier version.
    """
    view = project.config.view
    spec = project.config.model
    registry = project.registry

    def load_or_train(version: str) -> tuple[TrainingData, Model]:
        data = TrainingData(
            project.dataset.read(version), spec, view.keys, view.time_column
        )
        if not registry.has_saved_model(spec.name, version):
            registry.save_model(spec.name, version, fit_model(data, params))
        return data, registry.load_model(spec.name, version)

    datasets, models = zip(
        *run_concurrently(project.spark, load_or_train, dataset_versions)
    )
    n_train = {
        version: data.training.count()
        for version, data in zip(dataset_versions, datasets)
    }

    validation_df = datasets[-1].validation
    for model in models:
        validation_df = model.scorable(validation_df)
    validation_df = checkpoint_dataframe(validation_df)

    target = spec.columns.target
    metrics = {
        version: run_metrics(model, validation_df, target)
        for version, model in zip(dataset_versions, models)
    }
    runs = [
        Run(version, asdict(params), metrics[version]) for version in dataset_versions
    ]
    registry.record_versions(spec.experiment, spec.name, runs)
    candidates_df = literal_frame(
        project.spark,
        [
            (index, spec.name, run.version, run.metrics)
            for index, run in enumerate(runs)
        ],
        "run_id bigint, model_name string, version_name string, metrics map<string, double>",
    )
    best_version = (
        best_versions(candidates_df, spec.metric, spec.mode).first().version_name
    )
    registry.promote_version(spec.name, best_version, project.run_at)
    return StageResult(
        DONE,
        {
            "promoted": best_version,
            "n_train": n_train,
            "n_validation": validation_df.count(),
            "metrics": metrics,
        },
    )
