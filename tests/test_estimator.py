"""Tests for BoostedTrees in Spark ML pipelines and hyperparameter tuning."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from modelmill.models import estimator
from modelmill.models.boosting import Booster
from modelmill.models.estimator import BoostedTrees
from modelmill.sources.frames import SchemaError
from tests.support import collect_sorted


@pytest.fixture
def rows(spark):
    features_df = spark.range(300).selectExpr(
        "id", "nullif(id % 7, 0) as a", "nullif(string(id % 3), '0') as colour"
    )
    return features_df.selectExpr(
        "*", "if(a is null, 9d, if(colour <=> '1', 4d, 0d)) as label"
    )


def create_exact_estimator(**overrides):
    defaults = {
        "keyCols": ["id"],
        "inputCols": ["a", "colour"],
        "eta": 1,
        "n_estimators": 1,
        "reg_lambda": 0,
    }
    return BoostedTrees(**(defaults | overrides))


def test_pipeline_saves_and_loads_before_and_after_fit(rows, folder):
    transformer = SQLTransformer(statement="select *, a * 2 as b from __THIS__")
    stages = [
        transformer,
        create_exact_estimator(
            inputCols=["b", "colour"], max_depth=2, predictionCol="found"
        ),
    ]
    Pipeline(stages=stages).save((folder / "plan").path)
    Pipeline.load((folder / "plan").path).fit(rows).save((folder / "model").path)
    scored = PipelineModel.load((folder / "model").path).transform(rows).collect()
    assert len(scored) == 300 and all(
        row.found == pytest.approx(row.label) for row in scored
    )


def test_tuner_selects_deeper_tree_and_bins_once_for_all_trials(rows, monkeypatch):
    booster_calls, gbt = [], create_exact_estimator()
    monkeypatch.setattr(
        estimator, "Booster", lambda *args: booster_calls.append(args) or Booster(*args)
    )
    grid = (
        ParamGridBuilder()
        .addGrid(gbt.max_depth, [1, 2])
        .addGrid(gbt.eta, [0.1, 1.0])
        .build()
    )
    tuner = TrainValidationSplit(
        estimator=gbt, estimatorParamMaps=grid, evaluator=RegressionEvaluator(), seed=1
    )
    best_model = tuner.fit(rows).bestModel
    assert (
        best_model.getOrDefault(gbt.max_depth),
        best_model.getOrDefault(gbt.eta),
    ) == (2, 1.0)
    # The second call is the tuner's final refit on the full dataset.
    assert len(booster_calls) == 2


def test_trials_with_different_input_cols_match_individual_fits(rows):
    gbt = create_exact_estimator(max_depth=2)
    param_maps = [{gbt.inputCols: ["colour"]}, {gbt.inputCols: ["a"]}]
    for model, params in zip(gbt.fit(rows, param_maps), param_maps):
        assert model.fitted.inputs == params[gbt.inputCols]
        assert collect_sorted(model.transform(rows)) == collect_sorted(
            gbt.fit(rows, params).transform(rows)
        )
    with pytest.raises(SchemaError, match="colour"):
        gbt.fit(rows.drop("colour"))
