from importlib import resources

import pytest

from modelmill.cli import main
from modelmill.config import PRESETS, parse_config, preset

CONFIG_YAML = (resources.files("modelmill") / "conf" / "customer_value.yml").read_text()


@pytest.mark.parametrize("name", PRESETS)
def test_presets_assign_role_to_every_feature(name):
    assert preset(name).model.columns.passthrough == []


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        (
            "validation_share",
            "validation_size",
            "model has the unknown settings validation_size",
        ),
        ("  entity: customer\n", "", "view: .*entity"),
        ("nominal: [gender]", "nominal: [age]", "only one role"),
        ("nominal: [gender]", "nominal: gender", "nominal must be a list"),
        ("target: monthly_customer_value", "target: age", "target cannot be"),
        ("max_depth:", "depth:", "unknown parameters depth"),
        ("eta: [0.01,", "eta: [0,", "eta and subsample must be above 0"),
        ("mode: min", "mode: lowest", "min or max"),
        ("validation_share: 0.2", "validation_share: 20", "between 0 and 1"),
        ("window_days: 1", "window_days: 0", "at least one day"),
        ("refresh_minutes: 60", "refresh_minutes: 0", "at least one minute"),
        ("numeric_bins: 256", "numeric_bins: 1", "resolution: a split needs"),
        ("window_days: 1", "predictions: [a, b]\n  actuals: [c]", "equally long"),
        ("window_days: 1", "task: ranking", "regression or classification"),
        ("random_state: [42]", "colsample_bytree: [0]", "colsample_bytree, eta"),
        (
            "name: customer_training",
            "name: a\n  views: [{name: b, version: V_1}]",
            "needs a spine",
        ),
        (
            "name: customer_training",
            "name: a\n  views: [{name: b}]",
            r"views\[0\]: .*version",
        ),
        (
            "time_column: behavior_updated_at",
            "time_column: updated_at",
            "one of the activity's columns",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(old, new, message):
    with pytest.raises(ValueError, match=message):
        parse_config(CONFIG_YAML.replace(old, new))


@pytest.mark.parametrize(
    ("stages", "message"),
    [("inference:training", "runs after"), ("scoring", "unknown stage")],
)
def test_cli_rejects_invalid_stage_ranges(capsys, stages, message):
    with pytest.raises(SystemExit):
        main([stages, "--sources", "unused", "--store", "unused"])
    assert message in capsys.readouterr().err
