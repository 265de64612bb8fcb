import json
import math
from datetime import datetime

import pytest

from modelmill.registry import catalog, runs
from modelmill.registry.store import Registry, Run
from modelmill.sources.frames import literal_frame
from modelmill.sources.schemas import SCHEMAS
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("scores", "mode", "expected"),
    [
        ([0.3, 0.1, 0.1, None, math.nan], "min", (1, 0.1, 3)),
        ([0.3, 0.1, 0.3, None, math.nan], "max", (0, 0.3, 3)),
        ([0.0, -0.0], "min", (0, 0.0, 2)),
        ([1.0, -math.inf, math.inf], "min", (1, -math.inf, 2)),
        ([-math.inf, math.nan, None], "max", (2, None, 0)),
    ],
)
def test_best_run(spark, scores, mode, expected):
    rows = [
        (index, "m", f"v{index}", {"score": score})
        for index, score in enumerate(scores)
    ]
    schema = "run_id bigint, model_name string, version_name string, metrics map<string, double>"
    runs_df = literal_frame(spark, rows, schema)
    assert collect_sorted(
        runs.best_versions(runs_df, "score", mode).select(
            "run_id", "score", "n_qualified"
        )
    ) == [expected]


def test_versions_sort_and_increment_numerically(spark):
    rows = [
        ("db.a", '["V_10", "V_9"]'),
        ("db.a", "['run_010', 'final']"),
        ("a", '["V_11"'),
        ("b", None),
    ]
    listing_df = literal_frame(spark, rows, SCHEMAS["version_listing"])
    assert collect_sorted(catalog.next_versions(listing_df)) == [
        ("a", 10, "V_11"),
        ("b", None, "V_1"),
    ]
    assert collect_sorted(catalog.ordered_versions(listing_df)) == [
        ("a", [], None, "V_1"),
        ("b", [], None, "V_1"),
        ("db.a", ["V_9", "V_10", "run_010"], "run_010", "run_11"),
    ]


def test_model_names_are_json_escaped(spark):
    names = ['a"b', "a\\b", "line\nbreak", "ü/", "\U0001f600", ""]
    runs_df = literal_frame(
        spark,
        [(None, name) for name in names * 2],
        "experiment string, model_name string",
    )
    expected = json.dumps(sorted(names), ensure_ascii=False, separators=(",", ":"))
    assert collect_sorted(runs.experiment_models(runs_df)) == [(None, 12, 6, expected)]


def test_new_promotion_overrides_future_dated_promotion(spark, folder):
    promotions_df = literal_frame(
        spark, [(7, "m", "old", datetime(2999, 1, 1))], SCHEMAS["model_promotions"]
    )
    promotions_df.write.parquet(f"{folder.path}/model_promotions.parquet")
    registry = Registry(folder / "registry").attach(folder.path)
    registry.promote_version("m", "new")
    assert (registry.default_version("m"), registry.default_version("M")) == (
        "new",
        None,
    )
    assert registry.load_model("m", "new") is None


def test_record_versions_skips_existing_version(folder):
    registry = Registry(folder)
    for score in (1.0, 2.0):
        registry.record_versions(
            "e", "m", [Run("v", {"eta": 0.1}, {"score": score, "r2": None})]
        )
    assert collect_sorted(registry.runs().select("params", "metrics")) == [
        ({"eta": "0.1"}, {"score": 1.0, "r2": None})
    ]
