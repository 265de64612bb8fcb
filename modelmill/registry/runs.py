"""Queries over the training runs table, where each run is one version of a model."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.numbers import finite_or_null
from modelmill.operators.ordered import with_running_totals
from modelmill.operators.quantiles import median_from_cumulative_counts
from modelmill.operators.ranking import top_n_per_group
from modelmill.operators.reshape import unpivot_columns


def best_run(metric: str, mode: str) -> Column:
    """Aggregate to the best run's ``run_id``, ``version_name`` and ``score``; ties go to the earliest run.

    Nulls, NaN and the worst-case infinity (+inf for min, -inf for max) never qualify. If no run qualifies, fall back
    to the latest run with a null score.
    """
    if mode not in ("min", "max"):
        raise ValueError(f"a metric's mode is min or max, not {mode}")
    value = F.col("metrics")[metric]
    loss = value if mode == "min" else -value
    qualifies = loss < math.inf
    run_id = F.col("run_id")
    sort_key = F.when(qualifies, F.struct(loss.alias("loss"), run_id)).otherwise(
        F.struct(F.lit(math.inf).alias("loss"), F.bitwise_not(run_id).alias("run_id"))
    )
    best = F.min_by(
        F.struct(run_id, "version_name", F.when(qualifies, value).alias("score")),
        sort_key,
    )
    return best.withField("n_qualified", F.count_if(qualifies))


def best_versions(runs: DataFrame, metric: str, mode: str) -> DataFrame:
    """Return each model's best run by ``metric``, with qualifying and total run counts. Supports streaming input."""
    summary = runs.groupBy("model_name").agg(
        best_run(metric, mode).alias("best"), F.count("*").alias("n_versions")
    )
    return summary.select("model_name", "best.*", "n_versions")


def best_versions_by_metric(runs: DataFrame, modes: Mapping[str, str]) -> DataFrame:
    """Compute ``best_versions`` for each ``metric: mode`` pair in a single aggregation."""
    best_runs = F.array(
        *(best_run(metric, mode) for metric, mode in modes.items())
    ).alias("winners")
    summary = runs.groupBy("model_name").agg(
        best_runs, F.count("*").alias("n_versions")
    )
    best_by_metric = {
        metric: F.struct(
            F.lit(mode).alias("mode"), F.col("winners")[index].alias("best")
        )
        for index, (metric, mode) in enumerate(modes.items())
    }
    unpivoted = unpivot_columns(
        summary, ["model_name", "n_versions"], best_by_metric, "metric"
    )
    return unpivoted.select(
        "model_name", "metric", "value.mode", "value.best.*", "n_versions"
    )


def run_entries(runs: DataFrame) -> DataFrame:
    """Explode runs to one row per parameter or metric, labeled by ``kind``. Values are neither parsed nor cleaned."""

    def build_entries(column: str, kind: str) -> Column:
        def to_struct(entry: Column) -> Column:
            values = {
                "param": F.lit(None).cast("string"),
                "metric": F.lit(None).cast("double"),
            } | {kind: entry.value}
            value_fields = (
                value.alias(f"{name}_value") for name, value in values.items()
            )
            return F.struct(
                F.lit(kind).alias("kind"), entry.key.alias("entry_name"), *value_fields
            )

        return F.coalesce(F.transform(F.map_entries(column), to_struct), F.array())

    entries = F.concat(
        build_entries("params", "param"), build_entries("metrics", "metric")
    )
    return runs.select(
        "run_id", "experiment", "model_name", "version_name", F.inline(entries)
    )


def build_leaderboard(
    runs: DataFrame, metric: str, param_names: Sequence[str], top_n: int
) -> DataFrame:
    """Return each experiment's ``top_n`` runs by lowest finite ``score``, with each run's gap to the best score."""
    param_cols = (F.col("params")[name].alias(name) for name in param_names)
    score = finite_or_null(F.col("metrics")[metric]).alias("score")
    scored = runs.select(
        "experiment", "run_id", "model_name", "version_name", score, *param_cols
    ).dropna(subset="score")
    return top_n_per_group(scored, ["experiment"], ["score", "run_id"], top_n).select(
        "experiment",
        "place",
        "run_id",
        "model_name",
        "version_name",
        "score",
        F.expr("score - min(score) over (partition by experiment)").alias(
            "gap_to_best"
        ),
        *param_names,
    )


def parameter_effects(runs: DataFrame, metric: str) -> DataFrame:
    """Summarize runs by parameter value, comparing values as exact strings.

    Reports run counts, the minimum and median finite score, and the number of models whose best run used the value.
    """
    scored = runs.select(
        "run_id",
        "model_name",
        "params",
        finite_or_null(F.col("metrics")[metric]).alias("score"),
    )
    best_runs = top_n_per_group(
        scored.dropna(subset="score"), ["model_name"], ["score", "run_id"], 1
    )
    keys = ["param_name", "param_value"]
    all_params, best_params = (
        df.select(
            F.explode("params").alias(*keys), "score", F.lit(is_win).alias("is_win")
        )
        for df, is_win in ((scored, False), (best_runs, True))
    )
    score_counts = (
        all_params.unionByName(best_params)
        .groupBy(*keys, "score")
        .agg(
            F.count_if(~F.col("is_win")).alias("runs"),
            F.count_if(~F.col("is_win") & F.col("score").isNotNull()).alias("n"),
            F.count_if("is_win").alias("wins"),
        )
    )
    return (
        with_running_totals(score_counts, keys, ["score"], ["n"])
        .groupBy(keys)
        .agg(
            F.sum("runs").alias("n_runs"),
            F.sum("n").alias("n_scored"),
            F.min("score").alias("best_score"),
            median_from_cumulative_counts("score").alias("median_score"),
            F.sum("wins").alias("n_wins"),
        )
    )


def experiment_models(runs: DataFrame) -> DataFrame:
    """Return each experiment's run count and its distinct model names as a sorted JSON array.

    Runs are pre-aggregated by model name, so each group collects only the names in its output row.
    """
    run_counts = runs.groupBy("experiment", "model_name").count()
    return run_counts.groupBy("experiment").agg(
        F.sum("count").alias("n_runs"),
        F.count("*").alias("n_models"),
        F.to_json(F.sort_array(F.collect_list("model_name"))).alias("model_names_json"),
    )
