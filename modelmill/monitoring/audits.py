"""Audits of the prediction log against the model registry and the feature store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.rules import first_match
from modelmill.operators.asof import History, asof_join
from modelmill.operators.reshape import unpivot_columns
from modelmill.operators.sizing import broadcast_if_small


def version_audit(
    log: DataFrame, promotions_df: DataFrame, model_name: str, entity: str
) -> DataFrame:
    """Compare logged versions with the model's default version at scoring time, aggregated per scoring day.

    The default is looked up once per distinct scoring time, not once per row.
    """
    scoring_times_df = log.select(
        F.lit(model_name).alias("model_name"), "scored_at"
    ).distinct()
    defaults_df = promotions_df.filter(
        F.col("model_name") == model_name
    ).withColumnRenamed("version_name", "expected_version")
    expected_df = asof_join(
        scoring_times_df,
        [History(defaults_df, "promoted_at", ["promotion_id"])],
        ["model_name"],
        "scored_at",
    )
    served_version = F.col("version_name")
    expected_version = F.col("expected_version")
    status_rules = [
        (expected_version.isNull(), "no_default"),
        (served_version.isNull(), "unknown"),
        (served_version == expected_version, "ok"),
    ]
    return (
        log.join(
            broadcast_if_small(expected_df.select("scored_at", "expected_version")),
            "scored_at",
        )
        .groupBy(
            F.col("scored_at").cast("date").alias("run_date"),
            served_version,
            expected_version,
        )
        .agg(
            first_match(status_rules, "mismatch").alias("status"),
            F.count("*").alias("n_rows"),
            F.count_distinct(entity).alias("n_entities"),
        )
    )


def with_snapshots(
    log: DataFrame,
    snapshots: History,
    keys: Sequence[str],
    snapshot_time: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``stored``, a struct of ``columns`` from the valid snapshot exactly matching the row's keys and time, or null."""
    stored_df = snapshots.rows.select(
        *keys,
        F.col(snapshots.time).alias(snapshot_time),
        *snapshots.tie_breakers,
        F.struct(*columns).alias("stored"),
    )
    # With the timestamp in the join key, the point-in-time join picks a snapshot's latest correction in the same shuffle.
    history = History(stored_df, snapshot_time, snapshots.tie_breakers)
    return asof_join(log, [history], [*keys, snapshot_time], snapshot_time).select(
        *log.columns, "stored"
    )


def serving_skew(
    log: DataFrame,
    snapshots: History,
    keys: Sequence[str],
    snapshot_time: str,
    features: Sequence[str],
) -> DataFrame:
    """Count mismatches between logged inputs and the snapshot with the same timestamp, per scoring day and feature."""
    served_df = log.select(
        F.col("scored_at").cast("date").alias("run_date"),
        *keys,
        snapshot_time,
        *features,
    )
    joined_df = with_snapshots(served_df, snapshots, keys, snapshot_time, features)
    snapshot = F.col("stored")
    value_pairs = {
        name: F.when(snapshot.isNotNull(), F.struct(name, snapshot[name])).cast(
            "struct<served: double, stored: double>"
        )
        for name in features
    }
    served_value = F.col("value.served")
    stored_value = F.col("value.stored")
    return (
        unpivot_columns(joined_df, ["run_date"], value_pairs, "feature")
        .groupBy("run_date", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_matched"),
            F.count_if(~served_value.eqNullSafe(stored_value)).alias("n_different"),
            F.avg(F.abs(served_value - stored_value)).alias("mean_abs_diff"),
        )
    )
