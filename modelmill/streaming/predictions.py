"""Streaming inference and prediction ingestion with exactly-once semantics.

Rows are deduplicated against stored IDs rather than streaming state, so duplicates can arrive arbitrarily far apart.
Duplicates share an event time, so if the table is partitioned by it, a batch reads IDs only for the days it covers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelmill.config import Config
from modelmill.functions.numbers import finite_or_null
from modelmill.functions.rules import any_null, first_match
from modelmill.monitoring.spec import VERSION, MonitorSpec
from modelmill.operators.joins import lookup_join
from modelmill.registry.store import Registry
from modelmill.session import checkpoint_dataframe
from modelmill.sources.tables import MicroBatch, Table
from modelmill.streaming.sinks import RefreshConfig, for_each_batch


def score_arrivals(
    activity: DataFrame,
    refresh: RefreshConfig,
    *,
    config: Config,
    profiles: Callable[[], DataFrame],
    registry: Registry,
    row_id: str,
    log: Table,
    backlog: Table,
) -> StreamingQuery:
    """Score each activity row with the default model version at processing time, and append it to ``log``.

    ``profiles`` is called per batch to load the current profiles. Rows are buffered in ``backlog`` while there is no
    usable default model or no matching profile, and are scored by the first batch in which both are available.
    """
    view = config.view
    spec = config.model
    prediction_column = config.monitor.prediction
    keys = list(view.keys)
    log_columns = [row_id, *view.keys, view.time_column, spec.columns.target]
    log_schema = view.active_rows(profiles(), activity).select(log_columns).schema
    log.create_empty(log_schema.add(VERSION, "string").add(prediction_column, "double"))
    backlog.create_empty(activity.schema)
    load_model = lru_cache(maxsize=1)(partial(registry.load_model, spec.name))

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        version = registry.default_version(spec.name)
        model = load_model(version)
        if model is None:
            load_model.cache_clear()
            backlog.append_new(batch_df, row_id)
            return
        profiles_df = profiles()
        ready_df = lookup_join(
            backlog.read(), profiles_df.select(keys), keys, "left_semi"
        )
        to_score_df = batch_df.unionByName(ready_df).withColumn(
            view.time_column, F.col(view.source_time_column)
        )
        features_df = view.active_rows(
            profiles_df, checkpoint_dataframe(log.unseen(to_score_df, row_id))
        ).withColumn(VERSION, F.lit(version))
        log.append(
            model.predict(features_df, prediction_column).select(
                *log_columns, VERSION, prediction_column
            )
        )
        unmatched_df = lookup_join(
            batch_df, profiles_df.select(keys), keys, "left_anti"
        ).dropDuplicates([row_id])
        backlog.upsert(
            unmatched_df, [row_id], retract=unmatched_df.unionByName(ready_df)
        )

    return for_each_batch(activity.dropna(subset=keys), process_batch, refresh)


def ingest_predictions(
    predictions: DataFrame,
    refresh: RefreshConfig,
    *,
    spec: MonitorSpec,
    entity: str,
    row_id: str,
    accepted: Table,
    quarantine: Table,
) -> StreamingQuery:
    """Append valid predictions to ``accepted``, and invalid ones to ``quarantine`` with the reason in ``status``."""
    rejection_rules = [
        (F.col(spec.time).isNull(), "no_time"),
        (any_null(spec.ids), f"no_{entity}"),
        (finite_or_null(F.col(spec.prediction)).isNull(), "bad_prediction"),
    ]
    validated_df = predictions.withColumn("status", first_match(rejection_rules))
    accepted.create_empty(predictions.schema)
    quarantine.create_empty(validated_df.schema)

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        accepted.append_new(batch_df.filter("status is null").drop("status"), row_id)
        quarantine.append_new(batch_df.filter("status is not null"), row_id)

    return for_each_batch(validated_df, process_batch, refresh)
