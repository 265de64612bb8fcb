"""Feature views, point-in-time lookups and dataset versions for the shop's customers."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.operators.asof import History, asof_join
from modelmill.operators.changes import ChangeFeed
from modelmill.operators.feature_view import ASOF_COLUMN
from modelmill.operators.profiling import (
    column_changes,
    describe_columns,
    lookup_freshness,
    profile_numbers,
)
from modelmill.operators.ranking import top_n_per_group
from modelmill.plans.feature import backfill, materialize_view
from modelmill.queries.common import (
    KEYS,
    ROLES,
    TARGET,
    VIEW,
    build_customer_dataset,
    create_project,
    build_customer_view,
    view_sources,
)
from modelmill.sources.datasets import VERSION_COLUMN, Dataset, version_name
from modelmill.sources.inputs import read_source

PROFILE_CHANGES = ChangeFeed(KEYS)
BACKFILL_MONTHS = [datetime(2024, month, 1) for month in range(2, 8)]
OVERDUE_PER_STATE = 10


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's profile to their behaviour snapshots and add order-rate and recency features."""
    return build_customer_view(spark, data_dir)


def feature_view_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature view and list each stored column's type, description and non-null count."""
    project = create_project(spark, data_dir)
    materialize_view(project)
    return describe_columns(VIEW.features(project.view_table.read()))


def behavior_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the customer's latest behaviour snapshot as of the request time."""
    requests = read_source(spark, data_dir, "spine_requests")
    return asof_join(requests, [behavior_history(spark, data_dir)], KEYS, ASOF_COLUMN)


def multi_view_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset that enriches each request with separate point-in-time profile and behaviour lookups."""
    project = create_project(spark, data_dir)
    feed = PROFILE_CHANGES
    profile_history = feed.history(
        project.source("customers"), project.source("customer_updates")
    )
    histories = [
        History(
            profile_history.withColumnsRenamed(VIEW.profile.rename),
            "customer_updated_at",
            [feed.sequence],
            feed.deleted,
        ),
        behavior_history(spark, data_dir),
    ]
    joined_df = asof_join(
        project.source("spine_requests"), histories, KEYS, ASOF_COLUMN
    )
    project.dataset.write(joined_df.drop(feed.sequence, *VIEW.tie_breakers))
    return project.dataset.read().drop(VERSION_COLUMN)


def dataset_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one dataset version as of the start of each of six months and return their union."""
    project = create_project(spark, data_dir)
    backfill(
        project,
        {
            version_name(number): month
            for number, month in enumerate(BACKFILL_MONTHS, 1)
        },
    )
    return reduce(
        DataFrame.unionByName, map(project.dataset.read, project.dataset.versions())
    )


def read_latest_training_data(dataset: Dataset) -> DataFrame:
    """Read the model's features and label from the latest complete version of a stored dataset."""
    columns = [*KEYS, ASOF_COLUMN, *ROLES.features, TARGET]
    return dataset.read(required=columns).select(VERSION_COLUMN, *columns)


def dataset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last two monthly datasets: how many customers' features and label changed, and by how much."""
    sources = view_sources(spark, data_dir)
    old_df, new_df = (VIEW.snapshot(*sources, month) for month in BACKFILL_MONTHS[-2:])
    return column_changes(old_df, new_df, KEYS, [*ROLES.features, TARGET])


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily behaviour lookup matches, snapshot age, and how many matches are within one refresh interval."""
    update_history = History(
        read_source(spark, data_dir, VIEW.activity.table).select(*KEYS, "updated_at"),
        "updated_at",
    )
    lookups = asof_join(
        read_source(spark, data_dir, "spine_requests"),
        [update_history],
        KEYS,
        ASOF_COLUMN,
    )
    return lookup_freshness(
        lookups, ASOF_COLUMN, update_history.time, VIEW.refresh_minutes
    )


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending inserts, updates and deletes into the customer table and return its current rows."""
    project = create_project(spark, data_dir)
    table = project.store.table("customers")
    table.create(PROFILE_CHANGES.initial_state(project.source("customers")))
    PROFILE_CHANGES.merge(table, project.source("customer_updates"))
    return PROFILE_CHANGES.live_rows(table.read())


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for each numeric feature and the label over the full feature view."""
    return profile_numbers(
        build_customer_view(spark, data_dir), [*ROLES.numeric, TARGET]
    )


def most_overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers in each state whose next purchase is most overdue."""
    days_overdue = F.col("days_since_expected_last_purchase_date").alias("days_overdue")
    overdue_df = (
        build_customer_dataset(spark, data_dir)
        .select("*", days_overdue)
        .filter("days_overdue > 0")
    )
    ranked_df = top_n_per_group(
        overdue_df, ["state"], [F.desc("days_overdue"), *KEYS], OVERDUE_PER_STATE
    )
    return ranked_df.select(
        "state", "place", *KEYS, "days_overdue", "last_purchase_date", TARGET
    )


def behavior_history(spark: SparkSession, data_dir: str) -> History:
    snapshots = read_source(spark, data_dir, VIEW.activity.table).withColumnsRenamed(
        VIEW.activity.rename
    )
    return History(snapshots, VIEW.time_column, VIEW.tie_breakers)
