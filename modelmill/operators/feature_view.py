"""Feature views that join entity profiles to timestamped activity, with point-in-time snapshots."""

from __future__ import annotations

import pkgutil
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.dates import timestamp_ntz_lit
from modelmill.operators.joins import join_many, left_join_many
from modelmill.operators.ranking import latest_per_key
from modelmill.operators.reshape import unpivot_columns
from modelmill.sources.datasets import VERSION_COLUMN
from modelmill.sources.frames import require_columns
from modelmill.sources.partitioning import bucket_by_key
from modelmill.sources.store import ViewMetadata

ASOF_COLUMN = "asof_date"
HAS_ACTIVITY = "has_activity"


def entity_spine(df: DataFrame, keys: Sequence[str], asof: datetime) -> DataFrame:
    """Return the distinct entity keys with the as-of timestamp for feature lookup."""
    return df.select(*keys).distinct().withColumn(ASOF_COLUMN, timestamp_ntz_lit(asof))


@dataclass(frozen=True)
class ViewSource:
    """The columns a view selects from a source table, with optional renames."""

    table: str
    columns: Sequence[str]
    rename: Mapping[str, str] = field(default_factory=dict)

    @property
    def output_names(self) -> list[str]:
        return [self.rename.get(name, name) for name in self.columns]

    def select(
        self, df: DataFrame, keys: Sequence[str], extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        columns = [*keys, *self.columns, *extra_columns]
        require_columns(df, columns, f"source table {self.table}")
        return df.select(columns).toDF(*keys, *self.output_names, *extra_columns)


@dataclass(frozen=True)
class TableView:
    """A feature view over a single timestamped table, with no profile join."""

    name: str
    version: str
    entity: str
    keys: Sequence[str]
    source: ViewSource
    time_column: str
    tie_breakers: Sequence[str] = ()

    def __post_init__(self):
        if self.time_column not in self.source.output_names:
            raise ValueError(
                f"the time column {self.time_column} must be one of the source's columns"
            )

    @property
    def definition(self) -> ViewMetadata:
        hidden_columns = [
            name for name in self.tie_breakers if name not in self.source.output_names
        ]
        identity = self.name, self.version, self.entity, list(self.keys)
        return ViewMetadata(
            *identity, self.time_column, list(self.tie_breakers), hidden_columns
        )

    def rows(self, source_df: DataFrame) -> DataFrame:
        return self.source.select(source_df, self.keys, self.definition.hidden)


@dataclass(frozen=True)
class FeatureView:
    """A feature view defined over a profile table and an activity table.

    ``profile`` has one row per entity and ``activity`` has any number, timestamped by ``time_column``. On a timestamp
    tie, the row with the highest ``tie_breakers`` values is used. ``derive`` is a ``module:function`` reference to a
    function that returns derived columns by name; these must depend only on the current row, not on the current time.
    Stored rows are bucketed by key into ``buckets`` buckets, so a refresh reads only the buckets of changed entities.
    """

    name: str
    version: str
    entity: str
    keys: Sequence[str]
    profile: ViewSource
    activity: ViewSource
    time_column: str
    tie_breakers: Sequence[str] = ()
    derive: str | None = None
    descriptions: Mapping[str, str] = field(default_factory=dict)
    refresh_minutes: int = 60
    buckets: int = 8

    def __post_init__(self):
        if self.time_column not in self.activity.output_names:
            raise ValueError(
                f"the time column {self.time_column} must be one of the activity's columns"
            )
        if self.refresh_minutes < 1:
            raise ValueError("refreshes are at least one minute apart")
        if self.buckets < 1:
            raise ValueError("a view needs at least one bucket")

    @property
    def definition(self) -> ViewMetadata:
        identity = self.name, self.version, self.entity, list(self.keys)
        return ViewMetadata(
            *identity,
            self.time_column,
            self.recency[1:],
            [HAS_ACTIVITY, *self._hidden_tie_breakers],
        )

    @property
    def partitioning(self) -> str:
        return bucket_by_key(self.keys, self.buckets)

    @property
    def source_time_column(self) -> str:
        """The name of the time column in the activity table, before renaming."""
        return self.activity.columns[self.activity.output_names.index(self.time_column)]

    @property
    def activity_columns(self) -> list[str]:
        """All columns the view reads from the activity table."""
        return [*self.keys, *self.activity.columns, *self._hidden_tie_breakers]

    @property
    def recency(self) -> list[str]:
        """The columns that order an entity's rows from oldest to newest."""
        return [self.time_column, *(self.tie_breakers or self.activity.output_names)]

    def rows(self, profiles: DataFrame, activity: DataFrame) -> DataFrame:
        """Build the rows to store: one per activity row, plus one for each entity with no activity."""
        joined_df = left_join_many(
            self._profiles(profiles), self._flagged(activity), self.keys
        )
        return self._stored_layout(joined_df)

    def active_rows(self, profiles: DataFrame, activity: DataFrame) -> DataFrame:
        """Build the rows to store for ``activity``, excluding entities with no activity."""
        return self._stored_layout(
            join_many(self._profiles(profiles), self._flagged(activity), self.keys)
        )

    def rows_besides(
        self, stored_df: DataFrame, profiles: DataFrame, new_activity: DataFrame
    ) -> DataFrame:
        """Return view rows for ``new_activity`` and for entities that remain inactive. Assumes unchanged profiles."""
        keys = list(self.keys)
        inactive_df = stored_df.filter(~F.col(HAS_ACTIVITY)).join(
            new_activity.select(keys).distinct(), keys, "left_anti"
        )
        return self.active_rows(profiles, new_activity).unionByName(inactive_df)

    def recipe(self, profiles: DataFrame, activity: DataFrame) -> str:
        """Return a fingerprint of everything that determines the stored rows, except the source data."""
        time_zone = activity.sparkSession.conf.get("spark.sql.session.timeZone")
        return repr(
            [self, self._derivations(), profiles.dtypes, activity.dtypes, time_zone]
        )

    def activity_of(self, stored_df: DataFrame) -> DataFrame:
        """Reconstruct the source activity from stored rows so it can be rejoined to updated profiles."""
        if overwritten := set(self._derivations()) & set(self.activity.output_names):
            raise ValueError(
                f"a view that follows its profiles must not overwrite {', '.join(sorted(overwritten))}"
            )
        active_df = stored_df.filter(HAS_ACTIVITY).select(
            *self.keys, *self.activity.output_names, *self._hidden_tie_breakers
        )
        return active_df.toDF(*self.activity_columns)

    def features(self, stored_df: DataFrame) -> DataFrame:
        """Drop the internal columns used only to refresh and snapshot the view."""
        return stored_df.drop(HAS_ACTIVITY, *self._hidden_tie_breakers)

    def snapshot_of_stored(self, stored_df: DataFrame, asof: datetime) -> DataFrame:
        """Return each entity's latest view row at or before ``asof``, with null features if there is none."""
        latest_df = self.features(self._latest(stored_df, asof))
        return entity_spine(stored_df, self.keys, asof).join(
            latest_df, list(self.keys), "left"
        )

    def snapshot(
        self, profiles: DataFrame, activity: DataFrame, asof: datetime
    ) -> DataFrame:
        """Compute the same result as ``snapshot_of_stored`` directly from the source tables.

        Activity is reduced to one row per entity before the join, so the full view is never materialized.
        """
        joined_df = self._profiles(profiles).join(
            self._latest(self._activity(activity), asof), list(self.keys), "left"
        )
        return self._snapshot_layout(
            joined_df.withColumn(ASOF_COLUMN, timestamp_ntz_lit(asof)),
            [*self.keys, ASOF_COLUMN],
        )

    def snapshots(
        self,
        profiles: DataFrame,
        activity: DataFrame,
        asof_by_version: Mapping[str, datetime],
    ) -> DataFrame:
        """Build one snapshot per version, labelled by ``dataset_version``, using a single scan and shuffle."""
        event_time = F.col(self.time_column)
        activity_struct = F.struct(*self.activity.output_names)
        latest_df = (
            self._activity(activity)
            .filter(event_time <= timestamp_ntz_lit(max(asof_by_version.values())))
            .groupBy(*self.keys)
            .agg(
                F.array(
                    *(
                        F.max_by(
                            activity_struct,
                            F.when(
                                event_time <= timestamp_ntz_lit(asof),
                                F.struct(*self.recency),
                            ),
                        )
                        for asof in asof_by_version.values()
                    )
                ).alias("_known")
            )
        )
        snapshot_structs = {
            version: F.struct(
                timestamp_ntz_lit(asof).alias(ASOF_COLUMN),
                F.col("_known")[index].alias("row"),
            )
            for index, (version, asof) in enumerate(asof_by_version.items())
        }
        profiles = self._profiles(profiles)
        joined_df = profiles.join(latest_df, list(self.keys), "left")
        unpivoted_df = unpivot_columns(
            joined_df, profiles.columns, snapshot_structs, VERSION_COLUMN, "_at"
        )
        flattened_df = unpivoted_df.select(
            VERSION_COLUMN, *profiles.columns, f"_at.{ASOF_COLUMN}", "_at.row.*"
        )
        return self._snapshot_layout(
            flattened_df, [VERSION_COLUMN, *self.keys, ASOF_COLUMN]
        )

    @property
    def _hidden_tie_breakers(self) -> list[str]:
        return [
            name for name in self.tie_breakers if name not in self.activity.output_names
        ]

    def _profiles(self, profiles: DataFrame) -> DataFrame:
        return self.profile.select(profiles, self.keys)

    def _activity(self, activity: DataFrame) -> DataFrame:
        return self.activity.select(activity, self.keys, self._hidden_tie_breakers)

    def _flagged(self, activity: DataFrame) -> DataFrame:
        return self._activity(activity).withColumn(HAS_ACTIVITY, F.lit(True))

    def _latest(self, df: DataFrame, asof: datetime) -> DataFrame:
        return latest_per_key(
            df.filter(F.col(self.time_column) <= timestamp_ntz_lit(asof)),
            self.keys,
            self.recency,
        )

    def _derivations(self) -> dict[str, Column]:
        return pkgutil.resolve_name(self.derive)() if self.derive else {}

    def _derived(self, joined_df: DataFrame) -> DataFrame:
        df = joined_df.withColumns(self._derivations())
        require_columns(df, self.descriptions, f"feature view {self.name}")
        return df

    def _metadata(self, name: str) -> dict[str, str]:
        return {"comment": self.descriptions[name]} if name in self.descriptions else {}

    def _stored_layout(self, joined_df: DataFrame) -> DataFrame:
        df = self._derived(joined_df)
        return df.select(
            *(
                F.col(name).alias(name, metadata=self._metadata(name))
                for name in self.features(df).columns
            ),
            *self._hidden_tie_breakers,
            F.col(HAS_ACTIVITY).isNotNull().alias(HAS_ACTIVITY),
        )

    def _snapshot_layout(
        self, joined_df: DataFrame, leading_columns: Sequence[str]
    ) -> DataFrame:
        df = self.features(self._derived(joined_df))
        has_activity = F.col(self.time_column).isNotNull()
        feature_columns = [name for name in df.columns if name not in leading_columns]
        return df.select(
            *leading_columns,
            *(
                F.when(has_activity, F.col(name)).alias(
                    name, metadata=self._metadata(name)
                )
                for name in feature_columns
            ),
        )
