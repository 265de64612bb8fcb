"""DuckDB SQL equivalents of the ``streams`` queries, computed in a single batch over the full tables."""

from modelmill.queries.common_sql import (
    DATED_LOG,
    DEFAULT_VERSION,
    ERROR,
    LABEL,
    METRICS,
    VALID_SNAPSHOTS,
    VIEW,
    VIEW_WITH_IDS,
    best_runs_sql,
    predictions_sql,
    feature_view_sql,
)
from modelmill.queries.features_sql import CUSTOMER_MERGE
from modelmill.queries.jobs_sql import ACCURACY_BY_GENDER
from modelmill.queries.monitoring_sql import NUMERIC_DRIFT

VIEW_AFTER_ACTIVITY = VIEW

VIEW_AFTER_PROFILE_CHANGES = (
    f"select * exclude (behavior_id) from ({feature_view_sql(f'({CUSTOMER_MERGE})')})"
)

LATEST_BEHAVIOR = """
    select customer_id, * exclude (customer_id) from purchase_behavior
    where customer_id is not null and updated_at is not null
    qualify row_number() over (partition by customer_id order by updated_at desc, behavior_id desc) = 1"""

SCORED_SNAPSHOTS = f"""
    select behavior_id, customer_id, behavior_updated_at, {LABEL}, version_name, prediction
    from ({predictions_sql(f"select distinct * from ({VIEW_WITH_IDS}) where behavior_id is not null", DEFAULT_VERSION)})"""

INGESTED_PREDICTIONS = """
    select distinct prediction_id, scored_at, customer_id, behavior_updated_at,
        case when behavior_updated_at is null then 'no_time' when customer_id is null then 'no_customer'
            when isfinite(prediction) then 'ok' else 'bad_prediction' end as status
    from prediction_log"""

CURRENT_ACCURACY = ACCURACY_BY_GENDER

CURRENT_DRIFT = (
    f"select * from ({NUMERIC_DRIFT}) where column_name in ('prediction', '{LABEL}')"
)

CURRENT_BEST_VERSIONS = f"select * exclude (n_qualified) from ({best_runs_sql()})"

SETTLED_ACCURACY = f"""
    select window_date, version_name, count(*) as n_rows,
        count(*) filter (logged is null and {LABEL} is not null) as n_filled,
        count(*) filter (logged <> {LABEL}) as n_corrected, count({ERROR}) as n_scored, {METRICS}
    from (
        select window_date, version_name, prediction, l.{LABEL} as logged,
            if(behavior_id is null, l.{LABEL}, b.{LABEL}) as {LABEL}
        from ({DATED_LOG}) l
        left join ({VALID_SNAPSHOTS}) b on l.customer_id = b.customer_id and behavior_updated_at = updated_at
    ) group by all"""
