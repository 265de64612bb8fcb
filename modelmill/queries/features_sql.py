"""DuckDB reference queries for the ``features`` module."""

from modelmill.queries.common_sql import (
    DATASET,
    INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    VALID_SNAPSHOTS,
    VIEW,
    dataset_as_of_sql,
    unpivot_sql,
    feature_view_sql,
)

CUSTOMER_FEATURES = VIEW

BEHAVIOR_AT_REQUEST = """
    select s.*, b.* exclude (customer_id, updated_at), b.updated_at as behavior_updated_at
    from spine_requests s asof left join (
        select * from purchase_behavior
        qualify row_number() over (partition by customer_id, updated_at order by behavior_id desc) = 1
    ) b on s.customer_id = b.customer_id and s.asof_date >= b.updated_at"""

_PROFILE_STATES = """
    select *, null::bigint as change_id, false as is_deleted from customers
    union all by name select * from customer_updates"""

MULTI_VIEW_DATASET = f"""
    with profiles as (
        select request_id, h.* exclude (customer_id, change_id, updated_at), h.updated_at as customer_updated_at
        from spine_requests s asof join (
            select * from ({_PROFILE_STATES})
            qualify row_number() over (partition by customer_id, updated_at order by change_id desc nulls last) = 1
        ) h on s.customer_id = h.customer_id and asof_date >= h.updated_at
    )
    select b.request_id, customer_id, asof_date, p.* exclude (request_id, is_deleted),
        b.* exclude (request_id, customer_id, asof_date, behavior_id)
    from ({BEHAVIOR_AT_REQUEST}) b left join profiles p on b.request_id = p.request_id and not p.is_deleted"""

DATASET_BACKFILL = " union all ".join(
    f"select 'V_{month - 1}' as dataset_version, * from ({dataset_as_of_sql(f'2024-{month:02}-01')})"
    for month in range(2, 8)
)

DATASET_VERSION_DIFF = (
    f"with o as ({dataset_as_of_sql('2024-06-01')}), n as ({DATASET}) "
    + " union all ".join(f"""
    select '{column}' as column_name,
        count(*) filter (o.{column} is not distinct from n.{column}) as n_same,
        count(*) filter (o.{column} <> n.{column}) as n_changed,
        count(*) filter (o.{column} is null and n.{column} is not null) as n_filled,
        count(*) filter (o.{column} is not null and n.{column} is null) as n_cleared,
        avg({"null::double" if column in TEXT_INPUTS else f"abs(o.{column}::double - n.{column})"})
            filter (o.{column} <> n.{column}) as mean_abs_change
    from o join n using (customer_id)""" for column in (*INPUTS, LABEL))
)

FEATURE_FRESHNESS = f"""
    select asof_date::date as request_date, count(*) as n_requests, count(hours) as n_matched,
        count(*) filter (hours <= 1) as n_fresh, avg(hours) as mean_age_hours, max(hours) as max_age_hours
    from (select *, (epoch_us(asof_date) - epoch_us(behavior_updated_at)) / 3.6e9 as hours from ({BEHAVIOR_AT_REQUEST}))
    where asof_date is not null group by all"""

CUSTOMER_MERGE = f"""
    select * exclude (change_id, is_deleted) from ({_PROFILE_STATES})
    qualify not is_deleted and row_number() over (
        partition by customer_id order by updated_at desc nulls last, change_id desc nulls last) = 1"""

FEATURE_PROFILE = f"""
    with v as ({VIEW})
    select column_name, count(*) as n_rows, count(*) - count(value) as n_null, count(distinct value) as n_distinct,
        min(value) as min_value, max(value) as max_value, avg(value) as mean_value,
        stddev_pop(value) as stddev_value, median(value) as median_value
    from ({unpivot_sql("v", (*NUMERIC_INPUTS, LABEL), "column_name")}) group by all"""

MOST_OVERDUE_CUSTOMERS = f"""
    select state, (row_number() over (partition by state order by days_overdue desc, customer_id))::int as place,
        customer_id, days_overdue, last_purchase_date, {LABEL}
    from (select *, days_since_expected_last_purchase_date as days_overdue from ({DATASET}))
    where days_overdue > 0 qualify place <= 10"""

REQUESTS_WITH_FEATURES_AND_PREDICTIONS = f"""
    select 'V_1' as dataset_version, s.*, v.* exclude (behavior_id, customer_id), scored_at, version_name, prediction
    from spine_requests s
    asof left join ({feature_view_sql("customers", f"({VALID_SNAPSHOTS})")}) v
        on s.customer_id = v.customer_id and asof_date >= v.behavior_updated_at
    asof left join (
        select * from prediction_log
        qualify row_number() over (partition by customer_id, scored_at order by prediction_id desc) = 1
    ) p on s.customer_id = p.customer_id and asof_date >= scored_at"""
