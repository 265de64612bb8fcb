"""DuckDB SQL equivalents of the ``serving`` queries."""

from modelmill.queries.common_sql import (
    BEST_VERSION,
    DATASET,
    DEFAULT_VERSION,
    LABEL,
    VIEW,
    predictions_sql,
    tree_traversal_ctes,
)

_COMPARED_ROWS = f"select * from ({VIEW}) where behavior_updated_at is not null and {LABEL} is not null"

CHAMPION_CHALLENGER = f"""
    {tree_traversal_ctes(_COMPARED_ROWS, f"({DEFAULT_VERSION}) union ({BEST_VERSION})")},
    predictions as (
        select row_id, sum(leaf_value) filter (version_name = ({DEFAULT_VERSION})) as champion,
            sum(leaf_value) filter (version_name = ({BEST_VERSION})) as challenger
        from leaves group by all
    )
    select date_trunc('month', behavior_updated_at)::date as month_start, gender, count(*) as n_rows,
        avg(abs(champion - {LABEL})) as champion_mae, avg(abs(challenger - {LABEL})) as challenger_mae,
        avg(abs(champion - challenger)) as mean_abs_gap,
        count(*) filter (abs(champion - {LABEL}) - abs(challenger - {LABEL}) > 1e-6) as n_challenger_better
    from inputs join predictions using (row_id) where champion + challenger is not null group by all"""

PREDICTED_VALUE_DECILES = f"""
    select decile::int as decile, count(*) as n_customers, min(prediction) as min_prediction,
        max(prediction) as max_prediction, avg(prediction) as mean_prediction,
        count({LABEL}) as n_labelled, avg({LABEL}) as mean_actual
    from (
        select *, ntile(10) over (order by round(prediction, 6) desc, customer_id) as decile
        from ({predictions_sql(f"select * from ({DATASET}) where behavior_updated_at is not null", DEFAULT_VERSION)})
    ) group by all"""

PUBLISHED_TABLES = """
    select if(scored_at = min(scored_at) over (), 'baseline', 'predictions') as table_name, * from prediction_log"""

CURRENT_PREDICTIONS = """
    select * from prediction_log where customer_id is not null and behavior_updated_at is not null
    qualify row_number() over (
        partition by customer_id, behavior_updated_at order by scored_at desc, prediction_id desc) = 1"""
