"""DuckDB reference queries for the ``jobs`` module."""

from modelmill.queries.common_sql import (
    ACCURACY,
    BASELINE,
    BIN,
    DATASET,
    DATED_LOG,
    DEFAULT_VERSION,
    DIVERGENCES,
    LABEL,
    VALID_SNAPSHOTS,
    VIEW,
    VIEW_WITH_IDS,
    best_runs_sql,
    dataset_as_of_sql,
    predictions_sql,
    feature_view_sql,
)

FIRST_DATASET_VERSION = f"select 'V_1' as dataset_version, * from ({DATASET})"

PROMOTION_DECISIONS = f"""
    select model_name, version_name, score, previous_version,
        previous_version is distinct from version_name as changed, 'live_model_version' as tag_name
    from ({best_runs_sql()}) left join (
        select model_name, first(version_name order by promoted_at desc, promotion_id desc) as previous_version
        from model_promotions group by all
    ) using (model_name)"""

PREDICTION_TABLE = predictions_sql(VIEW, DEFAULT_VERSION)


def _gender_rollup_sql(input_sql: str) -> str:
    return f"""
        select true as is_total, * replace (null::varchar as gender) from ({input_sql})
        union all select false, * from ({input_sql})"""


ACCURACY_BY_GENDER = f"""
    select window_date, is_total, gender, {ACCURACY} from ({_gender_rollup_sql(DATED_LOG)}) group by all"""

MONITOR_METRICS = f"""
    with binned as (
        select *, if(isfinite(prediction), prediction, null) as value,
            (select min(prediction) from ({BASELINE}) where isfinite(prediction)) as lo,
            (select max(prediction) from ({BASELINE}) where isfinite(prediction)) as hi
        from ({_gender_rollup_sql(f"{DATED_LOG} union all select *, null from ({BASELINE})")})
    ),
    cells as (
        select window_date, is_total, gender, list({BIN}) as bins, avg(value) as mean from binned
        where lo is not null group by all
    ),
    shares as (
        select window_date, is_total, gender, mean_diff,
            len(list_filter(bins, lambda b: b = bin)) / len(bins) as p,
            len(list_filter(usual, lambda b: b = bin)) / len(usual) as q
        from (
            select c.*, b.bins as usual, c.mean - b.mean as mean_diff, unnest(range(13)) as bin
            from cells c join cells b on c.is_total = b.is_total and c.gender is not distinct from b.gender
            where c.window_date is not null and b.window_date is null
        )
    )
    select a.*, psi, js, mean_diff from ({ACCURACY_BY_GENDER}) a
    left join (select window_date, is_total, gender, mean_diff, {DIVERGENCES} from shares group by all) d
        on a.window_date = d.window_date and a.is_total = d.is_total and a.gender is not distinct from d.gender"""

_DAILY_DEFAULTS = """
    select run_at, first(version_name order by promoted_at desc, promotion_id desc) as version_name
    from generate_series(timestamp '2024-07-01 06:00:00', timestamp '2024-07-05 06:00:00', interval 1 day) runs(run_at)
    left join model_promotions on model_name = 'customer_value' and promoted_at <= run_at group by all"""

SCORING_RUNS = f"""
    select run_at, version_name, if(n_rows is null, 'skipped', 'scored') as status, coalesce(n_rows, 0) as n_rows,
        mean_prediction
    from ({_DAILY_DEFAULTS}) left join (
        select version_name, count(*) as n_rows, avg(prediction) as mean_prediction
        from ({predictions_sql(VIEW, f"select version_name from ({_DAILY_DEFAULTS})")}) group by all
    ) using (version_name)"""

_LOG_WITH_ACTUALS = f"""
    select l.*, b.{LABEL} as settled_value, b.behavior_id, p.prediction as current_prediction
    from prediction_log l
    left join ({VALID_SNAPSHOTS}) b on l.customer_id = b.customer_id and l.behavior_updated_at = b.updated_at
    left join ({predictions_sql(f"select distinct * from ({VIEW_WITH_IDS})", DEFAULT_VERSION)}) p using (behavior_id)"""

METRICS_BY_COLUMN_PAIR = f"with settled as materialized ({_LOG_WITH_ACTUALS}) " + " union all ".join(
    f"""
    select '{prediction_col}' as prediction_column, '{actual_col}' as actual_column, * from (
        with prediction_log as (select * replace ({prediction_col} as prediction, {actual_col} as {LABEL}) from settled)
        select * from ({MONITOR_METRICS})
    )"""
    for prediction_col, actual_col in (
        ("prediction", LABEL),
        ("current_prediction", "settled_value"),
    )
)


def _daily_writes_sql(day: int) -> str:
    """Build SQL summarizing a July day's run outputs; a run that cannot score writes no predictions or monitor."""
    run_at = f"2024-07-{day:02} 06:00:00"
    view_sql = feature_view_sql(
        "customers",
        f"(select * from purchase_behavior where coalesce(updated_at <= '{run_at}', true))",
    )
    version_sql = (
        f"select version_name from ({_DAILY_DEFAULTS}) where run_at = '{run_at}'"
    )
    stats_sql = "count(*) as n_rows, max(behavior_updated_at)::date as newest_date"
    return f"""
        select timestamp '{run_at}' as written_at, * from (
            with predictions as ({predictions_sql(view_sql, version_sql)}),
            days as (
                select behavior_updated_at::date as behavior_updated_at, version_name, avg(prediction) as prediction
                from predictions where behavior_updated_at is not null group by all
            )
            select 'view' as table_name, {stats_sql}, null::varchar as version_name, null::double as mean_prediction
            from ({view_sql})
            union all select 'dataset', {stats_sql}, 'V_{day}', null from ({dataset_as_of_sql(run_at)})
            union all select 'predictions', {stats_sql}, max(version_name), avg(prediction) from predictions
            union all select 'baseline', {stats_sql}, max(version_name), avg(prediction) from predictions
            union all select 'monitor', {stats_sql}, max(version_name), avg(prediction) from days
        )"""


OUTPUTS_AFTER_EACH_RUN = f"""
    select run_at, w.* exclude (written_at)
    from ({_DAILY_DEFAULTS}) join ({" union all ".join(map(_daily_writes_sql, range(1, 6)))}) w on written_at <= run_at
    where n_rows > 0
    qualify row_number() over (
        partition by run_at, table_name order by if(table_name = 'baseline', 1, -1) * epoch(written_at)) = 1"""
