"""DuckDB reference queries for the ``monitoring`` module."""

from modelmill.queries.common_sql import (
    ACCURACY,
    BASELINE,
    BIN,
    DATED_LOG,
    DIVERGENCES,
    ERROR,
    LABEL,
    TEXT_INPUTS,
    unpivot_sql,
)

_BEHAVIOR_COLUMNS = ("avg_order_value", "purchase_frequency", "return_rate")
# Union of the dated log rows and the baseline rows; a null window_date marks the baseline.
_LOG_AND_BASELINE = f"{DATED_LOG} union all select *, null from ({BASELINE})"

VERSION_ACCURACY = f"select version_name, {ACCURACY} from prediction_log group by all"

DAILY_ACCURACY = (
    f"select window_date, version_name, {ACCURACY} from ({DATED_LOG}) group by all"
)

SEGMENT_ACCURACY = f"""
    select window_date, segment_column, segment_value, {ACCURACY}
    from (
        select *, unnest(['all', 'gender', 'loyalty_tier']) as segment_column,
            unnest([null, gender, loyalty_tier]) as segment_value
        from ({DATED_LOG})
    ) group by all"""

TRAILING_WEEK = f"""
    with misses as (select window_date, gender, {ERROR} as miss from ({DATED_LOG}) where miss is not null),
    usual as (select gender, avg(abs({ERROR})) as baseline_mae from ({BASELINE}) group by all)
    select d.window_date, d.gender, count(*) as n_scored, avg(abs(miss)) as mae, avg(miss) as bias, baseline_mae,
        mae / nullif(baseline_mae, 0) as mae_ratio
    from (select distinct window_date, gender from misses) d
    join misses m on d.gender is not distinct from m.gender and d.window_date - m.window_date between 0 and 6
    left join usual u on d.gender is not distinct from u.gender
    group by d.window_date, d.gender, baseline_mae"""

WORST_ERRORS = f"""
    select window_date,
        (row_number() over (partition by window_date order by abs({ERROR}) desc, prediction_id))::int as place,
        prediction_id, customer_id, version_name, {LABEL}, prediction, abs({ERROR}) as abs_error
    from (select distinct * from ({DATED_LOG})) where {ERROR} is not null qualify place <= 10"""

# CTEs over ``binned``: per-bin count n and proportion p for each date, and count m and proportion q for the baseline.
_BIN_PROPORTIONS = """
    counts as (select window_date, column_name, bin, count(*) as n from binned group by all),
    grid as (
        select window_date, column_name, bin, n, 0 as m from counts where window_date is not null
        union all
        select d.window_date, column_name, bin, 0, n
        from (select distinct window_date, column_name from counts where window_date is not null) d
        join counts b using (column_name) where b.window_date is null
    ),
    shares as (
        select *, n / sum(n) over one as p, m / sum(m) over one as q
        from (select window_date, column_name, bin, sum(n) as n, sum(m) as m from grid group by all)
        window one as (partition by window_date, column_name)
    )"""

NUMERIC_DRIFT = f"""
    with logged as ({_LOG_AND_BASELINE}),
    entries as (
        select * replace (if(isfinite(value), value, null) as value)
        from ({unpivot_sql("logged", ("prediction", LABEL, "age", *_BEHAVIOR_COLUMNS), "column_name", keep="window_date")})
    ),
    ranges as (
        select column_name, min(value) as lo, max(value) as hi, avg(value) as usual
        from entries where window_date is null group by all
    ),
    binned as (select *, {BIN} as bin from entries join ranges using (column_name)),
    {_BIN_PROPORTIONS}
    select window_date, column_name, n_rows, if(lo is null, null, psi) as psi, if(lo is null, null, js) as js, mean_diff
    from (select window_date, column_name, {DIVERGENCES} from shares group by all)
    join (
        select window_date, column_name, lo, count(*) as n_rows, avg(value) - min(usual) as mean_diff
        from binned group by all
    ) using (window_date, column_name)"""

CATEGORICAL_DRIFT = f"""
    with logged as ({_LOG_AND_BASELINE}),
    binned as (
        select *, value as bin from ({unpivot_sql("logged", TEXT_INPUTS, "column_name", "varchar", "window_date")})
    ),
    {_BIN_PROPORTIONS}
    select window_date, column_name, sum(n)::bigint as n_rows, sum(if(m = 0, n, 0))::bigint as n_unseen, {DIVERGENCES}
    from shares group by all"""

DRIFT_DISTANCES = f"""
    with own as (select window_date, prediction as x from ({DATED_LOG}) where isfinite(prediction)),
    points as (
        select window_date, x, sum(n) as n, sum(m) as m from (
            select *, 1 as n, 0 as m from own
            union all
            select window_date, unnest((select list(prediction) from ({BASELINE}) where isfinite(prediction))), 0, 1
            from (select distinct window_date from own)
        ) group by all
    ),
    gaps as (
        select *, lead(x) over rising - x as width,
            abs(sum(n) over rising / sum(n) over one - sum(m) over rising / nullif(sum(m) over one, 0)) as gap
        from points window one as (partition by window_date), rising as (partition by window_date order by x)
    )
    select window_date, sum(n)::bigint as n_values, sum(m)::bigint as n_baseline, max(gap) as ks,
        sum(gap * coalesce(width, 0)) as wasserstein
    from gaps group by all"""

DAILY_VOLUME = f"""
    with dated as ({DATED_LOG}),
    calendar as (
        select unnest(generate_series(min(window_date), max(window_date), interval 1 day))::date as window_date
        from dated
    )
    select window_date, count(prediction_id) as n_rows, n_rows - count(distinct prediction_id) as n_repeats,
        count(distinct customer_id) as n_customers, n_rows - count(customer_id) as n_no_customer,
        n_rows - count({LABEL}) as n_no_actual, n_rows - count(*) filter (isfinite(prediction)) as n_bad_prediction
    from calendar left join dated using (window_date) group by window_date"""

VERSION_AUDIT = """
    with expected as (
        select scored_at, first(version_name order by promoted_at desc, promotion_id desc) as expected_version
        from (select distinct scored_at from prediction_log)
        left join model_promotions on model_name = 'customer_value' and promoted_at <= scored_at group by all
    )
    select scored_at::date as run_date, version_name, expected_version,
        case when expected_version is null then 'no_default' when version_name is null then 'unknown'
            when version_name = expected_version then 'ok' else 'mismatch' end as status,
        count(*) as n_rows, count(distinct customer_id) as n_customers
    from prediction_log join expected using (scored_at) group by all"""

SERVING_SKEW = """
    with snapshots as (
        select * from purchase_behavior
        qualify row_number() over (partition by customer_id, updated_at order by behavior_id desc) = 1
    )""" + " union all ".join(
    f"""
    select scored_at::date as run_date, '{column}' as feature, count(*) as n_rows, count(behavior_id) as n_matched,
        count(behavior_id) filter (l.{column} is distinct from s.{column}) as n_different,
        avg(abs(l.{column} - s.{column})) as mean_abs_diff
    from prediction_log l left join snapshots s on l.customer_id = s.customer_id and behavior_updated_at = updated_at
    group by all""" for column in _BEHAVIOR_COLUMNS
)
