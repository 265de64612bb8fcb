"""DuckDB SQL equivalents of the ``registry`` queries."""

from modelmill.queries.common_sql import best_runs_sql

RUN_ENTRIES = """
    select run_id, experiment, model_name, version_name, 'param' as kind, unnest(map_keys(params)) as entry_name,
        unnest(map_values(params)) as param_value, null::double as metric_value
    from model_runs
    union all
    select run_id, experiment, model_name, version_name, 'metric', unnest(map_keys(metrics)), null,
        unnest(map_values(metrics))
    from model_runs"""

BEST_VERSIONS = " union all ".join(
    f"""select model_name, '{metric}' as metric, '{mode}' as mode, * exclude (model_name)
    from ({best_runs_sql(metric, mode)})"""
    for metric, mode in (
        ("mean_absolute_error", "min"),
        ("mean_absolute_percentage_error", "min"),
        ("r2_score", "max"),
    )
)

_RUNS = """
    select *, metrics['mean_absolute_percentage_error'] as recorded, if(isfinite(recorded), recorded, null) as mape
    from model_runs"""

EXPERIMENT_LEADERBOARD = f"""
    select experiment, (row_number() over (partition by experiment order by mape, run_id))::int as place,
        run_id, model_name, version_name, mape, mape - min(mape) over (partition by experiment) as gap_to_best,
        params['max_depth'] as max_depth, params['eta'] as eta, params['n_estimators'] as n_estimators,
        params['subsample'] as subsample, params['reg_lambda'] as reg_lambda
    from ({_RUNS}) where mape is not null qualify place <= 10"""

PARAMETER_EFFECTS = f"""
    select param_name, param_value, count(*) as n_runs, count(mape) as n_scored, min(mape) as best_mape,
        median(mape) as median_mape, count(mape) filter (place = 1) as n_wins
    from (
        select unnest(map_keys(params)) as param_name, unnest(map_values(params)) as param_value, mape, place
        from (select *, row_number() over (partition by model_name order by mape nulls last, run_id) as place
            from ({_RUNS}))
    ) group by all"""

EXPERIMENT_MODELS = """
    select experiment, count(*) as n_runs, count(distinct model_name) as n_models,
        to_json(list_sort(list(distinct model_name)))::varchar as model_names_json
    from model_runs group by all"""

DEFAULT_PERIODS = """
    with effective as (
        select * from model_promotions
        qualify promotion_id = max(promotion_id) over (partition by model_name, promoted_at)
    ),
    starts as (
        select * from effective
        qualify version_name is distinct from lag(version_name) over (partition by model_name order by promoted_at)
    )
    select model_name, version_name, promotion_id, promoted_at as valid_from,
        lead(promoted_at) over (partition by model_name order by promoted_at) as valid_to,
        valid_to is null as is_current,
        promoted_at > min(promoted_at) over (partition by model_name, version_name) as is_rollback
    from starts"""

_QUOTED_ITEM_PATTERN = r"""("[^"''\\]*"|''[^"''\\]*'')"""

LISTED_VERSIONS = rf"""
    with parsed as (
        select object_name, regexp_extract_all(versions, '{_QUOTED_ITEM_PATTERN}') as items from version_listing
        where regexp_full_match(versions, ' *\[ *({_QUOTED_ITEM_PATTERN} *(, *{_QUOTED_ITEM_PATTERN} *)*)?\] *')
    )
    select object_name, string_split(object_name, '.')[-1] as short_name, item_index, item[2:-2] as version_name,
        if(regexp_matches(version_name, '_[0-9]{{1,18}}$'), regexp_replace(version_name, '_[0-9]+$', ''), null)
            as prefix,
        if(prefix is null, null, string_split(version_name, '_')[-1])::bigint as version_number
    from (select *, unnest(items) as item, (generate_subscripts(items, 1) - 1)::int as item_index from parsed)"""

NEXT_VERSIONS = f"""
    select short_name, max(version_number) as highest_number, 'V_' || (coalesce(highest_number, 0) + 1) as next_version
    from (select distinct string_split(object_name, '.')[-1] as short_name from version_listing)
    left join ({LISTED_VERSIONS}) using (short_name) group by short_name"""

ORDERED_VERSIONS = f"""
    select object_name, coalesce(names, []) as ordered_versions, names[-1] as latest_version,
        coalesce(successors[-1], 'V_1') as successor
    from (select distinct object_name from version_listing) left join (
        select object_name, list(version_name order by version_number, version_name) as names,
            list(prefix || '_' || (version_number + 1) order by version_number, version_name) as successors
        from (select distinct * exclude (item_index) from ({LISTED_VERSIONS}) where prefix is not null) group by all
    ) using (object_name)"""
