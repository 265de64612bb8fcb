"""DuckDB SQL equivalents of the ``training`` queries."""

from modelmill.queries.common_sql import (
    ALL_VERSIONS,
    ERROR,
    LABEL,
    METRICS,
    NUMERIC_INPUTS,
    SPLIT,
    TRAIN,
    unpivot_sql,
    predictions_sql,
    tree_traversal_ctes,
)

BEST_SPLIT_PER_FEATURE = f"""
    with centred as materialized (select *, {LABEL} - avg({LABEL}) over () as residual from ({TRAIN})),
    sums as (
        select feature, value, count(*) as n, sum(residual) as g
        from ({unpivot_sql("centred", NUMERIC_INPUTS, "feature", keep="residual")}) group by all
    ),
    thresholds as (
        select feature, value as threshold, sum(n) over below as n_below, sum(g) over below as g_below,
            sum(if(value is null, n, 0)) over whole as n_null, sum(if(value is null, g, 0)) over whole as g_null,
            sum(n) over whole as n_all, sum(g) over whole as g_all
        from sums
        window whole as (partition by feature),
            below as (partition by feature order by value nulls last rows between unbounded preceding and 1 preceding)
        qualify value is not null and n_below is not null
    ),
    candidates as (
        select *, (n_below + if(null_left, n_null, 0))::bigint as n_left, g_below + if(null_left, g_null, 0) as g_left,
            (n_all - n_left)::bigint as n_right, g_all - g_left as g_right,
            g_left * g_left / (n_left + 1) + g_right * g_right / (n_right + 1) as gain
        from (select *, unnest([false, true]) as null_left from thresholds)
    )
    select feature, threshold, null_left, gain, n_left, n_right,
        g_left / (n_left + 1) as left_leaf, g_right / (n_right + 1) as right_leaf
    from (select * from candidates qualify gain >= max(gain) over (partition by feature) * (1 - 1e-9))
    qualify row_number() over (partition by feature order by threshold, null_left) = 1"""

VALIDATION_CURVES = f"""
    {tree_traversal_ctes(f"select * from ({SPLIT}) where split = 'validation'", ALL_VERSIONS)},
    stages as (
        select version_name, tree_index,
            sum(leaf_value) over (partition by row_id, version_name order by tree_index) - {LABEL} as miss
        from leaves join inputs using (row_id)
    )
    select version_name, tree_index, count(miss) as n_validation, avg(abs(miss)) as mae, sqrt(avg(miss * miss)) as rmse
    from model_trees left join stages using (version_name, tree_index)
    where model_name = 'customer_value' group by all"""

STORED_VERSION_METRICS = f"""
    select version_name, split, count(*) as n_rows, {METRICS}, avg({ERROR}) as bias
    from ({predictions_sql(SPLIT, ALL_VERSIONS)}) group by all"""
