"""Shared SQL fragments for the DuckDB reference queries. They favour clarity over scalability."""

NUMERIC_INPUTS = (
    "age",
    "tenure_months",
    "avg_order_value",
    "purchase_frequency",
    "return_rate",
    "total_orders",
    "annual_income",
    "average_order_per_month",
    "days_since_last_purchase",
    "days_since_signup",
    "expected_days_between_purchases",
    "days_since_expected_last_purchase_date",
)
TEXT_INPUTS = ("gender", "loyalty_tier")
INPUTS = (NUMERIC_INPUTS[0], *TEXT_INPUTS, *NUMERIC_INPUTS[1:])
LABEL = "monthly_customer_value"


def feature_view_sql(profiles: str, activity: str = "purchase_behavior") -> str:
    """Build SQL for the feature view over a profile table, including each row's ``behavior_id``."""
    return f"""
        select *, round(days_since_last_purchase - expected_days_between_purchases) + 0.0
            as days_since_expected_last_purchase_date
        from (
            select behavior_id, c.customer_id, age, gender, state, round(annual_income) + 0.0 as annual_income,
                loyalty_tier, tenure_months, signup_date, c.updated_at as customer_updated_at, avg_order_value,
                purchase_frequency, return_rate, monthly_customer_value, last_purchase_date, total_orders,
                b.updated_at as behavior_updated_at,
                total_orders / nullif(tenure_months, 0) as average_order_per_month,
                b.updated_at::date - last_purchase_date as days_since_last_purchase,
                b.updated_at::date - signup_date as days_since_signup,
                30 / nullif(purchase_frequency, 0) as expected_days_between_purchases
            from {profiles} c left join {activity} b on c.customer_id = b.customer_id
        )"""


VIEW_WITH_IDS = feature_view_sql("customers")
VIEW = f"select * exclude (behavior_id) from ({VIEW_WITH_IDS})"

VALID_SNAPSHOTS = """
    select * from purchase_behavior
    qualify row_number() over (partition by customer_id, updated_at order by behavior_id desc) = 1"""


def dataset_as_of_sql(as_of: str) -> str:
    return f"""
        select c.customer_id, timestamp '{as_of}' as asof_date, v.* exclude (behavior_id, customer_id)
        from customers c left join (
            select * from ({VIEW_WITH_IDS}) where behavior_updated_at <= timestamp '{as_of}'
            qualify row_number() over (partition by customer_id order by behavior_updated_at desc, behavior_id desc) = 1
        ) v on c.customer_id = v.customer_id"""


DATASET = dataset_as_of_sql("2024-07-01")
SPLIT_ASSIGNMENT = "if(md5('42:' || customer_id) < '33333334', 'validation', 'train')"
SPLIT = f"select customer_id, {SPLIT_ASSIGNMENT} as split, {', '.join(INPUTS)}, {LABEL} from ({DATASET}) where {LABEL} is not null"
TRAIN = f"select * from ({SPLIT}) where split = 'train'"


def unpivot_sql(
    table: str,
    columns: tuple[str, ...],
    name_col: str,
    value_type: str = "double",
    keep: str = "customer_id",
) -> str:
    """Build SQL that unpivots ``columns`` of ``table`` into one (``name_col``, ``value``) row per row and column."""
    return " union all ".join(
        f"select '{column}' as {name_col}, {column}::{value_type} as value, {keep} from {table}"
        for column in columns
    )


def best_runs_sql(
    metric: str = "mean_absolute_percentage_error", mode: str = "min"
) -> str:
    worst_score, direction = ("inf", "asc") if mode == "min" else ("-inf", "desc")
    return f"""
        select model_name, run_id, version_name, score,
            count(score) over (partition by model_name) as n_qualified,
            count(*) over (partition by model_name) as n_versions
        from (
            select *, metrics['{metric}'] as value, if(not isnan(value) and value <> '{worst_score}', value, null) as score
            from model_runs
        )
        qualify row_number() over (
            partition by model_name order by score {direction} nulls last, if(score is null, -run_id, run_id)) = 1"""


BEST_VERSION = (
    f"select version_name from ({best_runs_sql()}) where model_name = 'customer_value'"
)
DEFAULT_VERSION = """
    select version_name from model_promotions where model_name = 'customer_value'
    order by promoted_at desc, promotion_id desc limit 1"""
ALL_VERSIONS = "select version_name from model_trees"


def tree_traversal_ctes(input_sql: str, versions_sql: str) -> str:
    """Build CTEs for the numbered input rows (``inputs``) and the leaf each row reaches in each tree (``leaves``)."""
    numeric_expr, text_expr = (
        "case n.feature "
        + " ".join(f"when '{feature}' then i.{feature}" for feature in features)
        + " end"
        for features in (NUMERIC_INPUTS, TEXT_INPUTS)
    )
    return f"""
        with recursive
        inputs as materialized (select row_number() over () as row_id, * from ({input_sql})),
        tree_nodes as materialized (
            select tree_id, version_name, tree_index, generate_subscripts(nodes, 1) - 1 as node,
                unnest(nodes, recursive := true)
            from model_trees where model_name = 'customer_value' and version_name in ({versions_sql})
        ),
        walk as (
            select row_id, unnest((select list(tree_id) from tree_nodes where node = 0)) as tree_id, 0 as node
            from inputs
            union all
            select row_id, tree_id,
                if(coalesce({numeric_expr} < n.threshold, {text_expr} = n.category, n.null_left), n.left_child, n.right_child)
            from walk join tree_nodes n using (tree_id, node) join inputs i using (row_id)
            where n.feature is not null
        ),
        leaves as (
            select row_id, version_name, tree_index, leaf_value
            from walk join tree_nodes using (tree_id, node) where feature is null
        )"""


def predictions_sql(input_sql: str, versions_sql: str) -> str:
    """Build SQL that scores the input rows with each given version, adding ``version_name`` and ``prediction``."""
    return f"""
        {tree_traversal_ctes(input_sql, versions_sql)}
        select * exclude (row_id) from inputs
        join (select row_id, version_name, sum(leaf_value) as prediction from leaves group by all) using (row_id)"""


ERROR = f"(if(isfinite(prediction), prediction, null) - {LABEL})"
_ACTUAL = f"if({ERROR} is null, null, {LABEL})"
METRICS = f"""
    avg(abs({ERROR})) as mae,
    avg(abs({ERROR}) / greatest(abs({LABEL}), pow(2, -52))) as mape,
    case when count({ERROR}) < 2 then null
        when min({_ACTUAL}) = max({_ACTUAL}) then if(sum(pow({ERROR}, 2)) = 0, 1, 0)
        else 1 - avg(pow({ERROR}, 2)) / var_pop({_ACTUAL}) end as r2"""
ACCURACY = f"count(*) as n_rows, count({ERROR}) as n_scored, {METRICS}"

DATED_LOG = "select *, behavior_updated_at::date as window_date from prediction_log where window_date is not null"
BASELINE = "select * from prediction_log where scored_at = (select min(scored_at) from prediction_log)"

# Population stability index and Jensen-Shannon divergence, aggregated over the bin proportions p and q.
DIVERGENCES = """
    sum((greatest(p, 1e-6) - greatest(q, 1e-6)) * ln(greatest(p, 1e-6) / greatest(q, 1e-6))) as psi,
    sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2 as js"""
# Bin index of a value, relative to the baseline range [lo, hi].
BIN = """
    case when value is null then 12 when value < lo then 10 when value > hi then 11 when lo = hi then 0
        else least(9, floor((10 * (value - lo)) / (hi - lo))) end"""
