"""Source table schemas, keyed by table name. Used by streaming reads and typed loads."""

_PROFILE_SCHEMA = (
    "customer_id bigint, age bigint, gender string, state string, annual_income double, loyalty_tier string, "
    "tenure_months bigint, signup_date date, updated_at timestamp_ntz"
)

TREE_NODES = (
    "array<struct<feature: string, threshold: double, category: string, null_left: boolean, "
    "left_child: int, right_child: int, leaf_value: double, cover: bigint>>"
)

SCHEMAS = {
    "customers": _PROFILE_SCHEMA,
    "customer_updates": f"change_id bigint, {_PROFILE_SCHEMA}, is_deleted boolean",
    "purchase_behavior": (
        "behavior_id bigint, customer_id bigint, avg_order_value double, purchase_frequency double, "
        "return_rate double, monthly_customer_value double, last_purchase_date date, total_orders bigint, "
        "updated_at timestamp_ntz"
    ),
    "spine_requests": "request_id bigint, customer_id bigint, asof_date timestamp_ntz",
    "prediction_log": (
        "prediction_id bigint, scored_at timestamp_ntz, version_name string, customer_id bigint, "
        "behavior_updated_at timestamp_ntz, age bigint, gender string, loyalty_tier string, avg_order_value double, "
        "purchase_frequency double, return_rate double, monthly_customer_value double, prediction double"
    ),
    "model_runs": (
        "run_id bigint, experiment string, model_name string, version_name string, created_at timestamp_ntz, "
        "params map<string, string>, metrics map<string, double>"
    ),
    "model_promotions": "promotion_id bigint, model_name string, version_name string, promoted_at timestamp_ntz",
    "model_trees": f"tree_id bigint, model_name string, version_name string, tree_index int, nodes {TREE_NODES}",
    "version_listing": "object_name string, versions string",
    "subscribers": (
        "subscriber_id bigint, age bigint, gender string, region string, annual_income double, plan_type string, "
        "tenure_months bigint, signup_date date, contract_type string, payment_method string, "
        "monthly_charge double, updated_at timestamp_ntz"
    ),
    "usage_behavior": (
        "subscriber_id bigint, avg_monthly_sessions double, avg_session_duration double, support_tickets bigint, "
        "last_login_date date, monthly_data_usage_gb double, overage_charges double, num_referrals bigint, "
        "satisfaction_score bigint, churned bigint, updated_at timestamp_ntz"
    ),
}
