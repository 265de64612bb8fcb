"""DuckDB SQL equivalents of the ``subscribers`` queries."""

_CHURN_PERCENT = (
    "((2000 * sum(churned) + count(churned)) // nullif(2 * count(churned), 0)) / 10"
)

LOAD_SUMMARY = f"""
    with fitting as (
        select * from subscribers
        where (length(gender) > 10 or length(region) > 20 or length(plan_type) > 20 or length(contract_type) > 20
            or length(payment_method) > 30) is not true
    )
    select 'subscribers' as table_name, count(*) as row_count,
        (select count(*) from subscribers) - count(*) as n_rejected, null::double as churn_rate_pct
    from fitting
    union all
    select 'usage_behavior', count(*), (select count(*) from usage_behavior) - count(*), {_CHURN_PERCENT}
    from usage_behavior join fitting using (subscriber_id)"""

# Covers only the churn rule columns that do not depend on the random noise.
RULE_SCORES = """
    select subscriber_id, u.updated_at as usage_updated_at,
        if(satisfaction_score <= 3, 40, 0) + if(support_tickets >= 5, 25, 0) + if(avg_monthly_sessions < 5, 20, 0)
            + if(contract_type = 'month-to-month', 30, 0) + if(tenure_months < 6, 15, 0)
            + if(plan_type = 'basic', 10, 0) as rule_score,
        len(list_filter(range(31), lambda noise: rule_score + noise > 70)) / 31 as label_chance
    from usage_behavior u join subscribers using (subscriber_id)"""

CHURN_RATES = f"""
    with joined as (select * from usage_behavior join subscribers using (subscriber_id))
    select 'all' as segment_column, null::varchar as segment_value, count(*) as n_rows, count(churned) as n_labelled,
        {_CHURN_PERCENT} as churn_rate_pct
    from joined""" + "".join(
    f" union all select '{name}', {name}, count(*), count(churned), {_CHURN_PERCENT} from joined group by {name}"
    for name in ("plan_type", "contract_type", "region")
)

SIGNUP_SEQUENCE = """
    select subscriber_id, signup_date,
        row_number() over (order by signup_date nulls last, subscriber_id) as sequence_number
    from subscribers"""

PRICE_BANDS = """
    select subscriber_id, plan_type, monthly_charge,
        (case plan_type when 'basic' then '19.99' when 'standard' then '39.99' else '69.99' end)::double
            as lowest_charge,
        (case plan_type when 'basic' then '29.99' when 'standard' then '59.99' else '99.99' end)::double
            as highest_charge,
        monthly_charge - lowest_charge as surcharge,
        case when monthly_charge is null then 'unknown' when monthly_charge < lowest_charge then 'below'
            when monthly_charge = lowest_charge then 'base' when monthly_charge <= highest_charge then 'within'
            else 'above' end as band
    from subscribers"""


def _add_months_sql(date_expr: str, months_expr: str) -> str:
    return f"""if(year({date_expr}) * 12 + month({date_expr}) - 1 + {months_expr} between 12 and 119999,
        ({date_expr} + to_months(({months_expr})::int))::date, null)"""


BILLING_DATES = f"""
    select subscriber_id, timestamp '2024-07-31 06:00:00' as run_at, '2024-07-31 06:00:00' as run_label,
        {_add_months_sql("date '2024-07-31'", "-tenure_months::hugeint")} as tenure_start,
        {_add_months_sql("signup_date", "tenure_months::hugeint + 1")} as next_billing_date,
        if(next_billing_date >= date '0001-01-08', next_billing_date - 7, null) as reminder_date
    from subscribers"""

SUBSCRIBER_DATASET = """
    with latest as (
        select subscriber_id, s.* exclude (subscriber_id, updated_at), u.* exclude (subscriber_id, updated_at),
            u.updated_at as usage_updated_at
        from subscribers s join usage_behavior u using (subscriber_id) where u.updated_at <= timestamp '2024-07-01'
        qualify row_number() over (
            partition by subscriber_id
            order by u.updated_at desc, avg_monthly_sessions desc, avg_session_duration desc, support_tickets desc,
                last_login_date desc, monthly_data_usage_gb desc, overage_charges desc, num_referrals desc,
                satisfaction_score desc, churned desc) = 1
    )
    select subscriber_id, timestamp '2024-07-01' as asof_date, latest.* exclude (subscriber_id)
    from subscribers left join latest using (subscriber_id)"""
