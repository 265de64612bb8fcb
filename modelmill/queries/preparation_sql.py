"""DuckDB SQL equivalents of the ``preparation`` queries."""

from modelmill.queries.common_sql import (
    DATASET,
    LABEL,
    NUMERIC_INPUTS,
    SPLIT_ASSIGNMENT,
    SPLIT,
    TRAIN,
    VIEW,
    unpivot_sql,
)

TRAIN_VAL_SPLIT = SPLIT

_TIER_CODE = (
    "case loyalty_tier when 'low' then 0 when 'medium' then 1 when 'high' then 2 end"
)
_SCALED = ", ".join(
    f"""({name}::double - (select min({name}) from train))
        / (select if(max({name}) = min({name}), 1, max({name})::double - min({name})) from train) as {name}"""
    for name in NUMERIC_INPUTS
)

ROW_STATUSES = f"""
    with train as (select * from ({TRAIN}) where {_TIER_CODE} is not null)
    select customer_id, gender, loyalty_tier,
        case when behavior_updated_at is null then 'no_features'
            when {LABEL} is null then 'no_label'
            when {_TIER_CODE} is null then 'bad_loyalty_tier'
            when not exists (select 1 from train where train.gender is not distinct from d.gender) then 'unseen_gender'
            else 'ok' end as status
    from ({DATASET}) d"""

SCALED_VIEW = f"with train as materialized ({TRAIN}) select customer_id, behavior_updated_at, {_SCALED} from ({VIEW})"

ONE_HOT_INDICATORS = f"""
    with entries as ({unpivot_sql("customers", ("gender", "state"), "column_name", "varchar", "customer_id")}),
    known as (
        select *, (row_number() over (partition by column_name order by value nulls last) - 1)::int as category_index,
            count(*) over (partition by column_name) as size
        from (select distinct column_name, value from entries where {SPLIT_ASSIGNMENT} = 'train')
    )
    select customer_id, e.column_name, e.value as category, category_index,
        list_transform(range(size), lambda i: (i = category_index)::int) as indicators,
        category_index is null as is_unseen
    from entries e left join known k on e.column_name = k.column_name and e.value is not distinct from k.value"""

LOYALTY_CODES = f"""
    select customer_id, loyalty_tier, {_TIER_CODE} as loyalty_code, loyalty_code is null as is_invalid from customers"""

MODEL_MATRIX = f"""
    with usable as materialized (select * from ({SPLIT}) where {_TIER_CODE} is not null),
    train as materialized (select * from usable where split = 'train'),
    genders as (
        select gender as known, row_number() over (order by gender nulls last) - 1 as position, count(*) over () as size
        from (select distinct gender from train)
    )
    select customer_id, split, {_SCALED},
        list_transform(range(size), lambda i: (i = position)::int) as gender_indicators,
        {_TIER_CODE} as loyalty_code, {LABEL}
    from usable join genders on gender is not distinct from known"""
